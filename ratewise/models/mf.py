"""Biased matrix factorization: pred = b0 + b_user + b_item + p_user . q_item.

Objective (over rating rows, repeats counted):

    1/2 sum (pred - r)^2  +  reg * 1/2 sum_rows (|p_user|^2 + |q_item|^2)

so a factor vector is penalised once per row it appears in and biases are not
penalised.  The model is fitted by alternating exact minimisation: with the
item side fixed, each user's (p_u, b_u) solves a (dim+1) x (dim+1) ridge
system whose penalty on p_u is reg * n_u (n_u = the user's rows); then the
same for items.  Each half-sweep is an exact block minimisation, so the
objective never rises.  b0 is the mean training rating; with unpenalised
biases any other value would be absorbed by the item biases.

Ratings lie in blocks by user and, once more, by item; a half-sweep sends only the
other side's factors to them (see :mod:`ratewise.models.rating_blocks`).
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions import vectors as V
from ratewise.functions.hashing import key, unit_uniform
from ratewise.models.least_squares import FACTOR_SCHEMA
from ratewise.models.rating_blocks import RatingBlocks, rating_blocks
from ratewise.sources.store import path_exists, read_note, write_note

#: Rows that :func:`loss` puts into a cell, about.  The larger the cells, the fewer copies of the factors are sent.
CELL_ROWS = 1 << 20


@dataclass
class MfModel:
    """Global bias plus user and item tables ``(id, bias, factors)``."""

    global_bias: float
    users: DataFrame
    items: DataFrame
    dim: int
    folder: str | None = None  # checkpoints of the run that trained it

    def table(self) -> DataFrame:
        """All parameters as one table: axis 'user' / 'movie' / 'global', id, bias, factors."""
        spark = self.users.sparkSession
        glob = spark.createDataFrame([("global", 0, float(self.global_bias), [])],
                                     "axis string, id bigint, bias double, factors array<double>")
        return (
            self.users.select(F.lit("user").alias("axis"), "id", "bias", "factors")
            .unionByName(self.items.select(F.lit("movie").alias("axis"), "id", "bias", "factors"))
            .unionByName(glob)
        )


def from_table(table: DataFrame, dim: int) -> MfModel:
    """Rebuild a model from the layout written by :meth:`MfModel.table`."""
    b0 = table.where(F.col("axis") == "global").select("bias").first()
    return MfModel(
        float(b0[0]) if b0 else 0.0,
        table.where(F.col("axis") == "user").select("id", "bias", "factors"),
        table.where(F.col("axis") == "movie").select("id", "bias", "factors"),
        dim,
    )


def truncated_normal(seed: int, axis: Column, id_col: Column, dim: int, stddev: float, attempts: int = 12):
    """``dim`` draws of a normal(0, stddev) cut at +-2 stddev, each a pure function of (seed, axis, id, j).

    Draw j takes the first of ``attempts`` hash-driven Box-Muller values that
    lies within two standard deviations (a miss on all attempts has
    probability below 1e-15 and gives 0).  Later attempts are made only after a miss.
    """

    def normal(j, a):
        base = key(f"{seed}:", axis, ":", id_col, ":", j.cast("string"), ":", a.cast("string"))
        u1 = unit_uniform(F.concat(base, F.lit(":u1")))
        u2 = unit_uniform(F.concat(base, F.lit(":u2")))
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * np.pi) * u2)

    def draw(j):
        def attempt(found, a):
            return F.coalesce(found, F.get(F.filter(F.array(normal(j, a)), lambda z: F.abs(z) <= 2.0), F.lit(0)))

        first = F.aggregate(F.sequence(F.lit(0), F.lit(attempts - 1)), F.lit(None).cast("double"), attempt)
        return F.coalesce(first, F.lit(0.0)) * F.lit(stddev)

    return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), draw)


def init_factors(ids: DataFrame, dim: int = 5, stddev: float = 0.02, seed: int = 13575) -> DataFrame:
    """Starting parameters for ``ids`` (axis, id): bias 0 and truncated-normal factors."""
    return ids.select(
        "axis",
        "id",
        F.lit(0.0).alias("bias"),
        truncated_normal(seed, F.col("axis"), F.col("id"), dim, stddev).alias("factors"),
    )


def _in_cells(pairs: DataFrame, users: DataFrame, items: DataFrame, user_col: str, item_col: str,
              blocks: tuple[int, int]) -> list[DataFrame]:
    """The three tables, partitioned by a new column ``_cell``, which has a value for each block of users and block of items.

    A pair lies in one cell.  Each user is copied to the cells of all item blocks, each item to those of all user blocks.
    """
    n_user, n_item = blocks
    row = F.pmod(F.hash(F.col(user_col).try_cast("bigint")), F.lit(n_user)) * n_item
    column = F.pmod(F.hash(F.col(item_col).try_cast("bigint")), F.lit(n_item))
    placed = [
        pairs.withColumn("_cell", row + column),
        users.withColumn("_cell", F.explode(F.sequence(row, row + (n_item - 1)))),
        items.withColumn("_cell", F.explode(F.sequence(column, column + n_item * (n_user - 1), F.lit(n_item)))),
    ]
    pairs, *sides = (table.repartitionById(n_user * n_item, F.col("_cell")) for table in placed)
    return [pairs, *(side.hint("shuffle_hash") for side in sides)]  # a block is small, and pairs then need no sorting


def predict(pairs: DataFrame, model: MfModel, user_col: str, item_col: str, pred_col: str = "pred",
            blocks: tuple[int, int] | None = None) -> DataFrame:
    """Add ``pred``; an id missing from the model contributes bias 0 and a zero vector.

    With numbers of user and item ``blocks``, pairs are shuffled once for both joins, and the model's rows are copied
    instead.  This pays off if there are many pairs for each id.
    """
    u = model.users.select(F.col("id").alias(user_col), F.col("bias").alias("_bu"), F.col("factors").alias("_p"))
    i = model.items.select(F.col("id").alias(item_col), F.col("bias").alias("_bi"), F.col("factors").alias("_q"))
    cell = ["_cell"] if blocks else []
    if blocks:
        pairs, u, i = _in_cells(pairs, u, i, user_col, item_col, blocks)
    joined = pairs.join(u, [user_col, *cell], "left").join(i, [item_col, *cell], "left").drop(*cell)
    pred = (
        F.lit(model.global_bias)
        + F.coalesce(F.col("_bu"), F.lit(0.0))
        + F.coalesce(F.col("_bi"), F.lit(0.0))
        + V.dot(V.or_zeros(F.col("_p"), model.dim), V.or_zeros(F.col("_q"), model.dim))
    )
    return joined.withColumn(pred_col, pred)


def _fewest_copies(rows: int, users: int, items: int, cores: int) -> tuple[int, int] | None:
    """Numbers of user and item blocks that copy the fewest rows of the model; None if these are a quarter of ``rows`` or more."""
    cells = max(cores, -(-rows // CELL_ROWS))
    copies, *blocks = min((users * n + items * -(-cells // n), -(-cells // n), n) for n in range(1, cells + 1))
    return tuple(blocks) if 4 * copies < rows else None


def _blocks(rows: DataFrame, model: MfModel) -> tuple[int, int] | None:
    """The blocks in which :func:`predict` shuffles least for ``rows``; None if that is without any."""
    spark = rows.sparkSession
    items = model.items.count()
    if items * 8 * (model.dim + 4) <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold():
        return None  # Spark then broadcasts the items, and shuffles rows only by user
    return _fewest_copies(rows.count(), model.users.count(), items, spark.sparkContext.defaultParallelism)


def loss(rows: DataFrame, model: MfModel, reg: float, user_col: str, item_col: str,
         rating_col: str = "rating") -> DataFrame:
    """error_term, regularizer and loss of the objective over rows with a rating."""
    rated = rows.where(F.col(rating_col).isNotNull())
    scored = predict(rated, model, user_col, item_col, blocks=_blocks(rows, model))
    err = F.col("pred") - F.col(rating_col)
    penalty = V.sq_norm(V.or_zeros(F.col("_p"), model.dim)) + V.sq_norm(V.or_zeros(F.col("_q"), model.dim))
    out = scored.agg((F.lit(0.5) * F.sum(err * err)).alias("error_term"),
                     (F.lit(0.5) * F.sum(penalty)).alias("regularizer"))
    return out.select(
        F.coalesce("error_term", F.lit(0.0)).alias("error_term"),
        F.coalesce("regularizer", F.lit(0.0)).alias("regularizer"),
        (F.coalesce("error_term", F.lit(0.0)) + F.lit(reg) * F.coalesce("regularizer", F.lit(0.0))).alias("loss"),
    )


def input_key(rows: DataFrame, *parameters) -> str:
    """A name for these rows (in any order) and parameters; other rows or parameters get another one."""
    return _key(*rows.agg(F.count(F.lit(1)), _hash_total(rows.columns)).first(), *parameters)


def _hash_total(columns: list[str]) -> Column:
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def _key(count: int, total, *parameters) -> str:
    return hashlib.md5(repr((count, str(total), *parameters)).encode()).hexdigest()[:16]


def _sweep_path(folder: str, sweep: int) -> str:
    return f"{folder}/sweep={sweep:05d}"


def _resume_point(spark, folder: str, sweeps: int) -> int:
    """Last completed sweep in the folder (0 for a fresh one); a sweep's time is noted last."""
    return next((n for n in range(sweeps, 0, -1) if path_exists(spark, f"{_sweep_path(folder, n)}/seconds")), 0)


def _factors(spark, path: str) -> DataFrame:
    return spark.read.schema(FACTOR_SCHEMA).parquet(path)


def load_sweep(spark, folder: str, sweep: int, dim: int) -> MfModel:
    """The model checkpointed after ``sweep`` (0 = the starting parameters) by the run whose ``folder`` this is."""
    path = _sweep_path(folder, sweep)
    b0 = float(read_note(spark, f"{folder}/global_bias"))
    return MfModel(b0, _factors(spark, f"{path}/users"), _factors(spark, f"{path}/items"), dim, folder)


def load_sweeps(spark, folder: str, sweeps: range) -> tuple[DataFrame, DataFrame]:
    """User and item tables of several checkpoints in one, with each one's place in ``sweeps`` as ``model``."""
    schema = T.StructType([*FACTOR_SCHEMA, T.StructField("sweep", T.IntegerType())])
    return tuple(
        spark.read.schema(schema).option("basePath", folder)
        .parquet(*(f"{_sweep_path(folder, sweep)}/{side}" for sweep in sweeps))
        .select("id", "bias", "factors", (F.col("sweep") - sweeps[0]).alias("model"))
        for side in ("users", "items")
    )


def sweep_seconds(spark, folder: str, sweep: int) -> float:
    """Seconds from the start of training to the end of ``sweep``."""
    return float(read_note(spark, f"{_sweep_path(folder, sweep)}/seconds"))


class Ratings:
    """Ratings in numbered parts, prepared once for models of the parts before any of them.

    ``rows`` are (user, item, rating, part), without a part all part 0; rows with a NULL are ignored.
    """

    def __init__(self, rows: DataFrame, user_col: str = "user_id", item_col: str = "movie_id"):
        part = F.col("part") if "part" in rows.columns else F.lit(0)
        self.columns = [user_col, item_col, "rating"]
        self.rows = rows.select(
            F.col(user_col), F.col(item_col), F.col("rating").cast("double"), part.cast("smallint").alias("part")
        ).dropna().persist()
        self.parts = self.rows.groupBy("part").agg(
            F.count(F.lit(1)).alias("n"), _hash_total(self.columns).alias("hashes"), F.sum("rating").alias("ratings")
        ).collect()

    def before(self, part: int) -> tuple[int, object, float]:
        """Number, sum of hashes and mean of the ratings in the parts before ``part``."""
        known = [p for p in self.parts if p.part < part]
        n = sum(p.n for p in known)
        return n, sum(p.hashes for p in known) if known else None, sum(p.ratings for p in known) / n if n else 0.0

    @cached_property
    def by_user(self) -> RatingBlocks:
        return rating_blocks(self.rows, self.columns[0], self.columns[1])

    @cached_property
    def by_item(self) -> RatingBlocks:
        return rating_blocks(self.rows, self.columns[1], self.columns[0])

    def first_parts(self, axis: str) -> DataFrame:
        """Each id of an axis with the first part that has it."""
        column = self.columns[0] if axis == "user" else self.columns[1]
        return self.rows.groupBy(F.col(column).alias("id")).agg(F.min("part").alias("part")).select(
            F.lit(axis).alias("axis"), "id", "part"
        )

    def release(self) -> None:
        for name in ("by_user", "by_item"):
            if name in self.__dict__:
                self.__dict__.pop(name).release()
        self.rows.unpersist()


def train(
    rows: DataFrame,
    checkpoint_dir: str,
    dim: int = 15,
    reg: float = 0.05,
    sweeps: int = 10,
    seed: int = 13575,
    user_col: str = "user_id",
    item_col: str = "movie_id",
) -> MfModel:
    """:func:`train_before` on all ``rows`` (user, item, rating)."""
    ratings = Ratings(rows.select(user_col, item_col, "rating"), user_col, item_col)
    model = train_before(ratings, 1, checkpoint_dir, dim, reg, sweeps, seed)
    ratings.release()  # the returned model reads only its checkpointed tables
    return model


def train_before(
    ratings: Ratings, part: int, checkpoint_dir: str, dim: int = 15, reg: float = 0.05, sweeps: int = 10, seed: int = 13575
) -> MfModel:
    """Fit the parts before ``part`` by alternating ridge sweeps, checkpointing the factor tables after each sweep.

    The checkpoints lie in a folder of ``checkpoint_dir`` that is named for the
    rows and parameters (the returned model's ``folder``): training again on the
    same input resumes after the last complete sweep, other input starts afresh.
    """
    spark = ratings.rows.sparkSession
    count, hashes, b0 = ratings.before(part)
    folder = f"{checkpoint_dir}/{_key(count, hashes, dim, reg, seed)}"
    start = _resume_point(spark, folder, sweeps)
    if start == 0:
        for axis, table in (("user", "users"), ("movie", "items")):
            ids = ratings.first_parts(axis).where(F.col("part") < part)
            init = init_factors(ids.repartition(spark.sparkContext.defaultParallelism, "id"), dim, 0.02, seed)
            init.drop("axis").write.mode("overwrite").parquet(f"{_sweep_path(folder, 0)}/{table}")
        write_note(spark, f"{folder}/global_bias", repr(float(b0)))
    model = load_sweep(spark, folder, start, dim)
    began = time.time() - (sweep_seconds(spark, folder, start) if start else 0.0)
    for sweep in range(start + 1, sweeps + 1):
        path = _sweep_path(folder, sweep)
        users = ratings.by_user.fit(model.items, model.global_bias, dim, reg, f"{path}/users", part)
        items = ratings.by_item.fit(users, model.global_bias, dim, reg, f"{path}/items", part)
        model = MfModel(model.global_bias, users, items, dim, folder)
        write_note(spark, f"{path}/seconds", repr(time.time() - began))
    return model
