"""Truncated SVD of the row-centered, zero-filled user x item matrix.

The matrix is never densified.  With R the sparse cells (users x n items, gaps
are 0) and H = I - 11'/n, the centered matrix is A = R H and its item Gram
matrix is A'A = H (R'R) H.  R'R is summed on Spark from dense blocks of each
task's users (one matrix product per block); it is n x n whatever the number
of users, and n is checked against ``max_items`` before anything is collected.  Its top eigenvectors V
give the singular values (sigma = sqrt(lambda)) and the rank-k approximation
A V V'.  Because every V column is orthogonal to 1, a user's projection is
z_u = sum_i R_ui V_i over the user's cells only, and

    prediction(u, i) = mean_u + z_u . V_i,     mean_u = sum_i R_ui / n.

Eigenvalues within the rounding error of the Gram matrix are treated as zero,
which caps k at the rank of the centered matrix.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions import vectors as V
from ratewise.models.krylov import sparse_product
from ratewise.operators.scoring import top_k_unseen

# Largest item count whose Gram matrix may be collected (8 * n^2 bytes: 200 MB at 5000).
DEFAULT_MAX_ITEMS = 5000


@dataclass
class SvdModel:
    """Factor tables of a centered truncated SVD.

    user_factors: user, bias (the row mean over all n items), factors z_u = U_u * Sigma
    item_factors: item, factors (the row of V)
    spectrum: component (1-based), sigma
    """

    user_factors: DataFrame
    item_factors: DataFrame
    spectrum: DataFrame
    k: int
    n_items: int
    user_col: str
    item_col: str
    cached: list = field(default_factory=list)

    def release(self) -> None:
        """Unpersist the cached inputs; only valid once nothing lazy still reads them."""
        for frame in self.cached:
            frame.unpersist()
        self.cached = []

    def predict(self, users: DataFrame | None = None, score_col: str = "score") -> DataFrame:
        """Prediction for every (user, item) pair, optionally for a subset of users only.

        Users are restricted *before* the product with the (bounded) item table,
        which is broadcast; the result keeps the user partitioning.
        """
        uf = self.user_factors
        if users is not None:
            uf = uf.join(users.select(self.user_col).distinct(), self.user_col, "left_semi")
        return uf.crossJoin(F.broadcast(self.item_factors.withColumnRenamed("factors", "_item_factors"))).select(
            self.user_col,
            self.item_col,
            (F.col("bias") + V.dot(F.col("factors"), F.col("_item_factors"))).alias(score_col),
        )

    def recommend(self, seen: DataFrame, k: int = 10, users: DataFrame | None = None) -> DataFrame:
        """Top-k unseen model items per user: ``user, rank, item, score``.

        ``seen`` holds (user, item) pairs to exclude.  Ties go to the smaller item id.
        """
        u, i = self.user_col, self.item_col
        uf = self.user_factors
        if users is not None:
            uf = uf.join(users.select(u).distinct(), u, "left_semi")
        items = self.item_factors.withColumn("bias", F.lit(0.0))
        seen_items = seen.select(u, i).join(F.broadcast(items.select(i)), i, "left_semi")
        return top_k_unseen(uf, items, seen_items, k, u, i)

    def score_pairs(self, pairs: DataFrame, score_col: str = "score") -> DataFrame:
        """Left-join predictions onto given pairs; NULL for an unknown user or item."""
        items = self.item_factors.withColumnRenamed("factors", "_item_factors")
        return (
            pairs.join(self.user_factors, self.user_col, "left")
            .join(F.broadcast(items), self.item_col, "left")
            .withColumn(score_col, F.col("bias") + V.dot(F.col("factors"), F.col("_item_factors")))
            .drop("bias", "factors", "_item_factors")
        )

    def main_reasons(self, recommended: DataFrame, cells: DataFrame, value_col: str = "value") -> DataFrame:
        """Add ``reason`` and ``contribution``: the cell of the user that adds most to an item's score.

        With z_u and mean_u written out as sums over the user's ``cells`` (user, item,
        value), the score of item i is the sum of value * (1 / n + V_j . V_i) over the
        cells' items j.  Each term is a contribution; ties go to the smaller item.
        """
        u, i = self.user_col, self.item_col

        def with_factors(rows: DataFrame, name: str) -> DataFrame:
            factors = self.item_factors.select(F.col(i).alias(name), F.col("factors").alias(f"_{name}_factors"))
            return rows.join(F.broadcast(factors), name)  # one row for each of the model's items

        own = with_factors(cells.select(u, F.col(i).alias("reason"), F.col(value_col).alias("_value")), "reason")
        share = F.lit(1.0 / self.n_items) + V.dot(F.col("_reason_factors"), F.col(f"_{i}_factors"))
        terms = with_factors(recommended.select(u, i), i).join(own, u).select(
            u, i, F.struct((F.col("_value") * share).alias("contribution"), (-F.col("reason")).alias("behind")).alias("_term")
        )
        best = terms.groupBy(u, i).agg(F.max("_term").alias("_term"))
        return recommended.join(best, [u, i]).select(
            *recommended.columns, (-F.col("_term.behind")).alias("reason"), F.col("_term.contribution").alias("contribution")
        )


def _gram_block_sums(n: int, block_values: int = 4_000_000):
    """Per task: sum over its users of r_u r_u' (n x n), emitted as rows (i, row i).

    Cells come sorted by user.  Users are densified in blocks of at most
    ``block_values`` values; only the cells of the last user wait for the next batch.
    Self-contained so Python workers need no import of this package.
    """
    import pyarrow as pa

    chunk = max(1, block_values // max(n, 1))

    def add(gram, users, positions, values):
        row = np.cumsum(np.diff(users, prepend=users[:1]) != 0)
        for lo in range(0, row[-1] + 1 if len(row) else 0, chunk):
            part = slice(*np.searchsorted(row, [lo, lo + chunk]))
            block = np.zeros((row[part][-1] - lo + 1, n))
            block[row[part] - lo, positions[part]] = values[part]
            gram += block.T @ block

    def run(batches):
        gram = np.zeros((n, n))
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        for b in batches:
            if b.num_rows:
                held = [np.concatenate([h, b.column(c).to_numpy()]) for h, c in zip(held, ("_u", "_pos", "_v"))]
                done = np.searchsorted(held[0], held[0][-1])
                add(gram, *(h[:done] for h in held))
                held = [h[done:] for h in held]
        add(gram, *held)
        rows = np.flatnonzero(np.abs(gram).sum(axis=1) > 0)
        offsets = pa.array(np.arange(0, (len(rows) + 1) * n, n, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows.astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(gram[rows].reshape(-1)))],
            ["i", "g"],
        )

    return run


def _row_sums(n: int):
    """Sum the partial rows of each index i (all in this task after the shuffle)."""
    import pyarrow as pa

    def run(batches):
        acc = {}
        for b in batches:
            if b.num_rows:
                idx = b.column("i").to_numpy(zero_copy_only=False)
                vals = np.asarray(b.column("g").flatten().to_numpy(zero_copy_only=False), dtype=float).reshape(-1, n)
                for i, row in zip(idx, vals):
                    acc[i] = acc[i] + row if i in acc else row.copy()
        if acc:
            keys = np.array(sorted(acc), dtype=np.int64)
            mat = np.vstack([acc[k] for k in keys])
            offsets = pa.array(np.arange(0, (len(keys) + 1) * n, n, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1)))], ["i", "g"]
            )

    return run


def item_gram(cells: DataFrame, user_col: str, item_col: str, value_col: str, positions: DataFrame,
              n: int) -> np.ndarray:
    """R'R over item positions (n x n, n checked by the caller).

    Cells are shuffled by user; each task adds up dense blocks of its users'
    rows with one matrix product per block, and the per-task partial rows are
    summed per row index after a second, small shuffle.  Only the final n
    rows reach the driver.
    """
    c = cells.join(F.broadcast(positions), item_col).select(
        F.col(user_col).alias("_u"), F.col("_pos"), F.col(value_col).alias("_v")
    )
    partial = c.repartition("_u").sortWithinPartitions("_u").mapInArrow(_gram_block_sums(n), "i bigint, g array<double>")
    summed = partial.repartition("i").mapInArrow(_row_sums(n), "i bigint, g array<double>")
    gram = np.zeros((n, n))
    for row in summed.collect():  # n rows of n values, bounded by max_items
        gram[row["i"]] = row["g"]
    return (gram + gram.T) / 2.0


def top_eigen(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k eigenpairs of the centered Gram matrix H G H, dropping numerical zeros."""
    n = gram.shape[0]
    col_mean = gram.mean(axis=0, keepdims=True)
    row_mean = gram.mean(axis=1, keepdims=True)
    centered = gram - col_mean - row_mean + gram.mean()
    centered = (centered + centered.T) / 2.0
    lam, vec = np.linalg.eigh(centered)
    order = np.argsort(lam)[::-1]
    lam, vec = lam[order], vec[:, order]
    if n == 0 or lam[0] <= 0:
        return np.zeros(0), np.zeros((n, 0))
    keep = lam > np.finfo(float).eps * n * np.linalg.norm(gram)
    kk = int(min(k, keep.sum()))
    lam, vec = lam[:kk], vec[:, :kk]
    # Remove the tiny component along 1 left by rounding, so z_u needs only the cells.
    vec = vec - vec.mean(axis=0, keepdims=True)
    vec = vec / np.linalg.norm(vec, axis=0, keepdims=True)
    # Fix the arbitrary sign for reproducible factor tables.
    signs = np.sign(vec[np.argmax(np.abs(vec), axis=0), np.arange(kk)])
    return lam, vec * np.where(signs == 0, 1.0, signs)


def fit_centered_svd(
    cells: DataFrame,
    k: int = 50,
    user_col: str = "user_id",
    item_col: str = "item_id",
    value_col: str = "value",
    max_items: int = DEFAULT_MAX_ITEMS,
) -> SvdModel:
    """Fit the rank-min(k, rank) SVD of the centered matrix of ``cells``.

    ``cells`` holds one row per (user, item) with its value; its distinct items
    are the matrix columns and its distinct users the rows.
    """
    spark = cells.sparkSession
    cells = cells.select(user_col, item_col, F.col(value_col).cast("double").alias("_value")).persist()
    items = cells.select(item_col).distinct()
    n = items.count()
    if n > max_items:
        raise ValueError(
            f"{n} item columns exceed max_items={max_items}; the n x n Gram matrix would not fit the driver"
        )
    item_ids = sorted(r[0] for r in items.collect())  # bounded by max_items
    pos_schema = T.StructType([T.StructField(item_col, T.LongType()), T.StructField("_pos", T.IntegerType())])
    positions = spark.createDataFrame([(int(i), p) for p, i in enumerate(item_ids)], pos_schema)

    gram = item_gram(cells, user_col, item_col, "_value", positions, n)
    lam, vec = top_eigen(gram, k)
    kk = len(lam)

    item_schema = T.StructType(
        [T.StructField(item_col, T.LongType()), T.StructField("factors", T.ArrayType(T.DoubleType()))]
    )
    item_factors = spark.createDataFrame(
        [(int(item_ids[p]), [float(x) for x in vec[p]]) for p in range(n)], item_schema
    )
    spectrum = spark.createDataFrame(
        [(c + 1, float(np.sqrt(lam[c]))) for c in range(kk)],
        T.StructType([T.StructField("component", T.IntegerType()), T.StructField("sigma", T.DoubleType())]),
    )
    # z_u = sum over the user's cells of value * V_i; one more column of 1 / n gives the row mean.
    columns = item_factors.select(F.col(item_col).alias("key"), F.concat("factors", F.array(F.lit(1.0 / max(n, 1)))).alias("vec"))
    user_factors = sparse_product(
        cells.select(F.col(user_col).alias("user"), F.col(item_col).alias("item"), F.col("_value").alias("value")),
        columns, "item", "user",
    ).select(
        F.col("key").alias(user_col), F.element_at("vec", -1).alias("bias"), F.slice("vec", 1, kk).alias("factors")
    )
    return SvdModel(user_factors, item_factors, spectrum, kk, n, user_col, item_col, [cells])


def save_model(model: SvdModel, path: str) -> SvdModel:
    """Write the factor tables and singular values under ``path``; return a model reading them."""
    spark = model.user_factors.sparkSession
    parts = {}
    for name in ("user_factors", "item_factors", "spectrum"):
        getattr(model, name).write.mode("overwrite").parquet(f"{path}/{name}")
        parts[name] = spark.read.parquet(f"{path}/{name}")
    model.release()  # the saved copy reads only the written tables
    return SvdModel(
        parts["user_factors"], parts["item_factors"], parts["spectrum"], model.k, model.n_items,
        model.user_col, model.item_col,
    )
