"""Nearest vectors by multi-index hashing.

A rotation learned from a sample turns vectors into binary codes that keep near
vectors near.  Codes are split into substrings and each substring is indexed.
If two codes differ in at most r bits, then in one of m substrings they differ
in at most r / m: probing every substring with that smaller radius finds all
codes within r.  What is found is ranked by the inner product of the original
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

NEIGHBOURS = 20
QUERY_EVERY = 20
CODE_BITS = 128
#: Rows from which the rotation is learned, at most.
SAMPLE_ROWS = 10_000
#: Queries whose true neighbours set the search radius, and the share of these that it must reach.
PROBES = 256
REACH = 0.98
#: Vectors and queries that are searched together in a task, at most about.
INDEX_ROWS = 1 << 16
QUERY_ROWS = 1 << 15
SEED = 9

_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class BinaryCodes:
    """Signs of rotated vectors; ``longest`` is the largest norm of all vectors."""

    mean: np.ndarray
    rotation: np.ndarray
    longest: float

    def _lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Unit vectors with one more dimension, whose angles order as the inner products do."""
        x = vectors / self.longest
        norms = np.einsum("ij,ij->i", x, x)
        if query:
            return np.hstack([x / np.sqrt(np.maximum(norms, 1e-300))[:, None], np.zeros((len(x), 1))])
        return np.hstack([x, np.sqrt(np.maximum(1 - norms, 0))[:, None]])

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as rows of bytes; each byte is a substring."""
        return np.packbits((self._lift(vectors, query) - self.mean) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, longest: float, bits: int = CODE_BITS, rounds: int = 20) -> BinaryCodes:
    """Alternate between the signs of the rotated sample and the rotation that fits them best.

    A rotation gives as many bits as vectors have dimensions; several from
    different starts make up the code.
    """
    codes = BinaryCodes(np.zeros(sample.shape[1] + 1), np.zeros((sample.shape[1] + 1, 0)), longest)
    lifted = codes._lift(sample, query=False)
    codes.mean = lifted.mean(axis=0)
    codes.mean[:-1] = 0  # queries and vectors are compared by direction; only the added dimension is centred
    random = np.random.default_rng(SEED)
    width = lifted.shape[1]
    parts = []
    for _ in range(-(-bits // width)):
        rotation = np.linalg.qr(random.standard_normal((width, width)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd((lifted - codes.mean).T @ np.sign((lifted - codes.mean) @ rotation))
            rotation = left @ right
        parts.append(rotation)
    codes.rotation = np.hstack(parts)[:, :bits]
    return codes


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


class SubstringIndex:
    """For every substring and each of its values, a bitmap of the rows within the probing radius."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes = codes
        self.radius = radius
        rows, parts = codes.shape
        self.near = []
        for part in range(parts):
            # r = m * q + e: probing e + 1 substrings to q bits and the others to q - 1 misses nothing.
            reach = radius // parts - (part > radius % parts)
            members = np.zeros((256, rows), bool)
            members[codes[:, part], np.arange(rows)] = True
            packed = np.packbits(members, axis=1)
            self.near.append(np.stack([
                np.bitwise_or.reduce(packed[_BYTE_DISTANCE[value] <= reach], axis=0) for value in range(256)
            ]))

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows whose codes lie within the radius; the ``least`` nearest codes if these are fewer."""
        found = np.bitwise_or.reduce([near[value] for near, value in zip(self.near, code, strict=True)], axis=0)
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= self.radius]
        if len(rows) >= min(least, len(self.codes)):
            return rows
        distance = np.bitwise_count(self.codes ^ code).sum(axis=1)
        return np.flatnonzero(distance <= np.partition(distance, min(least, len(distance)) - 1)[min(least, len(distance)) - 1])


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (doubles), its length ``width`` and ``norm`` of the rows that take part.

    Left out are rows without an id and vectors that are null, empty or zero or
    hold null or non-finite components.  Rows that repeat an id count once.
    """
    whole = F.col("embedding").cast("array<double>")
    fine = F.forall(whole, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (
        vectors.where("vec_id is not null").where(fine).groupBy("vec_id").agg(F.max(whole).alias("vector"))
        .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
        .where("norm > 0").withColumn("width", F.size("vector"))
    )


def _radius(rows: DataFrame, codes: BinaryCodes, probes: pa.Table, count: int) -> int:
    """The bits within which ``REACH`` of the true neighbours of ``probes`` lie, searched among all ``rows``."""
    queries, own = _matrix(probes), probes.column("vec_id").to_numpy()
    query_codes = codes.encode(queries, query=True)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch)
            scores = queries @ vectors.T
            scores[own[:, None] == ids] = -np.inf
            top = np.argsort(-scores, axis=1)[:, :count]
            bits = np.bitwise_count(codes.encode(vectors)[top] ^ query_codes[:, None]).sum(axis=2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(queries)), top.shape[1])),
                 pa.array(np.take_along_axis(scores, top, axis=1).ravel()), pa.array(bits.ravel().astype(np.int64))],
                ["probe", "score", "bits"],
            )

    found = rows.select("vec_id", "vector").mapInArrow(nearest, "probe bigint, score double, bits bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"))))
    return ranked.where(F.col("rank") <= count).agg(F.percentile("bits", F.lit(REACH))).first()[0] or 0


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` vectors with the largest inner product to each query.

    Both frames have vec_id and embedding; a query never finds its own id.
    Returns query_id, rank (from 1), vec_id and score (in double precision),
    ties by smaller vec_id.  What :func:`usable_vectors` leaves out takes no
    part.  Vectors of different lengths have no inner product: each length is
    searched by itself.  With fewer than ``count`` candidates all are returned,
    from an empty table nothing.
    """
    spark = vectors.sparkSession
    rows = write_table(usable_vectors(vectors), new_run_dir(spark, "vectors"))
    asked = write_table(usable_vectors(queries), new_run_dir(spark, "vector-queries"))
    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    # A row for each length, of which an embedding model has one and faulty rows add a few.
    lengths = rows.groupBy("width").agg(F.count(F.lit(1)), F.max("norm")).join(
        asked.groupBy("width").agg(F.count(F.lit(1)).alias("asked")), "width"
    )
    for width, total, longest, wanted in lengths.collect():
        of_width = (frame.where(F.col("width") == width) for frame in (rows, asked))
        found = found.unionByName(_search(*of_width, total, wanted, longest, count))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(rows: DataFrame, asked: DataFrame, total: int, wanted: int, longest: float, count: int) -> DataFrame:
    """The nearest of ``rows`` to each of ``asked`` in every part of the index; all vectors have one length."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "vector").toArrow()
    codes = learn_codes(_matrix(sample), longest)
    radius = int(np.ceil(_radius(rows, codes, sample.slice(0, PROBES), count)))
    # Every part of the index meets every block of queries, so large parts send the fewest rows; a small
    # table is still cut into a part for each core.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    shards, blocks = max(-(-total // INDEX_ROWS), min(cores, -(-total // 4096))), -(-wanted // QUERY_ROWS)

    def dealt(frame: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        """Each row in its own part, repeated for every part of the other side."""
        return frame.select(
            "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other),
        ).groupBy("shard", "block")

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if index.num_rows and asked.num_rows:
            ids, members = index.column("vec_id").to_numpy(), _matrix(index)
            substrings = SubstringIndex(codes.encode(members), radius)
            wanted = _matrix(asked)
            for own, query, code in zip(
                asked.column("vec_id").to_numpy(), wanted, codes.encode(wanted, query=True), strict=True
            ):
                near = substrings.within(code, count + 1)
                near = near[ids[near] != own]
                scores = (members[near] * query).sum(axis=1)
                top = best(scores, ids[near], count)
                found.append((np.full(len(top), own), ids[near][top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return dealt(rows, "shard", shards, "block", blocks).cogroup(
        dealt(asked, "block", blocks, "shard", shards)
    ).applyInArrow(search, "query_id bigint, vec_id bigint, score double")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every 20th one."""
    vectors = load(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
