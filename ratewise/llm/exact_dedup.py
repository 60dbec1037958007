"""Exact duplicates, equal up to the case of A-Z.

Texts are compared by SHA-256.  Misra-Gries summaries of the tasks name the
digests that may be frequent; their exact counts and winners are verified over
all rows and broadcast, so copies of a frequent text are settled where they are
read.  The other digests go through an ordinary shuffle, in which no digest
holds more than one row in ``HEAVY``.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.llm.texts import map_texts, text_bytes, with_row_keys
from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

#: A digest is frequent if it has more than one in so many rows; so many at most can be.
HEAVY = 1000


def text_digest(text: str) -> bytes:
    """SHA-256 of the text in UTF-8 with A-Z (no other letters) lower-cased."""
    return hashlib.sha256(text_bytes(text).lower()).digest()


def _prune(counts: Counter, keep: int) -> Counter:
    """The Misra-Gries reduction: take the (keep + 1)-th largest count off all, drop what is not above."""
    if len(counts) <= keep:
        return counts
    off = sorted(counts.values(), reverse=True)[keep]
    return Counter({k: n - off for k, n in counts.items() if n > off})


def frequent_candidates(digests: DataFrame, keep: int = HEAVY) -> list[bytes]:
    """At most ``keep`` digests, among them all that more than one in ``keep`` rows has."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(batch.column("digest").to_pylist())
            counts = _prune(counts, keep)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["digest", "n"]
        )

    merged = digests.select("digest").mapInArrow(summary, "digest binary, n bigint").groupBy("digest").agg(
        F.sum("n").alias("n")
    )
    top = merged.orderBy(F.desc("n"), "digest").limit(keep + 1).collect()
    return [bytes(d) for d in _prune(Counter({r.digest: r.n for r in top}), keep)]


def resolve(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns a row for each row of ``docs``: doc_id, keep_id (largest id of the
    group), group_size, kept, text_sha256, and the column ``key`` if one is named that
    differs in every row.  A null text equals the empty one; a null id never wins
    unless its whole group has none; of rows that repeat an id and its text one at
    most stays.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    number = key or "row_key"
    rows = docs if key else docs.select("doc_id", "text", F.monotonically_increasing_id().alias(number))
    digests = write_table(
        map_texts(
            rows, lambda text: (text_digest(text),), [("digest", pa.binary(), T.BinaryType())], carry=("doc_id", number)
        ),
        new_run_dir(spark, "text-digests"),
    )
    winner = (F.max(F.struct("doc_id", number)).alias("winner"), F.count(F.lit(1)).alias("group_size"))
    candidates = spark.createDataFrame([(d,) for d in frequent_candidates(digests)], "digest binary")
    verified = (
        digests.join(F.broadcast(candidates), "digest").groupBy("digest").agg(*winner)
        .where(F.col("group_size") > F.lit(digests.count() / HEAVY))
    )
    frequent = write_table(verified, new_run_dir(spark, "frequent-digests"))
    rest = digests.join(F.broadcast(frequent), "digest", "left_anti")
    settled = digests.join(F.broadcast(frequent), "digest").unionByName(
        rest.join(rest.groupBy("digest").agg(*winner), "digest")
    )
    return settled.select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col(number) == F.col(f"winner.{number}")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *([key] if key else []),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact-duplicate decision for every document of the corpus."""
    return resolve(load(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text, unchanged."""
    keyed, key = with_row_keys(docs)
    dropped = write_table(
        resolve(keyed, key).where("not kept").select(key), new_run_dir(docs.sparkSession, "exact-duplicates-dropped")
    )
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)
