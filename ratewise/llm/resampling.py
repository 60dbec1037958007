"""Importance resampling towards a target distribution.

Words (and runs of words) fall into hashed buckets.  A bucket's gain says how much
more often target texts use it than the corpus does; a document's weight is the sum
of the gains of its words.  With Gumbel noise added to the weights, the documents of
the highest scores are a sample without replacement in proportion to their
likelihood ratios.  A distributed radix sort ranks them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.radix import with_ranks
from ratewise.llm.texts import letter_words, slices
from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN_WORDS = 1
#: Documents of fewer words are not drawn; of the others, so many percent are.
LEAST_WORDS = 20
PERCENT = 10
#: Gains and noise are counted in thousandths.
UNIT = 1000
SEED = 2024


def bucketed_features(texts: pa.Array, buckets: int, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every feature of ``texts``, and the number of words of each text."""
    tokens, counts = letter_words(texts)
    words, ids = tokens.dictionary.to_pylist(), tokens.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    sums = np.array([zlib.crc32(word) for word in words], np.int64)
    feature, found, owners = ids, [sums[ids] % buckets], [owner]
    for more in range(1, run_words):  # a run's checksum goes on from that of the run without its last word
        inside = owner[more:] == owner[:len(owner) - more]
        pairs, feature_ = np.unique(feature[:len(ids) - more] * len(words) + ids[more:], return_inverse=True)
        sums = np.array([zlib.crc32(b" " + words[p % len(words)], int(sums[p // len(words)])) for p in pairs], np.int64)
        feature = feature_
        found.append(sums[feature][inside] % buckets)
        owners.append(owner[more:][inside])
    return np.concatenate(found), np.concatenate(owners), counts


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, run_words: int = RUN_WORDS) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in slices(batch):
                n += np.bincount(bucketed_features(piece.column("text"), buckets, run_words)[0], minlength=buckets)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    summed = texts.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in summed.collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of the smoothed shares of each bucket in the target and in the corpus, in thousandths."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([
        math.floor(UNIT * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, run_words: int = RUN_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of its features' gains, of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                bucket, owner, words = bucketed_features(piece.column("text"), len(gains), run_words)
                # Sums of whole numbers are exact in doubles up to 2 ** 53.
                weight = np.bincount(owner, gains[bucket], len(piece)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), *map(pa.array, (words, np.bincount(owner, minlength=len(piece)), weight))],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS, run_words: int = RUN_WORDS, seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words so that they read like ``target`` (text).

    Returns, for every row of ``docs`` (doc_id a whole number, text): doc_id, n_words,
    n_features, weight, score and rank (from 1, by falling score, ties by smaller id;
    null if not drawn).  The noise depends on the seed and the id alone, so repeated
    rows score alike, and a row without an id has no score and is never drawn.  A
    null text has no words.
    """
    spark = docs.sparkSession
    gains = bucket_gains(*(bucket_counts(texts, buckets, run_words) for texts in (docs, target)))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-UNIT * F.log(-F.log((drawn.cast("bigint") + 0.5) / float(1 << 32))))
    scored = write_table(
        weigh(docs, gains, run_words).withColumn("score", F.col("weight") + noise), new_run_dir(spark, "resampling-scores")
    )
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    ranked = with_ranks(scored.where(takes_part).withColumn("behind", -F.col("score")), ["behind", "doc_id"])
    size = scored.where(takes_part).count() * percent // 100
    return ranked.drop("behind").withColumn("rank", F.when(F.col("rank") <= size, F.col("rank"))).unionByName(
        scored.where(~takes_part).withColumn("rank", F.lit(None).cast("bigint"))
    )


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the corpus, drawn to read like the passages of ``benchmark``; the other documents have no rank."""
    found = resample(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark", "text"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
