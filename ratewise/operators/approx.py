"""One-pass approximate aggregates with bounded memory per group.

* reach: HyperLogLog distinct counts (``hll_sketch_agg``).
* heavy hitters: frequent-items sketches (``approx_top_k``).
* quantiles: Greenwald-Khanna style sketches (``percentile_approx``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_reach(rows: DataFrame, key: str, who: str, index_bits: int = 14) -> DataFrame:
    """Estimated distinct ``who`` per ``key`` and exact row counts.

    A sketch has up to 2^``index_bits`` registers (14: a standard error below 1%)
    and is smaller as long as its key has few members.
    """
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(who, index_bits)).cast("double").alias("approx_users"),
             F.count(F.lit(1)).alias("n_rows"))
    )


def heavy_hitters(rows: DataFrame, key: str, share: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Keys with at least ``share`` of the non-null rows, counts within ``eps * n``.

    One frequent-items sketch for each task, merged; it tracks ten times the
    1 / ``eps`` keys that the bound needs, whatever the number of keys.  Every key at
    or above ``share`` appears and none below ``share - eps``.
    """
    most = math.ceil(1 / (share - eps))  # keys that can have so large a share
    found = rows.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(most), F.lit(math.ceil(10 / eps))).alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        found.select("n", F.explode("top").alias("top"))
        .where(F.col("top.count") >= F.lit(share - eps / 2) * F.col("n"))
        .select(F.col("top.item").alias(key), F.col("top.count").alias("est_count"))
    )


def approx_quantiles(rows: DataFrame, key: str, value: str, accuracy: int = 2000) -> DataFrame:
    """Per ``key``: exact row count and approximate median and 90th percentile of ``value``.

    The sketch's rank error is at most n / accuracy.
    """
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (
        rows.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(key, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
