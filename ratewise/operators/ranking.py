"""Ranking: most-active keys, per-user top-k and a distributed global row rank."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_by_count(df: DataFrame, key: str, n: int, count_col: str = "n") -> DataFrame:
    """The ``n`` non-null values of ``key`` with most rows, ties by smaller key.

    Returns ``rank, key, count`` with at most ``n`` rows.  Counting is a partial
    (map-side) aggregation, so a hot key costs one row per map task; the final
    ordering is a bounded top-n (``TakeOrderedAndProject``), never a global sort.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(n)
    # The window runs over at most n rows, after the limit.
    w = Window.orderBy(F.desc(count_col), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_col)


def top_k_per_group(
    df: DataFrame,
    group: str,
    k: int,
    order: list[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each ``group`` under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= k)
    )


def global_rank(df: DataFrame, order: list[Column], num_buckets: int | None = None,
                rank_col: str = "_rank") -> DataFrame:
    """Add a 0-based position of every row under ``order`` without a one-task sort.

    Rows are range-partitioned on the order (Spark samples the boundaries) and
    sorted within each partition; a row's position is its offset inside the
    partition plus the number of rows in earlier partitions.  The per-partition
    counts are one small row per partition.  ``order`` must be total up to
    identical rows, which may then swap positions harmlessly.
    """
    # Without an explicit count, AQE may merge adjacent ranges, which keeps the order.
    ranged_input = df.repartitionByRange(num_buckets, *order) if num_buckets else df.repartitionByRange(*order)
    ranged = (
        ranged_input.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_offset", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    ).persist(StorageLevel.DISK_ONLY)  # outlives this call (the result is lazy), so keep it off the heap
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    return (
        ranged.join(F.broadcast(starts), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_start"))
        .drop("_part", "_offset", "_start")
    )
