"""Exact split sizes, balanced batches, bootstrap draws and approximate summaries."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ratewise.operators import approx
from ratewise.operators.ranking import global_rank


def _rows(spark, n):
    return spark.createDataFrame([(i, i % 3, float(i % 5)) for i in range(n)], "user_id bigint, movie_id bigint, rating double")


def test_global_rank_is_dense(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranks = [r._rank for r in global_rank(df, [F.col("v").asc()], 7).orderBy("v").collect()]
    assert ranks == list(range(1000))


def test_heavy_hitters_with_a_hot_key(spark):
    # One key holds a third of all rows; many keys are rare.
    keys = [1] * 3000 + [2] * 20 + list(range(100, 6100))
    df = spark.createDataFrame([(k,) for k in keys], "job_no bigint").repartition(6)
    got = {r.job_no: r.est_count for r in approx.heavy_hitters(df, "job_no", 0.001, 0.0001).collect()}
    n = len(keys)
    assert 1 in got and abs(got[1] - 3000) <= 0.0001 * n
    assert 2 in got and all(k in (1, 2) for k in got)


def test_quantiles_within_rank_tolerance(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1, 101)], "movie_id bigint, rating double")
    row = approx.approx_quantiles(df, "movie_id", "rating").first()
    assert row.n == 100 and abs(row.p50 - 50) <= 2 and abs(row.p90 - 90) <= 2
