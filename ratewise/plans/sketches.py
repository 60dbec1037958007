"""Approximate, single-pass summaries of the action log and the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import approx
from ratewise.sources import tables


def approx_job_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per job (HyperLogLog) with exact row counts."""
    return approx.approx_reach(tables.job_actions(spark, tables_dir, "job_no", "uid"), "job_no", "uid")


def approx_top_jobs(spark: SparkSession, tables_dir: str, share: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Jobs holding at least 0.1% of the logged actions, found with bounded-memory summaries."""
    return approx.heavy_hitters(tables.job_actions(spark, tables_dir, "job_no"), "job_no", share, eps)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 2000) -> DataFrame:
    """Per movie: rating count, approximate median and 90th percentile."""
    return approx.approx_quantiles(tables.movie_ratings(spark, tables_dir), "movie_id", "rating", accuracy)
