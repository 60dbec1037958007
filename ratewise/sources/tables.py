"""Loading the input tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Readers
select only the columns a job needs so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JOB_ACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("job_no", T.LongType()),
        T.StructField("log_date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

MOVIE_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.LongType()),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name``; with ``columns`` only those are scanned."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def job_actions(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return load(spark, tables_dir, "job_actions", *columns)


def job_posts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return load(spark, tables_dir, "job_posts", *columns)


def apply_pairs(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return load(spark, tables_dir, "apply_pairs", *columns)


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "raw_lines", "file_name", "line_no", "line")


def movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "movie_ratings", "user_id", "movie_id", "rating", "rated_at")


def movies(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return load(spark, tables_dir, "movies", *(columns or ("movie_id", "title", "genres")))


def movie_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "movie_links", "movie_id", "imdb_id", "tmdb_id")
