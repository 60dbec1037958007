"""What the columns of an undeclared text table hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER = r"\A-?[0-9]+\z"
NUMBER = r"\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\z"


def profile_columns(table: DataFrame) -> DataFrame:
    """``column_name``, ``type``, ``n_rows``, ``n_empty`` and ``n_distinct`` of every (string) column.

    The type follows from all values: integer (fits bigint), number or text; a
    column without values is text.  Null and empty values are the same; numbers
    are compared by value.
    """
    spark = table.sparkSession
    value = F.nullif(F.col("value"), F.lit(""))
    counted = (
        table.unpivot([], table.columns, "column_name", "value")
        .groupBy("column_name", value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    )
    fits_bigint = F.when(F.col("value").isNotNull(), F.col("value").try_cast("bigint").isNotNull())
    kinds = counted.groupBy("column_name").agg(
        F.when(F.every(F.col("value").rlike(INTEGER) & fits_bigint), "integer")
        .when(F.every(F.col("value").rlike(NUMBER)), "number").otherwise("text").alias("type"),
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_empty"),
    )
    by_value = (
        F.when(F.col("type") == "integer", F.col("value").try_cast("bigint").cast("string"))
        .when(F.col("type") == "number", (F.col("value").try_cast("double") + F.lit(0.0)).cast("string"))
        .otherwise(F.col("value"))
    )
    distinct = counted.join(F.broadcast(kinds), "column_name").groupBy("column_name").agg(  # a row for each column
        F.count_distinct(by_value).alias("n_distinct")
    )
    names = spark.createDataFrame([(name,) for name in table.columns], "column_name string")
    return names.join(kinds, "column_name", "left").join(distinct, "column_name", "left").select(
        "column_name", F.coalesce("type", F.lit("text")).alias("type"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_empty", "n_distinct")],
    )
