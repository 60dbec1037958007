"""Contiguous shards of near-equal size.

Documents are ordered by id over range partitions.  The partitions' totals give
every partition its start in the whole, a running sum inside the partition gives
every document its own, and shards are cut where this prefix sum passes equal
parts of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

SHARDS = 40
#: Bytes that storing a document takes besides its text.
ROW_BYTES = 16


def shard(docs: DataFrame, shards: int = SHARDS, row_bytes: int = ROW_BYTES) -> DataFrame:
    """Assign every row of ``docs`` to one of ``shards`` runs of consecutive ids.

    Returns doc_id, size (UTF-8 bytes of the text plus ``row_bytes``),
    text_crc32, shard and slot (position in the shard, from 0).  A shard's bytes
    differ from an equal part of the total by less than its outermost documents.
    A null text has no bytes, a null id comes first, rows that repeat an id lie
    side by side; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    order = ["doc_id", "text_crc32", "size"]
    ranged = write_table(
        docs.select("doc_id", (F.octet_length(text) + row_bytes).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
        new_run_dir(spark, "shard-ranges"),
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))  # a row for each partition
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
            F.sum("bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    inside = Window.partitionBy("part").orderBy(*order)
    middle = 2 * (F.col("first_byte") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))) - F.col("size")
    placed = write_table(
        ranged.join(F.broadcast(starts), "part")
        .withColumn("shard", F.floor(middle / (2 * F.col("total")) * shards).cast("int"))
        .withColumn("position", F.col("first_row") + F.row_number().over(inside))
        .select(*order, "shard", "position"),
        new_run_dir(spark, "shard-positions"),
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))  # a row for each shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document of the corpus; shards are near equal in bytes."""
    return shard(load(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
