"""Merging daily arrival batches into a latest-action-per-pair table.

The target holds, per (uid, job_no), the action with the greatest
(logged_at, event_id) and the number of distinct event ids seen.  A batch is
the rows received on one calendar day.

Every run compares the received days with those merged before, by row count and
content, and merges all new or changed days in one job.  The latest action is a
maximum and events are counted once by id, so the target depends neither on the
order of days nor on merging one again: a backfilled day counts in full, a
repeated day changes nothing.  Each run writes a new version of the target; the
list of merged days is written last and commits it, so a run that stopped midway
leaves the version before it in force.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.actions import action_score
from ratewise.sources.store import path_exists, write_table

TARGET_SCHEMA = (
    "uid bigint, job_no bigint, action string, score double, logged_at timestamp_ntz, event_id bigint, n_events bigint"
)
PAIR = ["uid", "job_no"]


def last_version(spark: SparkSession, out: str) -> int:
    """The newest committed version, 0 before the first."""
    return next(n for n in count() if not path_exists(spark, f"{out}/days/version={n + 1}/_SUCCESS"))


def pending_days(rows: DataFrame, merged: DataFrame | None) -> DataFrame:
    """The received days (day, rows, content) that are new or differ from when they were merged."""
    days = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*PAIR, "event_id", "logged_at", "action").cast("decimal(38,0)")).alias("content"),
    )
    return days if merged is None else days.join(merged, ["day", "rows", "content"], "left_anti")


def merge_daily_batches(spark: SparkSession, actions: DataFrame, out_dir: str) -> DataFrame:
    """Merge every received day that is new or has changed; return the current target."""
    out = out_dir.rstrip("/")
    rows = actions.where(F.col("job_no").isNotNull()).select(
        F.to_date("received_at").alias("day"), *PAIR, "event_id", "logged_at", "action"
    )
    version = last_version(spark, out)
    merged = (
        spark.read.parquet(f"{out}/days").where(F.col("version") <= version).drop("version") if version else None
    )  # a run that stopped while it wrote its days has left some without committing them
    pending = write_table(pending_days(rows, merged), f"{out}/pending/version={version + 1}")
    if pending.isEmpty():
        return current_target(spark, out, version)

    batch = rows.join(F.broadcast(pending.select("day")), "day")  # a row for each calendar day
    events = batch.select(*PAIR, "event_id").distinct()
    if version:
        seen = spark.read.parquet(f"{out}/events").where(F.col("version") <= version).drop("version")
        events = events.join(seen, [*PAIR, "event_id"], "left_anti")
    events = write_table(events, f"{out}/events/version={version + 1}")
    latest = F.struct("logged_at", "event_id", "action").alias("latest")
    pieces = batch.select(*PAIR, latest, F.lit(0).cast("bigint").alias("n_events")).unionByName(
        events.select(*PAIR, F.lit(1).cast("bigint").alias("n_events")), allowMissingColumns=True
    )
    if version:
        pieces = pieces.unionByName(spark.read.parquet(f"{out}/pairs/version={version}"))
    pieces.groupBy(*PAIR).agg(F.max("latest").alias("latest"), F.sum("n_events").alias("n_events")).write.mode(
        "overwrite"
    ).parquet(f"{out}/pairs/version={version + 1}")
    write_table(pending, f"{out}/days/version={version + 1}")
    return current_target(spark, out, version + 1)


def current_target(spark: SparkSession, out: str, version: int) -> DataFrame:
    """The target table as of ``version``."""
    if not version:
        return spark.createDataFrame([], TARGET_SCHEMA)
    return spark.read.parquet(f"{out}/pairs/version={version}").select(
        *PAIR, F.col("latest.action").alias("action"), action_score(F.col("latest.action")).alias("score"),
        F.col("latest.logged_at").alias("logged_at"), F.col("latest.event_id").alias("event_id"), "n_events",
    )
