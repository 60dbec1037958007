"""Incremental ingestion of landed action-log files.

Landing files hold one row per physical line ``(file_name, line_no, line)``.
A file stream picks up new files (one per micro-batch by default); each
micro-batch is parsed and scored with the same rules as the batch job, and
its accepted rows and rejected lines are written to folders named after the
micro-batch id.  The checkpoint records which files each micro-batch took, so
after a stop the query neither skips nor repeats a file, and a replayed
micro-batch overwrites its own folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.landing import score_action_lines
from ratewise.sources.tables import RAW_LINES_SCHEMA
from ratewise.sources.store import path_exists
from ratewise.streaming.jobs import read_stream

SCORED_COLUMNS = ["file_name", "line_no", "uid", "job_no", "action", "score", "extra"]


def ingest_action_files(spark: SparkSession, source: str, out_dir: str, prefix: str = "user_log_",
                        files_per_batch: int = 1) -> DataFrame:
    """Parse and score newly landed action-log files; return the scored table so far.

    Accepted rows go to ``out_dir/scored/batch=<id>``, rejected lines with
    their reason to ``out_dir/quarantine/batch=<id>``.
    """
    out = out_dir.rstrip("/")
    lines = read_stream(spark, source, RAW_LINES_SCHEMA, files_per_batch).where(F.col("file_name").startswith(prefix))

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = score_action_lines(batch).persist()
        parsed.where(F.col("reason").isNull()).select(*SCORED_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/scored/batch={batch_id}"
        )
        parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    query = (
        lines.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, f"{out}/scored"):
        return spark.createDataFrame([], "file_name string, line_no bigint, uid bigint, job_no bigint, "
                                         "action string, score double, extra string")
    return spark.read.parquet(f"{out}/scored").select(*SCORED_COLUMNS)
