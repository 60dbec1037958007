"""Relational operators over the job-site action log and job catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions import action_score
from ratewise.operators.ranking import top_by_count


def scored_actions(actions: DataFrame) -> DataFrame:
    """Map each action to its implicit score; every row is kept, unknown actions unscored.

    Only the action column is mapped; ``extra`` carries ``source`` unchanged
    even when it spells an action name.
    """
    return actions.select(
        "event_id",
        "uid",
        "job_no",
        action_score(F.col("action")).alias("score"),
        "action",
        F.col("source").alias("extra"),
    )


def latest_postings(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per job_no: the posting with the latest ``updated_at``, ties by greater title.

    ``max(struct(updated_at, job, ...))`` picks whole rows with a partial
    aggregation, so a job posted many times never multiplies rows downstream.
    """
    extra = [c for c in dict.fromkeys(columns) if c not in ("job", "updated_at")]
    latest = posts.groupBy("job_no").agg(F.max(F.struct("updated_at", "job", *extra)).alias("_latest"))
    return latest.select("job_no", *[F.col(f"_latest.{c}").alias(c) for c in ["job", *extra]])


def attach_latest_title(rows: DataFrame, posts: DataFrame, *columns: str) -> DataFrame:
    """Left-join the current title (and ``columns``) of each row's job; misses give NULL."""
    cols = list(dict.fromkeys(["job", *columns]))
    return rows.join(latest_postings(posts, *cols).select("job_no", *cols), "job_no", "left")


def top_jobs(actions: DataFrame, n: int = 600) -> DataFrame:
    """The ``n`` job_nos with most rows (every row counts), ties by smaller job_no."""
    return top_by_count(actions, "job_no", n)


def keep_top_jobs(actions: DataFrame, n: int = 600) -> DataFrame:
    """Rows of the ``n`` most active jobs; the top list is bounded by ``n`` and broadcast."""
    top = top_jobs(actions, n).select("job_no")
    return actions.join(F.broadcast(top), "job_no", "left_semi").select(*actions.columns)


def pair_mean_scores(scored: DataFrame) -> DataFrame:
    """Mean and count of the non-null scores of each (uid, job_no)."""
    return (
        scored.where(F.col("job_no").isNotNull() & F.col("score").isNotNull())
        .groupBy("uid", "job_no")
        .agg(F.avg("score").alias("mean_score"), F.count("score").alias("n"))
    )


def first_deliveries(actions: DataFrame) -> DataFrame:
    """One row per event_id: the delivery with the earliest ``received_at``.

    Copies with the same event_id and received_at are identical, so
    ``min(struct(received_at, ...))`` picks a unique row, with map-side combine.
    """
    cols = [c for c in actions.columns if c not in ("event_id", "received_at")]
    first = actions.groupBy("event_id").agg(F.min(F.struct("received_at", *cols)).alias("_first"))
    return first.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in ["received_at", *cols]]).select(
        *actions.columns
    )


def requested_users(pairs: DataFrame) -> DataFrame:
    """Distinct uids named in a submission sample."""
    return pairs.select("uid").where(F.col("uid").isNotNull()).distinct()


def rows_of_users(rows: DataFrame, users: DataFrame, key: str = "uid") -> DataFrame:
    """Rows whose ``key`` is among ``users``; a semi join never multiplies rows."""
    return rows.join(users.select(key), key, "left_semi").select(*rows.columns)


def constant_submission(pairs: DataFrame, value: int = 1) -> DataFrame:
    """Every sample pair with its third field replaced by a constant."""
    return pairs.select("uid", "job_no", F.lit(value).cast("int").alias("apply"))
