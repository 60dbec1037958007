"""Job-site jobs: score the action log, build the job matrix, recommend jobs.

Every function takes the session, the folder holding the input tables and,
where results are written, an optional output folder (a fresh run folder under
the session workspace otherwise).  They return DataFrames; jobs that write a
table return a frame over the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.models.krylov import krylov_spectrum
from ratewise.models.mf import input_key
from ratewise.models.svd import SvdModel, fit_centered_svd, save_model
from ratewise.operators import jobs as J
from ratewise.operators.ranking import global_rank, top_k_per_group
from ratewise.operators.similarity import most_shared
from ratewise.sources import tables
from ratewise.sources.delimited import read_delimited, write_delimited
from ratewise.sources.store import output_dir, path_exists, write_table

#: Most popular jobs that are sent to every task when lists of popular jobs are made.
POPULAR_HEAD = 1000

# Expected-result SQL (DuckDB, tables registered as views under their names) for the
# queries whose result SQL states exactly.

ACTION_SCORES_SQL = """
SELECT event_id, uid, job_no,
       CAST(CASE WHEN action = 'applyJob' THEN 5 WHEN action = 'saveJob' THEN 3
                 WHEN action = 'viewJob' THEN 2 WHEN action = 'viewCust' THEN 1 END AS DOUBLE) AS score,
       action, source AS extra
FROM job_actions
"""

TOP_JOBS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, job_no, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, job_no) AS rank, job_no, n
  FROM (SELECT job_no, count(*) AS n FROM job_actions WHERE job_no IS NOT NULL GROUP BY job_no))
WHERE rank <= 600
"""

KEEP_TOP_JOBS_SQL = """
WITH top AS (SELECT job_no FROM (SELECT job_no, count(*) AS n FROM job_actions WHERE job_no IS NOT NULL
             GROUP BY job_no) ORDER BY n DESC, job_no LIMIT 600)
SELECT event_id, uid, action, job_no, log_date, source, logged_at, received_at
FROM job_actions WHERE job_no IN (SELECT job_no FROM top)
"""

PAIR_MEAN_SCORES_SQL = """
WITH s AS (SELECT uid, job_no, CASE WHEN action = 'applyJob' THEN 5.0 WHEN action = 'saveJob' THEN 3.0
                  WHEN action = 'viewJob' THEN 2.0 WHEN action = 'viewCust' THEN 1.0 END AS score
           FROM job_actions)
SELECT uid, job_no, avg(score) AS mean_score, count(score) AS n
FROM s WHERE job_no IS NOT NULL AND score IS NOT NULL GROUP BY uid, job_no
"""

LOOKUP_JOB_TITLES_SQL = """
WITH latest AS (SELECT job_no, job, job_type FROM (
                  SELECT *, row_number() OVER (PARTITION BY job_no ORDER BY updated_at DESC, job DESC) AS rn
                  FROM job_posts) WHERE rn = 1)
SELECT a.event_id, a.uid, a.job_no, l.job, l.job_type
FROM job_actions a LEFT JOIN latest l ON a.job_no = l.job_no
"""

ENRICH_SCORED_ACTIONS_SQL = """
WITH latest AS (SELECT job_no, job FROM (
                  SELECT *, row_number() OVER (PARTITION BY job_no ORDER BY updated_at DESC, job DESC) AS rn
                  FROM job_posts) WHERE rn = 1)
SELECT a.event_id, a.uid, a.job_no,
       CAST(CASE WHEN a.action = 'applyJob' THEN 5 WHEN a.action = 'saveJob' THEN 3
                 WHEN a.action = 'viewJob' THEN 2 WHEN a.action = 'viewCust' THEN 1 END AS DOUBLE) AS score,
       a.action, a.source AS extra, l.job AS job_name
FROM job_actions a LEFT JOIN latest l ON a.job_no = l.job_no
"""

DEDUPE_JOB_ACTIONS_SQL = """
SELECT event_id, uid, action, job_no, log_date, source, logged_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM job_actions)
WHERE rn = 1
"""

REQUESTED_USER_ACTIONS_SQL = """
SELECT event_id, uid, action, job_no, log_date, source, logged_at, received_at
FROM job_actions WHERE uid IN (SELECT uid FROM apply_pairs)
"""

TRIM_JOB_CATALOG_SQL = "SELECT job_no, job, job_type, address FROM job_posts"

CONSTANT_APPLY_SUBMISSION_SQL = "SELECT uid, job_no, CAST(1 AS INTEGER) AS apply FROM apply_pairs"

JOB_ACTION_COLUMNS = ["event_id", "uid", "action", "job_no", "log_date", "source", "logged_at", "received_at"]


ALSO_APPLIED_JOBS_SQL = """
WITH a AS (SELECT DISTINCT uid, job_no FROM job_actions WHERE action = 'applyJob' AND job_no IS NOT NULL),
size AS (SELECT job_no, count(*) AS n FROM a GROUP BY job_no),
both_jobs AS (SELECT x.job_no, y.job_no AS other, count(*) AS shared FROM a x JOIN a y ON x.uid = y.uid AND x.job_no <> y.job_no
              GROUP BY 1, 2),
ranked AS (SELECT b.*, s.n AS n, o.n AS n_other,
                  row_number() OVER (PARTITION BY b.job_no ORDER BY shared DESC, o.n, b.other) AS rank
           FROM both_jobs b JOIN size s ON s.job_no = b.job_no JOIN size o ON o.job_no = b.other),
titles AS (SELECT job_no, job FROM (SELECT *, row_number() OVER (PARTITION BY job_no ORDER BY updated_at DESC, job DESC) AS r
                                    FROM job_posts) WHERE r = 1)
SELECT r.job_no, CAST(rank AS INTEGER) AS rank, other AS similar_job_no, t.job AS similar_job, shared,
       shared / (n + n_other - shared) AS similarity
FROM ranked r LEFT JOIN titles t ON t.job_no = r.other WHERE rank <= 10
"""


def action_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged action with its implicit score (unknown actions kept, unscored)."""
    return J.scored_actions(tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source"))


def top_jobs(spark: SparkSession, tables_dir: str, n: int = 600) -> DataFrame:
    """The n jobs with most logged actions: rank, job_no, n."""
    return J.top_jobs(tables.job_actions(spark, tables_dir, "job_no"), n)


def keep_top_jobs(spark: SparkSession, tables_dir: str, n: int = 600) -> DataFrame:
    """The action log restricted to the n most active jobs, rows unchanged."""
    return J.keep_top_jobs(tables.job_actions(spark, tables_dir, *JOB_ACTION_COLUMNS), n)


def pair_mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean implicit score and scored-row count of every (uid, job_no)."""
    return J.pair_mean_scores(action_scores(spark, tables_dir))


def lookup_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action with its job's current title and type; rows never multiply."""
    actions = tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no")
    posts = tables.job_posts(spark, tables_dir, "job_no", "job", "job_type", "updated_at")
    return J.attach_latest_title(actions, posts, "job_type").select("event_id", "uid", "job_no", "job", "job_type")


def enriched_scored_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every action with its implicit score and the current title of its job (not written)."""
    posts = tables.job_posts(spark, tables_dir, "job_no", "job", "updated_at")
    return (
        J.attach_latest_title(action_scores(spark, tables_dir), posts)
        .withColumnRenamed("job", "job_name")
        .select("event_id", "uid", "job_no", "score", "action", "extra", "job_name")
    )


def enrich_scored_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every action, attach the current job title and save the log for later runs."""
    out = output_dir(spark, "enrich_scored_actions", out_dir)
    return write_table(enriched_scored_log(spark, tables_dir), f"{out}/enriched_log")


def dedupe_job_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop re-delivered events, keeping each event's first delivery; saved as a table."""
    out = output_dir(spark, "dedupe_job_actions", out_dir)
    deduped = J.first_deliveries(tables.job_actions(spark, tables_dir, *JOB_ACTION_COLUMNS))
    return write_table(deduped, f"{out}/job_actions_deduped")


def requested_user_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full action history of the users named in the submission sample."""
    users = J.requested_users(tables.apply_pairs(spark, tables_dir, "uid"))
    return J.rows_of_users(tables.job_actions(spark, tables_dir, *JOB_ACTION_COLUMNS), users)


TRIMMED_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("job_no", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)


def trim_job_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep fields 1-4 of the wide job catalog and write them as delimited text with a header.

    Returns the catalog read back from the written files with declared types.
    """
    out = output_dir(spark, "trim_job_catalog", out_dir)
    trimmed = tables.job_posts(spark, tables_dir, "job_no", "job", "job_type", "address")
    path = f"{out}/trimmed_catalog"
    write_delimited(trimmed, path, ",", ["jobNo", "job", "job_type", "address"])
    return read_delimited(spark, path, TRIMMED_CATALOG_SCHEMA, ",")


SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("job_no", T.LongType()),
        T.StructField("apply", T.IntegerType()),
    ]
)


def constant_apply_submission(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the constant baseline: every sample pair with apply = 1, pipe-delimited with a header."""
    out = output_dir(spark, "constant_apply_submission", out_dir)
    path = f"{out}/submission"
    write_delimited(J.constant_submission(tables.apply_pairs(spark, tables_dir, "uid", "job_no")), path, "|",
                    ["uid", "jobNo", "apply"])
    return read_delimited(spark, path, SUBMISSION_SCHEMA, "|")


# ---------------------------------------------------------------- job SVD


def job_svd_model(actions: DataFrame, k: int = 50, n_top: int = 600) -> tuple[SvdModel, DataFrame]:
    """Fit the job SVD and return it with the (uid, job_no) pairs of the kept rows.

    One aggregation gives both: a pair of kept rows is "seen"; it is also a
    matrix cell when at least one of its rows has a score.
    """
    scored = J.scored_actions(actions)
    kept = J.keep_top_jobs(scored, n_top)
    pairs = kept.groupBy("uid", "job_no").agg(F.avg("score").alias("value")).persist()
    cells = pairs.where(F.col("value").isNotNull())
    model = fit_centered_svd(cells, k, "uid", "job_no", "value")
    model.cached.append(pairs)
    return model, pairs.select("uid", "job_no")


def svd_job_lists(actions: DataFrame, folder: str, k: int = 50, n_top: int = 600, n_recs: int = 10) -> DataFrame:
    """uid, rank, job_no and score of each user's best unseen popular jobs, from the SVD of ``actions``.

    Writes the model's factor tables and the lists to ``folder``.
    """
    fitted, seen = job_svd_model(actions, k, n_top)
    pairs = fitted.cached.pop()  # kept until the lists are written
    lists = write_table(save_model(fitted, f"{folder}/model").recommend(seen, n_recs), f"{folder}/lists")
    pairs.unpersist()
    return lists


def _titled(recs: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.job_posts(spark, tables_dir, "job_no", "job", "updated_at")
    return J.attach_latest_title(recs, posts).select("uid", "rank", "job_no", "job", "score")


def job_svd_recommendations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 50, n_top: int = 600, n_recs: int = 10
) -> DataFrame:
    """Recommend every user the ten unseen popular jobs with the highest rank-50 SVD prediction.

    Writes the enriched scored log, the model's factor tables and spectrum, and
    the recommendations table (uid, rank, job_no, job, score).
    """
    out = output_dir(spark, "job_svd_recommendations", out_dir)
    write_table(enriched_scored_log(spark, tables_dir), f"{out}/enriched_log")
    actions = tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source")
    return write_table(_titled(svd_job_lists(actions, out, k, n_top, n_recs), spark, tables_dir), f"{out}/recommendations")


def explain_job_recommendations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 50, n_top: int = 600, n_recs: int = 10
) -> DataFrame:
    """Every recommendation with the job from the user's own history that speaks most for it.

    ``contribution`` is the part of the score that this job accounts for.
    """
    out = output_dir(spark, "explain_job_recommendations", out_dir)
    actions = tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source")
    fitted, seen = job_svd_model(actions, k, n_top)
    pairs = fitted.cached.pop()  # kept until the reasons are written
    model = save_model(fitted, f"{out}/model")
    lists = write_table(model.recommend(seen, n_recs), f"{out}/lists")
    reasons = write_table(model.main_reasons(lists, pairs.where(F.col("value").isNotNull())), f"{out}/reasons")
    pairs.unpersist()
    titles = J.latest_postings(tables.job_posts(spark, tables_dir, "job_no", "job", "updated_at"))
    titled = reasons.join(titles, "job_no", "left").join(
        titles.select(F.col("job_no").alias("reason"), F.col("job").alias("reason_job")), "reason", "left"
    )
    return write_table(
        titled.select("uid", "rank", "job_no", "job", "score", F.col("reason").alias("reason_job_no"), "reason_job", "contribution"),
        f"{out}/explained",
    )


def job_recs_for_requested_users(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 50, n_top: int = 600, n_recs: int = 10
) -> DataFrame:
    """Job recommendations for the users of the submission sample only.

    The model is fitted on everyone, but only requested users are scored: they
    are semi-joined to the user factors before the product with the jobs.
    """
    out = output_dir(spark, "job_recs_for_requested_users", out_dir)
    actions = tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source")
    fitted, seen = job_svd_model(actions, k, n_top)
    pairs = fitted.cached.pop()  # kept until the recommendations are written
    model = save_model(fitted, f"{out}/model")
    users = J.requested_users(tables.apply_pairs(spark, tables_dir, "uid"))
    recs = _titled(model.recommend(seen, n_recs, users=users), spark, tables_dir)
    result = write_table(recs, f"{out}/recommendations")
    pairs.unpersist()
    return result


def job_score_spectrum(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The largest singular values of the centered user by job matrix of mean scores, over every scored job."""
    scored = J.scored_actions(tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source"))
    return krylov_spectrum(J.pair_mean_scores(scored), k, "uid", "job_no", "mean_score")


def popular_job_lists(actions: DataFrame, n_recs: int = 10) -> DataFrame:
    """The jobs with most rows for each user, without those that the user has rows for.

    Jobs are ranked once.  Of the first s + ``n_recs`` jobs, a user who has seen s cannot have
    seen more than s, so these are candidates enough.
    """
    counts = actions.where("job_no is not null").groupBy("job_no").agg(F.count(F.lit(1)).alias("score"))
    jobs = global_rank(counts, [F.desc("score"), F.asc("job_no")], rank_col="place")
    seen = actions.select("uid", "job_no").distinct()
    places = seen.groupBy("uid").agg(F.count("job_no").alias("seen")).select(
        "uid", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("seen") + n_recs - 1)).alias("place")
    )
    # Every user needs the first places, so these are not joined by key.
    in_head = F.col("place") < POPULAR_HEAD
    candidates = places.where(in_head).join(F.broadcast(jobs.where(in_head)), "place").unionByName(
        places.where(~in_head).join(jobs.where(~in_head), "place")
    )
    unseen = candidates.join(seen, ["uid", "job_no"], "left_anti")
    return top_k_per_group(unseen, "uid", n_recs, [F.asc("place")]).select(
        "uid", "rank", "job_no", F.col("score").cast("double").alias("score")
    )


def job_recommendation_backtest(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, cutoff: str = "2026-06-01 00:00:00"
) -> DataFrame:
    """How many of the jobs that users first applied for after ``cutoff`` were on their lists by then.

    Compares the SVD's lists with the most popular jobs; both see only rows logged before the cutoff.
    """
    out = output_dir(spark, "job_recommendation_backtest", out_dir)
    actions = tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source", "logged_at").where(
        "job_no is not null"
    )
    before = F.col("logged_at") < F.lit(cutoff).cast("timestamp_ntz")
    known = write_table(actions.where(before), f"{out}/known")
    targets = (
        actions.where(~before & (F.col("action") == "applyJob")).select("uid", "job_no").distinct()
        .join(known.select("uid"), "uid", "left_semi").join(known.select("uid", "job_no"), ["uid", "job_no"], "left_anti")
    )
    lists = write_table(
        svd_job_lists(known, f"{out}/svd").withColumn("model", F.lit("svd"))
        .unionByName(popular_job_lists(known).withColumn("model", F.lit("popular"))),
        f"{out}/lists",
    )
    models = spark.createDataFrame([("svd",), ("popular",)], "model string")
    checked = targets.crossJoin(F.broadcast(models)).join(
        lists.select("model", "uid", "job_no", F.lit(1).alias("hit")), ["model", "uid", "job_no"], "left"
    )
    by_user = checked.groupBy("model", "uid").agg(F.count(F.lit(1)).alias("targets"), F.count("hit").alias("hits"))
    totals = by_user.groupBy("model").agg(
        F.count(F.lit(1)).alias("users"), F.sum("targets").alias("targets"), F.sum("hits").alias("hits"),
        F.count_if(F.col("hits") > 0).alias("users_hit"),
    )
    return write_table(
        totals.select("model", "users", "targets", "hits", (F.col("hits") / F.col("targets")).alias("recall"),
                      (F.col("users_hit") / F.col("users")).alias("hit_rate")),
        f"{out}/comparison",
    )


def refresh_job_lists(actions: DataFrame, out: str) -> DataFrame:
    """Job lists from ``actions``, kept in ``out``; the same rows give the saved lists again.

    ``out/current`` always holds the lists of the latest run.
    """
    spark = actions.sparkSession
    run = f"{out}/runs/{input_key(actions)}"
    if path_exists(spark, f"{run}/lists/_SUCCESS"):
        lists = spark.read.parquet(f"{run}/lists")
    else:
        lists = svd_job_lists(actions, run)
    write_table(lists, f"{out}/current")
    return lists


def weekly_job_recommendation_changes(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, days: int = 7
) -> DataFrame:
    """Which jobs are new, kept or dropped on each user's list since the run ``days`` before the last arrival."""
    out = output_dir(spark, "weekly_job_recommendation_changes", out_dir)
    actions = tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source", "received_at")
    latest = actions.agg((F.max("received_at") - F.make_dt_interval(F.lit(days))).cast("string")).first()[0]
    earlier = actions.where(F.col("received_at") < F.lit(latest).cast("timestamp_ntz"))
    old, new = (refresh_job_lists(rows, out) for rows in (earlier, actions))
    changes = old.select("uid", "job_no", F.col("rank").alias("old_rank")).join(
        new.select("uid", "job_no", F.col("rank").alias("new_rank")), ["uid", "job_no"], "full"
    )
    status = F.when(F.col("old_rank").isNull(), "new").when(F.col("new_rank").isNull(), "dropped").otherwise("kept")
    titled = J.attach_latest_title(changes, tables.job_posts(spark, tables_dir, "job_no", "job", "updated_at"))
    return write_table(
        titled.select("uid", "job_no", "job", status.alias("status"), "old_rank", "new_rank"), f"{out}/changes"
    )


SCORED_SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("job_no", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def svd_apply_pair_scores(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 50, n_top: int = 600
) -> DataFrame:
    """Score every submission pair with the job SVD prediction; pipe-delimited file uid|jobNo|score."""
    out = output_dir(spark, "svd_apply_pair_scores", out_dir)
    actions = tables.job_actions(spark, tables_dir, "event_id", "uid", "job_no", "action", "source")
    model, _ = job_svd_model(actions, k, n_top)
    pairs = tables.apply_pairs(spark, tables_dir, "uid", "job_no")
    scored = model.score_pairs(pairs).select("uid", "job_no", "score")
    path = f"{out}/submission"
    write_delimited(scored, path, "|", ["uid", "jobNo", "score"])
    model.release()
    return read_delimited(spark, path, SCORED_SUBMISSION_SCHEMA, "|")


def also_applied_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """The jobs that a job's applicants most often applied for too, with titles and the share of applicants in common."""
    out = output_dir(spark, "also_applied_jobs", out_dir)
    actions = tables.job_actions(spark, tables_dir, "uid", "job_no", "action")
    applied = write_table(
        actions.where((F.col("action") == "applyJob") & F.col("job_no").isNotNull()).select("uid", "job_no").distinct(),
        f"{out}/applications",
    )
    found = most_shared(applied, k).withColumnRenamed("job_no", "own").withColumnRenamed("other", "job_no")
    titled = J.attach_latest_title(found, tables.job_posts(spark, tables_dir, "job_no", "job", "updated_at"))
    either = F.col("users") + F.col("other_users") - F.col("shared")
    return write_table(
        titled.select(
            F.col("own").alias("job_no"), "rank", F.col("job_no").alias("similar_job_no"), F.col("job").alias("similar_job"),
            "shared", (F.col("shared") / either).alias("similarity"),
        ),
        f"{out}/similar_jobs",
    )
