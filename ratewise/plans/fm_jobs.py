"""Factorization-machine jobs for the cohort of most active raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.models import fm
from ratewise.models.mf import input_key
from ratewise.operators import genres as G
from ratewise.operators import sampling as S
from ratewise.operators.ranking import top_k_per_group
from ratewise.plans.movies import keep_top_raters, written_cohort
from ratewise.session import workspace
from ratewise.sources import tables
from ratewise.sources.store import output_dir, path_exists, write_table

FEATURE_VOCABULARY_SQL = """
WITH x AS (SELECT r.user_id, r.movie_id, unnest(string_split(m.genres, '|')) AS genre
           FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL),
cohort AS (SELECT user_id FROM x GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
rows AS (SELECT * FROM x WHERE user_id IN (SELECT user_id FROM cohort)),
blocks AS (SELECT DISTINCT 0 AS b, movie_id AS k, '' AS t, 'movieid' AS field, CAST(movie_id AS VARCHAR) AS value
           FROM rows
           UNION ALL SELECT DISTINCT 1, 0, genre, 'genres', genre FROM rows
           UNION ALL SELECT DISTINCT 2, user_id, '', 'userid', CAST(user_id AS VARCHAR) FROM rows)
SELECT row_number() OVER (ORDER BY b, k, t) - 1 AS feature_idx, field, value,
       CASE field WHEN 'movieid' THEN 'movieid_' WHEN 'genres' THEN 'genres_' ELSE '_userid_' END || value AS name
FROM blocks
"""

MOVIE_FEATURE_COLUMNS_SQL = """
WITH v AS (""" + FEATURE_VOCABULARY_SQL + """)
SELECT feature_idx, name, CAST(substr(name, strpos(name, '_') + 1) AS BIGINT) AS movie_id
FROM v WHERE name LIKE '%movieid%'
"""


ONE_HOT_ROWS_SQL = """
WITH v AS (""" + FEATURE_VOCABULARY_SQL + """),
x AS (SELECT r.user_id, r.movie_id, r.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL),
cohort AS (SELECT user_id FROM x GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
rows AS (SELECT * FROM x WHERE user_id IN (SELECT user_id FROM cohort))
SELECT r.user_id, r.movie_id, [vm.feature_idx, vg.feature_idx, vu.feature_idx] AS active, r.rating AS label
FROM rows r
JOIN v vm ON vm.name = 'movieid_' || r.movie_id
JOIN v vg ON vg.name = 'genres_' || r.genre
JOIN v vu ON vu.name = '_userid_' || r.user_id
"""


def feature_vocabulary(spark: SparkSession, tables_dir: str, n_users: int = 10) -> DataFrame:
    """Movie, genre and user indicator features of the cohort with dense indexes."""
    return fm.vocabulary(written_cohort(spark, tables_dir, n_users))


def one_hot_rows(spark: SparkSession, tables_dir: str, n_users: int = 10) -> DataFrame:
    """Each cohort context row as its three active feature indexes and its rating."""
    rows = written_cohort(spark, tables_dir, n_users)
    return fm.one_hot_rows(rows, fm.vocabulary(rows)).select("user_id", "movie_id", "active", "label")


def movie_feature_columns(spark: SparkSession, tables_dir: str, n_users: int = 10) -> DataFrame:
    """Movie features picked from the vocabulary by an unanchored name match, with their movie ids."""
    vocab = feature_vocabulary(spark, tables_dir, n_users)
    picked = vocab.where(F.col("name").rlike("movieid"))
    after = F.expr("substr(name, instr(name, '_') + 1)")
    return picked.select("feature_idx", "name", after.try_cast("bigint").alias("movie_id"))


def _training_mse(model: fm.FmModel, encoded_rows: DataFrame) -> DataFrame:
    scored = fm.score(encoded_rows, model.weights, model.intercept, model.rank)
    err = F.col("score") - F.col("label")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.var_pop("label").alias("label_variance"),
    )


def fm_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_users: int = 10,
             rank: int = 7) -> DataFrame:
    """Fit the rank-7 FM on all cohort rows; write the weights table and the training MSE."""
    out = output_dir(spark, "fm_train", out_dir)
    rows = written_cohort(spark, tables_dir, n_users)
    vocab = write_table(fm.vocabulary(rows), f"{out}/vocabulary")
    encoded = write_table(fm.one_hot_rows(rows, vocab), f"{out}/one_hot_rows")
    model = fm.fit(encoded, vocab, rank)
    weights = write_table(model.table(), f"{out}/weights")
    _training_mse(fm.FmModel(model.intercept, weights.where("feature_idx >= 0"), rank), encoded).write.mode(
        "overwrite"
    ).parquet(f"{out}/training_mse")
    return weights


def fit_cohort_model(spark: SparkSession, tables_dir: str, out: str, n_users: int = 10, rank: int = 7,
                     test_fraction: float = 0.2, seed: int = 13575, ridge: float = 10.0) -> tuple[fm.FmModel, DataFrame]:
    """Vocabulary, 80/20 split by (user, movie), fit on train, test MSE; all written under ``out``.

    The fit is kept in the session's work folder under a name made from the rows and
    parameters, so jobs that need the same model fit it once.
    """
    rows = write_table(keep_top_raters(spark, tables_dir, n_users), f"{out}/cohort_rows")
    saved = f"{workspace(spark)}/ratewise-models/fm-{input_key(rows, rank, test_fraction, seed, ridge)}"
    if not path_exists(spark, f"{saved}/test_mse/_SUCCESS"):
        vocab = write_table(fm.vocabulary(rows), f"{saved}/vocabulary")
        encoded = fm.one_hot_rows(rows, vocab)
        split = write_table(S.holdout_split(encoded, ["user_id", "movie_id"], test_fraction, seed), f"{saved}/split")
        model = fm.fit(split.where(F.col("split") == "train"), vocab, rank, ridge=ridge, seed=seed)
        weights = write_table(model.table(), f"{saved}/weights")
        test = fm.score(split.where(F.col("split") == "test"), weights.where("feature_idx >= 0"), model.intercept, rank)
        err = F.col("score") - F.col("label")
        test.agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(err * err).alias("test_mse"),
            F.var_pop("label").alias("test_variance"),
        ).write.mode("overwrite").parquet(f"{saved}/test_mse")
    for name in ("vocabulary", "weights", "test_mse"):
        write_table(spark.read.parquet(f"{saved}/{name}"), f"{out}/{name}")
    weights = spark.read.parquet(f"{out}/weights")
    intercept = weights.where("feature_idx = -1").first().w
    return fm.FmModel(intercept, weights.where("feature_idx >= 0"), rank), rows


def fm_genre_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_users: int = 10,
                             rank: int = 7, k: int = 50) -> DataFrame:
    """Top 50 unseen cohort movies per cohort rater by genre-averaged FM prediction, with titles.

    Writes the vocabulary, the weights, the test MSE and the recommendations.
    """
    out = output_dir(spark, "fm_genre_recommendations", out_dir)
    model, rows = fit_cohort_model(spark, tables_dir, out, n_users, rank)
    movies = tables.movies(spark, tables_dir)
    candidates = G.unseen_cohort_items(rows)
    scored = fm.context_mean_scores(candidates, movies, model.weights, model.intercept, rank)
    top = top_k_per_group(scored, "user_id", k, [F.desc("score"), F.desc("movie_id")])
    recs = top.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", "score"
    )
    return write_table(recs, f"{out}/recommendations")


def fm_donor_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_users: int = 10,
                             rank: int = 7, k: int = 50) -> DataFrame:
    """Score the donor's unseen-movie rows as the most active rater (single-target rule), top 50.

    Each candidate (movie, genre) row keeps its genre and switches the user
    feature from the donor to the target; a movie's score is the mean over
    its candidate genres.
    """
    out = output_dir(spark, "fm_donor_recommendations", out_dir)
    model, rows = fit_cohort_model(spark, tables_dir, out, n_users, rank)
    cands = G.donor_candidates(rows).select(F.col("target_id").alias("user_id"), "movie_id", "genre")
    scored = fm.score(cands, model.weights, model.intercept, rank).groupBy("user_id", "movie_id").agg(
        F.avg("score").alias("score")
    )
    top = top_k_per_group(scored, "user_id", k, [F.desc("score"), F.desc("movie_id")])
    recs = top.join(tables.movies(spark, tables_dir, "movie_id", "title"), "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", "score"
    )
    return write_table(recs, f"{out}/recommendations")


def compare_lists(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per user present in both lists: distinct items of each, overlap and Jaccard similarity."""
    sa = a.select("user_id", F.col("movie_id")).distinct().withColumn("_a", F.lit(1))
    sb = b.select("user_id", F.col("movie_id")).distinct().withColumn("_b", F.lit(1))
    both = sa.join(sb, ["user_id", "movie_id"], "full_outer")
    per = both.groupBy("user_id").agg(
        F.count("_a").cast("int").alias("svd_items"),
        F.count("_b").cast("int").alias("fm_items"),
        F.count(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), 1)).cast("int").alias("overlap"),
    )
    return per.where((F.col("svd_items") > 0) & (F.col("fm_items") > 0)).withColumn(
        "jaccard", F.col("overlap") / (F.col("svd_items") + F.col("fm_items") - F.col("overlap"))
    )


def compare_svd_fm(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overlap and Jaccard similarity of the SVD and FM lists of the users both cover."""
    from ratewise.plans import movies as movie_plans

    out = output_dir(spark, "compare_svd_fm", out_dir)
    svd = movie_plans.movie_svd_recommendations(spark, tables_dir, f"{out}/svd")
    fmr = fm_genre_recommendations(spark, tables_dir, f"{out}/fm")
    return write_table(compare_lists(svd, fmr), f"{out}/comparison")
