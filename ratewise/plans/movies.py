"""Movie-rating jobs: cells, matrix views, histories, cohort candidates and the movie SVD."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.models.krylov import krylov_spectrum
from ratewise.models.svd import SvdModel, fit_centered_svd, save_model
from ratewise.operators import genres as G
from ratewise.operators import ratings as R
from ratewise.operators.profile import profile_columns
from ratewise.operators.ranking import top_by_count
from ratewise.session import new_run_dir
from ratewise.sources import tables
from ratewise.sources.delimited import read_delimited, read_undeclared, write_delimited, write_plain_csv
from ratewise.sources.store import output_dir, write_table

# Expected-result SQL (DuckDB, tables registered as views under their names).

REBASE_IDS_SQL = """
SELECT user_id - 1 AS user_idx, movie_id - 1 AS movie_idx, CAST(rating AS DOUBLE) AS rating, rated_at
FROM movie_ratings
"""

LINK_RATED_MOVIES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, l.imdb_id, l.tmdb_id
FROM movie_ratings r JOIN movie_links l ON r.movie_id = l.movie_id
"""

LATEST_PAIR_RATINGS_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_rows
FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""

RATING_MATRIX_SHAPE_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, max(movie_id) AS max_movie_id,
       count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings)) AS n_pairs
FROM movie_ratings
"""

USER_RATED_COUNTS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM movie_ratings GROUP BY user_id
"""

RATING_PIVOT_SQL = """
SELECT user_id,
       coalesce(avg(rating) FILTER (WHERE movie_id = 1), 0) AS m_1,
       coalesce(avg(rating) FILTER (WHERE movie_id = 2), 0) AS m_2,
       coalesce(avg(rating) FILTER (WHERE movie_id = 3), 0) AS m_3,
       coalesce(avg(rating) FILTER (WHERE movie_id = 4), 0) AS m_4,
       coalesce(avg(rating) FILTER (WHERE movie_id = 5), 0) AS m_5
FROM movie_ratings WHERE rating IS NOT NULL AND movie_id IN (1, 2, 3, 4, 5) GROUP BY user_id
"""

DENSE_USER_INDEX_SQL = """
SELECT 'user' AS axis, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM movie_ratings)
UNION ALL
SELECT 'movie' AS axis, movie_id AS id, row_number() OVER (ORDER BY movie_id) - 1 AS idx
FROM (SELECT DISTINCT movie_id FROM movie_ratings)
"""

DENSE_MOVIE_MATRIX_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
FROM movie_ratings
WHERE rating IS NOT NULL AND movie_id BETWEEN 1 AND 9000 AND movie_id IN (SELECT movie_id FROM movie_links)
GROUP BY user_id, movie_id
"""

VALIDATE_MOVIE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range'
            WHEN rating * 2 <> floor(rating * 2) THEN 'not_half_star'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason
FROM movie_ratings GROUP BY user_id, movie_id, rating, rated_at
"""

SPLIT_GENRES_SQL = "SELECT movie_id, string_split(genres, '|') AS genre_list FROM movies"

EXPLODE_GENRES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, unnest(string_split(m.genres, '|')) AS genre
FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id
"""

_EXPANDED_CTE = """
WITH x AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, unnest(string_split(m.genres, '|')) AS genre
           FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL),
cohort AS (SELECT user_id FROM x GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10)
"""

TOP_GENRE_RATERS_SQL = """
WITH x AS (SELECT r.user_id, unnest(string_split(m.genres, '|')) AS genre
           FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
FROM (SELECT user_id, count(*) AS n FROM x GROUP BY user_id ORDER BY n DESC, user_id LIMIT 10)
"""

KEEP_TOP_RATERS_SQL = _EXPANDED_CTE + """
SELECT user_id, movie_id, rating, rated_at, genre FROM x WHERE user_id IN (SELECT user_id FROM cohort)
"""

UNSEEN_COHORT_MOVIES_SQL = _EXPANDED_CTE + """,
rows AS (SELECT * FROM x WHERE user_id IN (SELECT user_id FROM cohort))
SELECT c.user_id, m.movie_id FROM cohort c CROSS JOIN (SELECT DISTINCT movie_id FROM rows) m
WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.user_id = c.user_id AND r.movie_id = m.movie_id)
"""

DONOR_CANDIDATES_SQL = _EXPANDED_CTE + """,
rows AS (SELECT * FROM x WHERE user_id IN (SELECT user_id FROM cohort)),
ranked AS (SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) AS r FROM rows GROUP BY user_id),
t AS (SELECT user_id FROM ranked WHERE r = 1), d AS (SELECT user_id FROM ranked WHERE r = 2),
unseen AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) - 1 AS p
           FROM (SELECT DISTINCT movie_id FROM rows
                 WHERE movie_id NOT IN (SELECT movie_id FROM rows WHERE user_id = (SELECT user_id FROM t))))
SELECT DISTINCT (SELECT user_id FROM t) AS target_id, r.user_id AS donor_id, r.movie_id, r.genre
FROM rows r JOIN unseen u ON r.movie_id = u.movie_id
WHERE r.user_id = (SELECT user_id FROM d) AND u.p BETWEEN 1 AND 999
"""

UNSEEN_CATALOG_MOVIES_SQL = """
WITH top AS (SELECT user_id FROM movie_ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10)
SELECT t.user_id, m.movie_id, m.title FROM top t CROSS JOIN movies m
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = t.user_id AND r.movie_id = m.movie_id)
"""

USER_HISTORY_SQL = """
SELECT r.user_id,
       row_number() OVER (PARTITION BY r.user_id ORDER BY r.rating DESC NULLS LAST, r.rated_at DESC, r.movie_id)
         AS pos,
       r.movie_id, r.rating, r.rated_at, m.title, m.genres,
       count(*) OVER (PARTITION BY r.user_id) AS history_size
FROM movie_ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
"""

CENTER_ROWS_SQL = """
WITH r AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL),
top AS (SELECT movie_id FROM r GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 600),
cells AS (SELECT user_id, movie_id, avg(rating) AS cell FROM r WHERE movie_id IN (SELECT movie_id FROM top)
          GROUP BY user_id, movie_id),
means AS (SELECT user_id, sum(cell) / (SELECT count(*) FROM top) AS user_mean FROM cells GROUP BY user_id)
SELECT c.user_id, c.movie_id, c.cell - m.user_mean AS value, m.user_mean
FROM cells c JOIN means m ON c.user_id = m.user_id
"""

MOVIE_CATALOG_CSV_ROUNDTRIP_SQL = "SELECT movie_id, title, genres FROM movies"

MATRIX_PREVIEW_SQL = """
WITH cells AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
               FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id),
u AS (SELECT DISTINCT user_id FROM cells ORDER BY user_id LIMIT 5),
m AS (SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS k FROM (SELECT DISTINCT movie_id FROM cells)
      ORDER BY movie_id LIMIT 5)
SELECT u.user_id, m.movie_id, coalesce(c.rating, 0) AS rating
FROM u CROSS JOIN m LEFT JOIN cells c ON c.user_id = u.user_id AND c.movie_id = m.movie_id
"""


def rebase_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based user and movie indexes, as the matrix-factorization loader expects."""
    return R.rebase_ids(tables.movie_ratings(spark, tables_dir))


def link_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of movies that have a link, with imdb and tmdb ids."""
    return R.link_ratings(tables.movie_ratings(spark, tables_dir), tables.movie_links(spark, tables_dir))


def latest_pair_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cell per (user, movie): latest rating wins, with the pair's row count."""
    return R.latest_cells(tables.movie_ratings(spark, tables_dir))


def rating_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, movies, largest movie id, rows and distinct pairs of the rating matrix."""
    return R.matrix_shape(tables.movie_ratings(spark, tables_dir))


def user_rated_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct movies and mean rating of every rater."""
    return R.user_counts(tables.movie_ratings(spark, tables_dir))


def rating_pivot(spark: SparkSession, tables_dir: str, movie_ids: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Mean ratings of a fixed movie list as one wide row per user, gaps 0."""
    return R.rating_pivot(tables.movie_ratings(spark, tables_dir), list(movie_ids))


def dense_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based indexes of users and movies in numeric id order (the matrix axes)."""
    ratings = tables.movie_ratings(spark, tables_dir)
    users = R.dense_index(ratings, "user_id").select(F.lit("user").alias("axis"), F.col("user_id").alias("id"), "idx")
    items = R.dense_index(ratings, "movie_id").select(
        F.lit("movie").alias("axis"), F.col("movie_id").alias("id"), "idx"
    )
    return users.unionByName(items)


def matrix_preview(spark: SparkSession, tables_dir: str, rows: int = 5, cols: int = 5) -> DataFrame:
    """The first five users by five movies of the latest-rating matrix, gaps 0, for a quick look."""
    cells = R.latest_cells(tables.movie_ratings(spark, tables_dir), with_count=False)
    return R.matrix_preview(cells, rows, cols)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rater's rows with titles and genres, best rating first, repeats kept."""
    return R.user_history(tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def dense_movie_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       max_movie_id: int = 9000) -> DataFrame:
    """Latest-rating cells of linked movies with ids up to 9000, written as a sparse cell table."""
    out = output_dir(spark, "dense_movie_matrix", out_dir)
    cells = R.linked_latest_cells(
        tables.movie_ratings(spark, tables_dir), tables.movie_links(spark, tables_dir), max_movie_id
    )
    return write_table(cells, f"{out}/cells")


def validate_movie_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every distinct rating row; write clean rows and rejected rows with their reason."""
    out = output_dir(spark, "validate_movie_ratings", out_dir)
    checked = write_table(
        R.validate(tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir, "movie_id")),
        f"{out}/checked",
    )
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def split_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's genre string as a list, split on the literal '|'."""
    movies = tables.movies(spark, tables_dir, "movie_id", "genres")
    return movies.select("movie_id", G.split_genres(F.col("genres")).alias("genre_list"))


def explode_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rating row and genre of its movie."""
    return G.explode_genres(tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def top_genre_raters(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ten users with most genre-expanded rating rows."""
    return G.top_genre_raters(tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir), n)


def keep_top_raters(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Genre-expanded rows of the ten most active raters: the FM training rows."""
    return G.cohort_rows(tables.movie_ratings(spark, tables_dir), tables.movies(spark, tables_dir), n)


def written_cohort(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The rows of :func:`keep_top_raters`, written once for jobs that read them several times."""
    return write_table(keep_top_raters(spark, tables_dir, n), new_run_dir(spark, "cohort-rows"))


def unseen_cohort_movies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Movies another cohort member rated but the user did not."""
    return G.unseen_cohort_items(written_cohort(spark, tables_dir, n))


def donor_candidates(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The donor's (movie, genre) rows for positions 1..999 of the target's unseen cohort movies."""
    return G.donor_candidates(written_cohort(spark, tables_dir, n))


def unseen_catalog_movies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Catalog movies each of the ten most active raters (by rows) has not rated."""
    ratings = tables.movie_ratings(spark, tables_dir)
    users = R.top_raters(ratings, n).select("user_id")
    return G.unseen_catalog_items(ratings, tables.movies(spark, tables_dir, "movie_id", "title"), users)


# ---------------------------------------------------------------- movie SVD


def top_movie_cells(ratings: DataFrame, n_top: int = 600) -> tuple[DataFrame, DataFrame]:
    """Mean-rating cells of the ``n_top`` movies with most rated rows, and that movie list."""
    rated = R.rated(ratings)
    top = top_by_count(rated, "movie_id", n_top).select("movie_id")
    cells = R.mean_cells(rated.join(F.broadcast(top), "movie_id", "left_semi"))
    return cells, top


def movie_svd_model(ratings: DataFrame, k: int = 50, n_top: int = 600) -> tuple[SvdModel, DataFrame]:
    """Fit the movie SVD and return it with the cells of its matrix."""
    cells, _ = top_movie_cells(ratings, n_top)
    cells = cells.persist()
    return fit_centered_svd(cells, k, "user_id", "movie_id", "value"), cells


def center_rows(spark: SparkSession, tables_dir: str, n_top: int = 600) -> DataFrame:
    """Cells of the top-600-movie matrix minus the user's mean over all 600 columns."""
    cells, top = top_movie_cells(tables.movie_ratings(spark, tables_dir), n_top)
    n_cols = top.agg(F.count(F.lit(1)).alias("_c"))
    means = cells.groupBy("user_id").agg(F.sum("value").alias("_s")).crossJoin(F.broadcast(n_cols)).select(
        "user_id", (F.col("_s") / F.col("_c")).alias("user_mean")
    )
    return cells.join(means, "user_id").select(
        "user_id", "movie_id", (F.col("value") - F.col("user_mean")).alias("value"), "user_mean"
    )


def truncated_svd_spectrum(spark: SparkSession, tables_dir: str, k: int = 50, n_top: int = 600) -> DataFrame:
    """The 50 largest singular values of the centered top-600-movie matrix."""
    model, _ = movie_svd_model(tables.movie_ratings(spark, tables_dir), k, n_top)
    return model.spectrum


def large_item_svd(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 largest singular values of the centered matrix over all rated movies."""
    return krylov_spectrum(R.mean_cells(tables.movie_ratings(spark, tables_dir)), k, "user_id", "movie_id")


def svd_predict(spark: SparkSession, tables_dir: str, k: int = 50, n_top: int = 600) -> DataFrame:
    """Rank-50 SVD prediction for every user with a cell and every top movie."""
    model, _ = movie_svd_model(tables.movie_ratings(spark, tables_dir), k, n_top)
    return model.predict(score_col="pred")


def movie_svd_recommendations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 50, n_top: int = 600, n_recs: int = 10
) -> DataFrame:
    """Ten unseen popular movies per rater by rank-50 SVD prediction, with titles.

    Writes the factor tables with the singular values and the recommendations.
    """
    out = output_dir(spark, "movie_svd_recommendations", out_dir)
    model, cells = movie_svd_model(tables.movie_ratings(spark, tables_dir), k, n_top)
    model = save_model(model, f"{out}/model")
    recs = model.recommend(cells.select("user_id", "movie_id"), n_recs)
    titled = recs.join(tables.movies(spark, tables_dir, "movie_id", "title"), "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", "score"
    )
    result = write_table(titled, f"{out}/recommendations")
    cells.unpersist()
    return result


def movie_catalog_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the catalog as CSV with header movieId,title,genres and read it back with declared names."""
    out = output_dir(spark, "movie_catalog_csv_roundtrip", out_dir)
    path = f"{out}/movies_csv"
    write_delimited(tables.movies(spark, tables_dir), path, ",", ["movieId", "title", "genres"])
    return read_delimited(spark, path, tables.MOVIES_SCHEMA, ",")


MOVIE_FILES = {
    "ratings": ("movie_ratings", ["userId", "movieId", "rating", "timestamp"]),
    "movies": ("movies", ["movieId", "title", "genres"]),
    "links": ("movie_links", ["movieId", "imdbId", "tmdbId"]),
}


def profile_movie_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type, gaps and distinct values of each column of the three comma-delimited movie files.

    Writes the files and reads them back without declared types.
    """
    out = output_dir(spark, "profile_movie_files", out_dir)
    profiles = []
    for name, (table, header) in MOVIE_FILES.items():
        write_plain_csv(getattr(tables, table)(spark, tables_dir), f"{out}/{name}", header)
        profile = profile_columns(read_undeclared(spark, f"{out}/{name}"))
        profiles.append(profile.select(F.lit(name).alias("file"), "*"))
    return write_table(reduce(DataFrame.unionByName, profiles), f"{out}/profile")
