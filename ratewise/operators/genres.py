"""Genre context rows and the cohort of most active raters.

A rating is expanded into one row per genre of its movie; these rows are the
context rows of the factorization machine, and multi-genre movies weigh more
in every count taken over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def split_genres(genres: Column) -> Column:
    """Split a pipe-joined genre string on the literal '|'; NULL stays NULL."""
    return F.split(genres, "[|]", -1)


def explode_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per (rating row, genre of its movie); ratings of unknown movies give none."""
    return ratings.join(movies.select("movie_id", "genres"), "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "rated_at", F.explode(split_genres(F.col("genres"))).alias("genre")
    )


def expanded_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Genre-expanded rows of the ratings that have a rating."""
    return explode_genres(ratings.where(F.col("rating").isNotNull()), movies)


def genre_weighted_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Expanded-row count per user without materialising the expansion.

    Each rating counts once per genre of its movie: the genre count is joined
    onto the ratings and summed per user (partial aggregation).
    """
    n_genres = movies.select("movie_id", F.size(split_genres(F.col("genres"))).alias("_g"))
    return (
        ratings.where(F.col("rating").isNotNull())
        .join(n_genres, "movie_id")
        .groupBy("user_id")
        .agg(F.sum("_g").cast("bigint").alias("n"))
    )


def top_genre_raters(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most expanded rows, ties by smaller id: rank, user_id, n."""
    counts = genre_weighted_counts(ratings, movies)
    top = counts.orderBy(F.desc("n"), F.asc("user_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("user_id"))).cast("int").alias("rank"), "user_id", "n"
    )


def cohort_rows(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Expanded rows of the ``n`` most active raters (by expanded rows); cohort is broadcast."""
    cohort = top_genre_raters(ratings, movies, n).select("user_id")
    kept = ratings.join(F.broadcast(cohort), "user_id", "left_semi")
    return expanded_rows(kept, movies)


def unseen_cohort_items(rows: DataFrame) -> DataFrame:
    """(user, movie) for every cohort user and cohort movie the user has no row for.

    The cohort is a fixed small number of users, so the product users x cohort
    movies grows only with the movie count.
    """
    users = rows.select("user_id").distinct()
    cohort_movies = rows.select("movie_id").distinct()
    seen = rows.select("user_id", "movie_id").distinct()
    return F.broadcast(users).crossJoin(cohort_movies).join(seen, ["user_id", "movie_id"], "left_anti")


def unseen_catalog_items(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """(user, movie, title) for each given user and catalog movie the user has no row for."""
    seen = ratings.join(F.broadcast(users.select("user_id")), "user_id", "left_semi").select("user_id", "movie_id")
    return (
        F.broadcast(users.select("user_id"))
        .crossJoin(movies.select("movie_id", "title"))
        .join(seen, ["user_id", "movie_id"], "left_anti")
    )


def donor_candidates(rows: DataFrame, skip: int = 1, limit: int = 999) -> DataFrame:
    """The donor's (movie, genre) rows for positions skip..limit of the target's unseen movies.

    Target is cohort rank 1 and donor rank 2 (by expanded rows, ties by smaller
    id).  The target's unseen cohort movies are numbered 0, 1, ... in ascending
    movie id; only one user's list is ranked, bounded by the cohort's movies.
    """
    ranks = (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id"))
        .limit(2)
        .select("user_id", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("user_id"))).alias("r"))
    )
    target = ranks.where("r = 1").select(F.col("user_id").alias("target_id"))
    donor = ranks.where("r = 2").select(F.col("user_id").alias("donor_id"))
    unseen = unseen_cohort_items(rows).join(F.broadcast(target), F.col("user_id") == F.col("target_id"))
    positions = unseen.select(
        "target_id", "movie_id", F.row_number().over(Window.partitionBy("target_id").orderBy("movie_id")).alias("n")
    ).where((F.col("n") <= limit + 1) & (F.col("n") > skip)).drop("n")  # a bound on the row number limits every task
    donor_rows = rows.join(F.broadcast(donor), F.col("user_id") == F.col("donor_id")).select(
        "donor_id", "movie_id", "genre"
    ).distinct()
    return donor_rows.join(positions, "movie_id").select("target_id", "donor_id", "movie_id", "genre")
