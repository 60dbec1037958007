"""Operators over explicit ratings: cells, matrix shape, histories, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.ranking import global_rank, top_by_count


def rated(ratings: DataFrame) -> DataFrame:
    """Rows with a rating; NULL ratings never enter a matrix or a model."""
    return ratings.where(F.col("rating").isNotNull())


def rebase_ids(ratings: DataFrame) -> DataFrame:
    """Zero-based user and movie indexes with fixed types, every row kept."""
    return ratings.select(
        (F.col("user_id") - 1).cast("bigint").alias("user_idx"),
        (F.col("movie_id") - 1).cast("bigint").alias("movie_idx"),
        F.col("rating").cast("double").alias("rating"),
        F.col("rated_at").cast("bigint").alias("rated_at"),
    )


def latest_cells(ratings: DataFrame, with_count: bool = True) -> DataFrame:
    """One cell per (user, movie): the rating with the largest rated_at, ties by larger rating.

    ``max(struct(rated_at, rating))`` is an ordinary aggregate with map-side
    combine, so a hot pair costs one row per map task.
    """
    aggs = [F.max(F.struct("rated_at", "rating")).alias("_last")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = rated(ratings).groupBy("user_id", "movie_id").agg(*aggs)
    cols = ["user_id", "movie_id", F.col("_last.rating").alias("rating"), F.col("_last.rated_at").alias("rated_at")]
    return out.select(*cols, *(["n_rows"] if with_count else []))


def mean_cells(ratings: DataFrame, value_col: str = "value") -> DataFrame:
    """One cell per (user, movie): the mean of its non-null ratings."""
    return rated(ratings).groupBy("user_id", "movie_id").agg(F.avg("rating").alias(value_col))


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Distinct users and movies, largest movie id, rows and distinct pairs (all rows)."""
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.max("movie_id").alias("max_movie_id"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def user_counts(ratings: DataFrame) -> DataFrame:
    """Rows, distinct movies and mean non-null rating of every user."""
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("rating").alias("_sum"), F.count("rating").alias("_n")
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
    )


def rating_pivot(ratings: DataFrame, movie_ids: list[int]) -> DataFrame:
    """One wide row per user with ``m_<id>`` = mean rating of each listed movie, 0 when absent.

    The movie list is a parameter, so the output width is fixed and bounded.
    """
    wanted = rated(ratings).where(F.col("movie_id").isin(*movie_ids))
    wide = wanted.groupBy("user_id").pivot("movie_id", movie_ids).agg(F.avg("rating"))
    return wide.select(
        "user_id", *[F.coalesce(F.col(str(m)), F.lit(0.0)).alias(f"m_{m}") for m in movie_ids]
    )


def dense_index(values: DataFrame, column: str, idx_col: str = "idx") -> DataFrame:
    """Map each distinct value of ``column`` to its 0-based position in sorted order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return global_rank(distinct, [F.col(column).asc()], rank_col=idx_col)


def user_history(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's rows with title and genres, numbered best rating first.

    Position within a user comes from one global rank over (user, rating desc
    nulls last, rated_at desc, movie_id), minus the user's first rank; range
    partitioning spreads even a user holding a large share of rows over many
    tasks, which a window partitioned by user would not.
    """
    order = [
        F.col("user_id").asc(),
        F.col("rating").desc_nulls_last(),
        F.col("rated_at").desc(),
        F.col("movie_id").asc(),
    ]
    ranked = global_rank(ratings, order, rank_col="_g")
    firsts = ranked.groupBy("user_id").agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("history_size"))
    return (
        ranked.join(firsts, "user_id")
        .join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
        .select(
            "user_id",
            (F.col("_g") - F.col("_first") + 1).alias("pos"),
            "movie_id",
            "rating",
            "rated_at",
            "title",
            "genres",
            "history_size",
        )
    )


def link_ratings(ratings: DataFrame, links: DataFrame) -> DataFrame:
    """Ratings of linked movies with their external ids; unlinked ratings drop out."""
    return ratings.join(links.select("movie_id", "imdb_id", "tmdb_id"), "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "rated_at", "imdb_id", "tmdb_id"
    )


def linked_latest_cells(ratings: DataFrame, links: DataFrame, max_movie_id: int = 9000) -> DataFrame:
    """Sparse latest-rating cells of linked movies with ids 1..max_movie_id."""
    linked = ratings.where(F.col("movie_id").between(1, max_movie_id)).join(
        links.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    return latest_cells(linked, with_count=False).select("user_id", "movie_id", "rating")


def validate(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct rows with their copy count and the first failing check, if any.

    Checks in order: null_rating, out_of_range (outside [0.5, 5]), not_half_star,
    unknown_movie.  Grouping treats NULL ratings as equal.
    """
    distinct = ratings.groupBy("user_id", "movie_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("copies"))
    known = movies.select(F.col("movie_id").alias("_known")).distinct()
    r = F.col("rating")
    reason = (
        F.when(r.isNull(), F.lit("null_rating"))
        .when((r < 0.5) | (r > 5.0), F.lit("out_of_range"))
        .when((r * 2) != F.floor(r * 2), F.lit("not_half_star"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    return (
        distinct.join(known, distinct.movie_id == known._known, "left")
        .select("user_id", "movie_id", "rating", "rated_at", "copies", reason.alias("reason"))
    )


def top_raters(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most rows (every row counts), ties by smaller id."""
    return top_by_count(ratings, "user_id", n)


def matrix_preview(cells: DataFrame, rows: int = 5, cols: int = 5, user_col: str = "user_id",
                   item_col: str = "movie_id", value_col: str = "rating") -> DataFrame:
    """The top-left corner of the rating matrix: the first ``rows`` users by ``cols`` items by id.

    Both axes are bounded top-n lists, so their product (rows x cols cells,
    gaps filled with 0) is broadcast-sized whatever the table size.
    """
    users = cells.select(user_col).distinct().orderBy(user_col).limit(rows)
    items = cells.select(item_col).distinct().orderBy(item_col).limit(cols)
    corner = F.broadcast(users).crossJoin(F.broadcast(items))
    return corner.join(cells.select(user_col, item_col, value_col), [user_col, item_col], "left").select(
        user_col, item_col, F.coalesce(F.col(value_col), F.lit(0.0)).alias(value_col)
    )
