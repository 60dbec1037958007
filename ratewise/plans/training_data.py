"""Training-data jobs: seeded splits, epoch and bootstrap batches, trailing error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import metrics as M
from ratewise.operators import sampling as S
from ratewise.plans.movies import written_cohort
from ratewise.sources import tables

EPOCH_ORDER_COLUMNS = ["rated_at", "user_id", "movie_id", "rating"]


def epoch_order():
    """Time order of the rating rows, NULLs first, total up to identical rows."""
    return [F.col(c).asc_nulls_first() for c in EPOCH_ORDER_COLUMNS]


EPOCH_BATCHES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY rated_at NULLS FIRST, user_id NULLS FIRST,
                                                  movie_id NULLS FIRST, rating NULLS FIRST) - 1 AS pos
           FROM movie_ratings),
p AS (SELECT count(*) AS n, CAST(ceil(count(*) / 1000.0) AS BIGINT) AS g FROM movie_ratings),
s AS (SELECT n, g, n // g AS q, n % g AS rem FROM p)
SELECT user_id, movie_id, rating, rated_at,
       CAST(CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1) ELSE rem + (pos - rem * (q + 1)) // q END AS BIGINT)
         AS batch_id
FROM r, s
"""

TRAILING_RMSE_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY rated_at NULLS FIRST, user_id NULLS FIRST,
                                                  movie_id NULLS FIRST, rating NULLS FIRST) - 1 AS pos
           FROM movie_ratings),
p AS (SELECT count(*) AS n, CAST(ceil(count(*) / 1000.0) AS BIGINT) AS g FROM movie_ratings),
s AS (SELECT n, g, n // g AS q, n % g AS rem FROM p),
b AS (SELECT rating, CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1)
                          ELSE rem + (pos - rem * (q + 1)) // q END AS step FROM r, s),
per AS (SELECT step, sum(power(rating - 3.5, 2)) AS sse, count(rating) AS n FROM b GROUP BY step)
SELECT CAST(step AS BIGINT) AS step,
       CASE WHEN sum(n) OVER w > 0 THEN sqrt(sum(sse) OVER w / sum(n) OVER w) END AS trailing_rmse
FROM per WINDOW w AS (ORDER BY step ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def _h_sql(text: str) -> str:
    return f"CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)"


def _text_sql(cols: list[str]) -> str:
    return " || ':' || ".join(f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in cols)


SHUFFLE_SPLIT_SQL = f"""
WITH k AS (SELECT *, {_h_sql("'13575:' || " + _text_sql(["user_id", "movie_id", "rating", "rated_at"]))} AS h
           FROM movie_ratings),
r AS (SELECT *, row_number() OVER (ORDER BY h, user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST,
                                            rated_at NULLS FIRST) - 1 AS pos FROM k)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN pos < floor(0.9 * (SELECT count(*) FROM movie_ratings)) THEN 'train' ELSE 'test' END AS split
FROM r
"""

HOLDOUT_SPLIT_SQL = f"""
WITH x AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, unnest(string_split(m.genres, '|')) AS genre
           FROM movie_ratings r JOIN movies m ON r.movie_id = m.movie_id WHERE r.rating IS NOT NULL),
cohort AS (SELECT user_id FROM x GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
rows AS (SELECT * FROM x WHERE user_id IN (SELECT user_id FROM cohort)),
units AS (SELECT DISTINCT user_id, movie_id FROM rows),
ranked AS (SELECT user_id, movie_id,
                  row_number() OVER (ORDER BY {_h_sql("'13575:' || " + _text_sql(["user_id", "movie_id"]))},
                                     user_id, movie_id) - 1 AS pos
           FROM units)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.genre,
       CASE WHEN k.pos < ceil(0.2 * (SELECT count(*) FROM units)) THEN 'test' ELSE 'train' END AS split
FROM rows r JOIN ranked k ON r.user_id = k.user_id AND r.movie_id = k.movie_id
"""

BOOTSTRAP_BATCHES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST,
                                                  rated_at NULLS FIRST) - 1 AS pos FROM movie_ratings),
draws AS (SELECT range // 1000 AS batch_id,
                 {_h_sql("'13575:draw:' || CAST(range AS VARCHAR)")} % (SELECT count(*) FROM movie_ratings) AS pos
          FROM range(100000))
SELECT d.batch_id, r.user_id, r.movie_id, r.rating, r.rated_at FROM draws d JOIN r ON d.pos = r.pos
"""


def shuffle_split(spark: SparkSession, tables_dir: str, train_fraction: float = 0.9, seed: int = 13575) -> DataFrame:
    """Rating rows tagged by a seeded permutation: exactly floor(0.9 n) 'train', the rest 'test'."""
    return S.shuffle_split(tables.movie_ratings(spark, tables_dir), train_fraction, seed)


def holdout_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2, seed: int = 13575,
                  n_users: int = 10) -> DataFrame:
    """The cohort's genre-expanded rows split 80/20 by (user, movie) pair."""
    return S.holdout_split(written_cohort(spark, tables_dir, n_users), ["user_id", "movie_id"], test_fraction, seed)


def epoch_batches(spark: SparkSession, tables_dir: str, batch_size: int = 1000) -> DataFrame:
    """One epoch of contiguous, balanced batches over all rating rows in time order."""
    return S.epoch_batches(tables.movie_ratings(spark, tables_dir), epoch_order(), batch_size)


def bootstrap_batches(spark: SparkSession, tables_dir: str, n_batches: int = 100, batch_size: int = 1000,
                      seed: int = 13575) -> DataFrame:
    """100 batches of 1000 rating rows drawn uniformly with replacement."""
    return S.bootstrap_batches(tables.movie_ratings(spark, tables_dir), n_batches, batch_size, seed)


def trailing_rmse(spark: SparkSession, tables_dir: str, batch_size: int = 1000, width: int = 10,
                  predictor: float = 3.5) -> DataFrame:
    """RMSE of a constant predictor over the last ten batches, after each batch of an epoch."""
    batched = epoch_batches(spark, tables_dir, batch_size)
    return M.trailing_rmse(batched, predictor, width)
