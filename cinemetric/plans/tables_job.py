"""Incrementally maintained tables over a folder of tables.

Ratings arrive in two batches split at 2010-01-01 UTC (ts < 1262304000 and the
rest). Each table is built from the first batch, the second is merged, and the
second is offered again, which changes nothing; the result equals a
recomputation over all ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import incremental
from cinemetric.session import fresh_dir
from cinemetric.sources.tables import read_table

SPLIT_TS = 1262304000


def _batches(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    first, second = ratings.filter(F.col("ts") < SPLIT_TS), ratings.filter(F.col("ts") >= SPLIT_TS)
    return first, second, second


def incremental_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics kept current by merging rating batches."""
    folder = fresh_dir(spark, "movie-stats-table")
    for batch in _batches(read_table(spark, data_dir, "ratings")):
        incremental.apply_rating_batch(folder, batch)
    return incremental.movie_stats_view(spark, folder, read_table(spark, data_dir, "movies"))


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest rating per (user, movie), kept as an upserted table."""
    folder = fresh_dir(spark, "latest-rating-table")
    for batch in _batches(read_table(spark, data_dir, "ratings")):
        incremental.apply_latest_batch(folder, batch)
    return incremental.latest_ratings_view(spark, folder)


# Equivalent SQL (DuckDB): the per-movie statistics over all ratings.
INCREMENTAL_MOVIE_STATS_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings
           GROUP BY movie_id),
     c AS (SELECT movie_id, max(genres) AS genres FROM movies GROUP BY movie_id)
SELECT s.movie_id, avg_rating, n_ratings, c.genres FROM s LEFT JOIN c ON s.movie_id = c.movie_id
"""

# Equivalent SQL (DuckDB): the latest rating per pair.
LATEST_RATING_SQL = """
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts,
       count(*) AS n_versions
FROM ratings GROUP BY user_id, movie_id
"""
