"""Incrementally maintained tables: per-movie rating statistics and the latest
rating per (user, movie).

Both store mergeable aggregates of each batch (sums and counts; the greatest (ts, rating) and a
count) and combine them by key when read, never recomputing over all ratings. Batches are
named by their content, so applying one again replaces it with itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.catalogue import one_genres_per_movie
from cinemetric.sinks.batches import batch_fingerprint, read_batches, write_batch

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def rating_totals(ratings: DataFrame) -> DataFrame:
    """movie_id, sum_rating, n_ratings of a batch."""
    return ratings.groupBy("movie_id").agg(F.sum("rating").alias("sum_rating"),
                                           F.count(F.lit(1)).alias("n_ratings"))


def apply_rating_batch(folder: str, ratings: DataFrame) -> None:
    """Merge one batch of ratings into the per-movie statistics in ``folder``."""
    write_batch(rating_totals(ratings), folder, batch_fingerprint(ratings, RATING_COLUMNS))


def movie_stats_view(spark: SparkSession, folder: str, movies: DataFrame) -> DataFrame:
    """movie_id, avg_rating, n_ratings, genres over all batches in ``folder``."""
    totals = read_batches(spark, folder).groupBy("movie_id").agg(
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"), F.sum("n_ratings").alias("n_ratings"))
    return totals.join(one_genres_per_movie(movies), "movie_id", "left").select(
        "movie_id", "avg_rating", "n_ratings", "genres")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, ts, n_versions: the row with the greatest ts (then the greatest
    rating) and the sum of n_versions."""
    return ratings.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "rating")).alias("latest"), F.sum("n_versions").alias("n_versions")) \
        .select("user_id", "movie_id", "latest.rating", "latest.ts", "n_versions")


def apply_latest_batch(folder: str, ratings: DataFrame) -> None:
    """Upsert one batch of ratings into the latest-rating table in ``folder``."""
    write_batch(latest_ratings(ratings.withColumn("n_versions", F.lit(1))), folder, batch_fingerprint(ratings, RATING_COLUMNS))


def latest_ratings_view(spark: SparkSession, folder: str) -> DataFrame:
    """The latest rating of each user and movie over all batches in ``folder``."""
    return latest_ratings(read_batches(spark, folder))
