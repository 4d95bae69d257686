"""Per-row rating context: the user's mean, the movie's running mean, and the
movie's year-over-year trend.

A movie may hold a tenth of all ratings and a user a large share, so no window
here is partitioned by movie or user alone over raw rows:

* a user's mean is an aggregate, written out and joined back (adaptive execution
  splits a hot user's join partition only next to a plain input);
* ratings are dealt out by movie in partitions of bounded size and never joined back;
  a movie with too many for one task is cut into 30-day buckets, and each bucket starts from
  the totals of the movie's earlier buckets, which come from a small per-bucket table;
* a yearly trend windows over one row per (movie, year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.dates import utc_year
from cinemetric.session import ROWS_PER_TASK, materialize, partitions_for

BUCKET_SECONDS = 30 * 86400


def user_normalized_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating with its user's mean rating and the rating centred on it."""
    means = materialize(ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean")), "user-means")
    return ratings.join(means, "user_id").select(
        "user_id", "movie_id", "rating", "ts", "user_mean",
        (F.col("rating") - F.col("user_mean")).alias("centered"))


def busy_keys(ratings: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """The keys with more than ``rows`` ratings, by default those too large for one task. At most a thousand."""
    rows = max(ROWS_PER_TASK // 4, ratings.count() // 1000) if rows is None else rows
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows).select(key)


def with_span(ratings: DataFrame, busy: DataFrame, key: str, seconds: int) -> DataFrame:
    """``ratings`` with ``span``: the number of the span of time for busy keys, NULL for others."""
    marked = busy.select(key, F.lit(True).alias("_busy"))
    return ratings.join(F.broadcast(marked), key, "left").withColumn(
        "span", F.when(F.col("_busy"), F.floor(F.col("ts") / seconds))).drop("_busy")


def running_totals(rows: DataFrame, keys: list[str], last: int, busy_rows: DataFrame) -> DataFrame:
    """``rows`` (keys, span, ts, rating, ...) with n and total: how many ratings the same keys have up to ``last``
    seconds after the row's ts, and their sum. ``busy_rows`` are the rows that have a span."""
    inside = Window.partitionBy(*keys, "span").orderBy("ts").rangeBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = busy_rows.groupBy(*keys, "span").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_total")).select(
        *keys, "span", F.sum("_n").over(earlier).alias("_n"), F.sum("_total").over(earlier).alias("_total"))
    local = rows.withColumns({"n": F.count(F.lit(1)).over(inside), "total": F.sum("rating").over(inside)})
    return local.join(F.broadcast(before), [*keys, "span"], "left").withColumns(
        {"n": F.col("n") + F.coalesce("_n", F.lit(0)),
         "total": F.coalesce("total", F.lit(0.0)) + F.coalesce("_total", F.lit(0.0))}).drop("_n", "_total")


def movie_totals(ratings: DataFrame, last: int, seconds: int = BUCKET_SECONDS, busy: int | None = None) -> DataFrame:
    """Every rating with n and total: the ratings of its movie up to ``last`` seconds after it, and their sum."""
    spans = with_span(ratings, busy_keys(ratings, "movie_id", busy), "movie_id", seconds)
    dealt = spans.repartition(partitions_for(ratings), "movie_id", "span")
    return running_totals(dealt, ["movie_id"], last, spans.filter("span IS NOT NULL")).drop("span")


def movie_running_average(ratings: DataFrame, bucket_seconds: int = BUCKET_SECONDS, busy: int | None = None) -> DataFrame:
    """user_id, movie_id, ts, rating, running_n, running_avg: the movie's count
    and mean over its ratings with ts at or before the row's ts."""
    return movie_totals(ratings, Window.currentRow, bucket_seconds, busy).select(
        "user_id", "movie_id", "ts", "rating", F.col("n").alias("running_n"), (F.col("total") / F.col("n")).alias("running_avg"))


def movie_yearly_trend(ratings: DataFrame) -> DataFrame:
    """movie_id, year, n_ratings, avg_rating, prev_avg_rating (the mean of the
    movie's latest earlier year with ratings)."""
    yearly = ratings.groupBy("movie_id", utc_year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    prev = Window.partitionBy("movie_id").orderBy("year")
    return yearly.withColumn("prev_avg_rating", F.lag("avg_rating").over(prev))
