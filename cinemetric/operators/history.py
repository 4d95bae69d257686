"""What was known before a moment: point-in-time totals and the latest earlier rating.

Features for a model must not see the future. Totals here cover rows with a strictly
smaller time only, and rows of one moment never see each other. A movie or user may hold a
large share of all rows; theirs are cut into spans of time that start from the totals of earlier spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.genres import genre_set
from cinemetric.functions.text import normalize_tag
from cinemetric.operators.catalogue import one_genres_per_movie
from cinemetric.operators.windows import BUCKET_SECONDS, busy_keys, movie_totals, running_totals, with_span
from cinemetric.session import ROWS_PER_TASK, materialize, partitions_for


def training_features(ratings: DataFrame, movies: DataFrame, busy: int | None = None) -> DataFrame:
    """Every rating with the number and mean of earlier ratings of its user, of its movie, and of its user
    for movies of the same genres, where a movie weighs once for each genre shared.

    Rows are shuffled twice, by movie and by user. They meet their genres within a task, and are
    one row again before they leave it.
    """
    # Written first, so that adaptive execution can broadcast it or split a hot movie's rows.
    genres = materialize(one_genres_per_movie(movies).select("movie_id", genre_set("genres").alias("genres")), "genre-sets")
    # The empty genre stands for all of a user's ratings; real genres are never empty.
    genre = F.explode(F.concat(F.array(F.lit("")), F.coalesce("genres", F.array().cast("array<string>")))).alias("genre")
    users = busy_keys(ratings, "user_id", busy)
    busy_rows = with_span(ratings.join(F.broadcast(users), "user_id"), users, "user_id", BUCKET_SECONDS) \
        .join(genres, "movie_id", "left").select("user_id", "span", "rating", genre)
    by_movie = movie_totals(ratings, -1, busy=busy).withColumnsRenamed({"n": "movie_n", "total": "movie_total"})
    by_user = with_span(by_movie.join(genres, "movie_id", "left"), users, "user_id", BUCKET_SECONDS) \
        .repartition(partitions_for(ratings, ROWS_PER_TASK // 4), "user_id", "span")
    row = ["user_id", "span", "row", "movie_id", "rating", "ts", "movie_n", "movie_total"]
    by_genre = by_user.withColumn("row", F.monotonically_increasing_id()).select(*row, genre)
    every, shared = F.col("genre") == "", F.col("genre") != ""
    found = running_totals(by_genre, ["user_id", "genre"], -1, busy_rows).groupBy(*row).agg(
        F.sum(F.when(every, F.col("n"))).alias("un"), F.sum(F.when(every, F.col("total"))).alias("ut"),
        F.coalesce(F.sum(F.when(shared, F.col("n"))), F.lit(0)).alias("gn"), F.sum(F.when(shared, F.col("total"))).alias("gt"))
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    return found.select(
        "user_id", "movie_id", "rating", "ts", F.col("un").alias("user_n"), mean("ut", "un").alias("user_avg"),
        "movie_n", mean("movie_total", "movie_n").alias("movie_avg"),
        F.col("gn").alias("user_genre_n"), mean("gt", "gn").alias("user_genre_avg"))


def rating_at(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """``events`` (user_id, movie_id, ts, ...) with ``rating``: the user's latest rating of the movie up to then,
    the greatest of one moment, else NULL.

    Both sides meet in one ordered pass over each user and movie, whatever the number of ratings and events.
    """
    known = ratings.groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"))
    rows = events.select("user_id", "movie_id", "ts", F.struct(*events.columns).alias("event"), F.lit(None).cast("double").alias("rating"))
    both = rows.unionByName(known, allowMissingColumns=True)
    upto = Window.partitionBy("user_id", "movie_id").orderBy("ts", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("rating", F.last("rating", ignorenulls=True).over(upto)).filter("event IS NOT NULL") \
        .select("event.*", "rating")


def user_tag_sentiment(user_tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """tag, n_applications, n_rated, avg_rating: how the users of each normalised tag had rated the movies by then."""
    tags = user_tags.select("user_id", "movie_id", "ts", normalize_tag("tag").alias("tag")).filter("tag IS NOT NULL")
    return rating_at(tags, ratings).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_applications"), F.count("rating").alias("n_rated"), F.avg("rating").alias("avg_rating"))
