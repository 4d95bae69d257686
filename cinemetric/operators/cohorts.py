"""Groups of raters: who stays active after a first month, and the dense core of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.dates import utc_day
from cinemetric.session import discard, materialize


def cohort_retention(ratings: DataFrame) -> DataFrame:
    """cohort_month, month_no, n_users, n_cohort, share: how many of the users who first rated in a UTC month
    still rate ``month_no`` months later.

    A user's months are collected before the only large shuffle, so each task sends a user once.
    """
    day = utc_day("ts")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    active = ratings.select("user_id", month).groupBy("user_id").agg(F.collect_set("month").alias("months"))
    since = active.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    users = since.groupBy("first", (F.col("month") - F.col("first")).alias("month_no")).agg(F.count(F.lit(1)).alias("n_users"))
    # Everyone rates in the month they start, and no later month has more users.
    cohort = F.max("n_users").over(Window.partitionBy("first"))
    return users.withColumn("n_cohort", cohort).select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.pmod("first", F.lit(12)) + 1, F.lit(1)).alias("cohort_month"),
        "month_no", "n_users", "n_cohort", (F.col("n_users") / F.col("n_cohort")).alias("share"))


def rating_core(ratings: DataFrame, least: int = 20) -> DataFrame:
    """The rows of ``ratings`` that stay once users with under ``least`` movies and movies with under ``least``
    users are removed until none is left.

    Each pass writes the pairs it keeps. The ids to keep are written before they meet the pairs, so that
    adaptive execution can broadcast them or split a hot id's rows.
    """
    pairs = materialize(ratings.select("user_id", "movie_id").distinct(), "core-pairs")
    left = pairs.count()
    while True:
        before = left
        for side in ("user_id", "movie_id"):
            ids = materialize(pairs.groupBy(side).count().filter(F.col("count") >= least).select(side), "core-ids")
            kept = materialize(pairs.join(ids, side, "left_semi").select("user_id", "movie_id"), "core-pairs")
            discard(pairs, ids)
            pairs = kept
        left = pairs.count()
        if left == before:
            break
    # All pairs between users and movies of the core belong to it, so their ids tell the rows.
    users, movies = (materialize(pairs.select(side).distinct(), "core-ids") for side in ("user_id", "movie_id"))
    discard(pairs)
    return ratings.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi").select(ratings.columns)
