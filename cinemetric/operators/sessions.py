"""Rating sessions: maximal runs of a user's ratings in which each rating comes
less than ``gap`` seconds after the previous one.

Sessions of separate batches merge: those that overlap, ``gap`` included, are one session.

A user may hold a large share of all rows, so no window runs over one user's
raw rows. Rows are windowed per (user, day); a day's first row starts a session
unless the user's previous active day ended less than ``gap`` before it, which
a second window over one summary row per (user, day) decides. Session numbers
are the running count of session starts, so a session spanning midnight keeps
one number across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import materialize, partitions_for

GAP_SECONDS = 1800
BUCKET_SECONDS = 86400


def session_movies(events: DataFrame, gap: int = GAP_SECONDS,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """user_id, session (its number for the user), movie_id, n, lo, hi: ratings of each movie in a session."""
    rows = events.select("user_id", "movie_id", "ts",
                         F.floor(F.col("ts") / bucket_seconds).alias("b"))
    in_day = Window.partitionBy("user_id", "b").orderBy("ts")
    rows = rows.withColumn("prev", F.lag("ts").over(in_day))
    rows = rows.withColumn("brk", F.when(F.col("prev").isNotNull()
                                         & (F.col("ts") - F.col("prev") >= gap), 1).otherwise(0))
    days = rows.groupBy("user_id", "b").agg(F.min("ts").alias("first_ts"),
                                            F.max("ts").alias("last_ts"),
                                            F.sum("brk").alias("breaks"))
    by_day = Window.partitionBy("user_id").orderBy("b")
    prev_last = F.lag("last_ts").over(by_day)
    days = days.withColumn("opens", F.when(prev_last.isNull()
                                           | (F.col("first_ts") - prev_last >= gap), 1).otherwise(0))
    days = days.withColumn("offset", F.coalesce(F.sum(F.col("opens") + F.col("breaks")).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = rows.join(days.select("user_id", "b", "opens", "offset"), ["user_id", "b"])
    first_row = F.col("prev").isNull()
    flag = F.when(first_row, F.col("opens")).otherwise(F.col("brk"))
    running = F.sum(flag).over(in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = joined.withColumn("session", F.col("offset") + running)
    return numbered.groupBy("user_id", "session", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))


def partial_sessions(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """user_id, stretch, movie_id, session_start, session_end, n_ratings of one batch of ratings.

    A stretch is ``gap`` seconds of time, so a user's ratings within it share a session whatever other batches hold.
    """
    stretch = F.col("ts") - F.pmod("ts", F.lit(gap))
    rows = events.filter("user_id is not null and ts is not null").withColumn("stretch", stretch)
    return rows.repartition(partitions_for(events), "user_id", "stretch").groupBy("user_id", "stretch", "movie_id").agg(
        F.min("ts").alias("session_start"), (F.max("ts") + gap).cast("long").alias("session_end"),
        F.count(F.lit(1)).alias("n_ratings"))


def merge_sessions(parts: DataFrame) -> DataFrame:
    """The sessions of all ratings from the partial sessions of their batches.

    A user has one row for each stretch of time, so a window over one user stays small however often they rate.
    Movies are counted within stretches; only sessions that go on from one stretch to the next count theirs again.
    """
    totals = (F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
              F.sum("n_ratings").alias("n_ratings"))
    movies = F.count("movie_id").alias("n_movies")
    n = partitions_for(parts)
    stretches = parts.repartition(n, "user_id", "stretch").groupBy("user_id", "stretch", "movie_id").agg(*totals) \
        .groupBy("user_id", "stretch").agg(*totals, movies).repartition(n, "user_id")
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    goes_on = F.coalesce(F.col("session_start") < F.lag("session_end").over(by_time), F.lit(False))
    continued = F.coalesce(F.lead("session_start").over(by_time) < F.col("session_end"), F.lit(False))
    opened = F.last(F.when(~F.col("goes_on"), F.col("stretch")), ignorenulls=True).over(by_time)
    marked = materialize(stretches.withColumns({"goes_on": goes_on, "continued": continued})
                         .withColumn("session", opened), "sessions")
    whole = marked.filter("not goes_on and not continued").select(
        "user_id", "session_start", "session_end", "n_ratings", "n_movies")
    pieces = marked.filter("goes_on or continued").select("user_id", "stretch", "session")
    joined = parts.join(pieces, ["user_id", "stretch"]).groupBy("user_id", "session", "movie_id").agg(*totals) \
        .groupBy("user_id", "session").agg(*totals, movies).drop("session")
    return whole.unionByName(joined)


def sessionize(events: DataFrame, gap: int = GAP_SECONDS,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """user_id, session_start, session_end, n_ratings, n_movies: one row per
    session; session_end is the last rating time plus ``gap``."""
    per_movie = session_movies(events, gap, bucket_seconds)
    return per_movie.groupBy("user_id", "session").agg(
        F.min("lo").alias("session_start"), (F.max("hi") + gap).alias("session_end"),
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies")) \
        .select("user_id", "session_start", F.col("session_end").cast("bigint"), "n_ratings",
                "n_movies")
