"""Data-quality reports over ratings, the catalogue and external links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.text import strip_space

# The star scale: 0.5 to 5.0 in half steps.
STAR_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

RATING_COLUMNS = ("user_id", "movie_id", "rating", "ts")


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, ts, n_copies of rows delivered more than once."""
    return ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")) \
        .filter(F.col("n_copies") >= 2)


def orphan_ratings_report(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id, n_ratings, n_users, avg_rating, first_ts, last_ts for movies that
    are rated but absent from the catalogue."""
    # Reduced first: a movie with very many ratings must not meet the join as raw rows.
    per_user = ratings.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return per_user.join(movies.select("movie_id"), "movie_id", "left_anti").groupBy("movie_id").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_id, title, genres of catalogue movies without any rating."""
    unrated = movies.join(ratings.select("movie_id").distinct(), "movie_id", "left_anti")
    return unrated.groupBy("movie_id").agg(F.max("title").alias("title"),
                                           F.max("genres").alias("genres"))


def validate_ratings_table(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """check, n_rows: row count, repeated rows, repeated (user, movie) pairs,
    off-scale ratings, ratings of unknown movies and unrated catalogue movies.

    The report never fails; each check is one aggregate over the data.
    """
    off_scale = ~F.col("rating").isin(*STAR_VALUES) | F.col("rating").isNull()
    rows = ratings.agg(F.count(F.lit(1)).alias("v"),
                       F.sum(F.when(off_scale, 1).otherwise(0)).alias("off"))
    known = movies.select("movie_id").distinct()
    # Distinct pairs are taken from the distinct rows, which the plan computes
    # once (the exchange is reused), so the ratings are de-duplicated once.
    distinct_rows = ratings.select(*RATING_COLUMNS).distinct()
    rated = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        rows.select(F.lit("rows").alias("k"), "v"),
        rows.select(F.lit("off_scale").alias("k"), F.coalesce("off", F.lit(0)).alias("v")),
        distinct_rows.agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("distinct_rows").alias("k"), "v"),
        distinct_rows.select("user_id", "movie_id").distinct().agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("distinct_pairs").alias("k"), "v"),
        rated.join(known, "movie_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
        .select(F.lit("unknown_movie").alias("k"), "v"),
        known.join(rated, "movie_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v")).select(F.lit("unrated_movie").alias("k"), "v"),
    ]
    names = ["rows", "off_scale", "distinct_rows", "distinct_pairs", "unknown_movie",
             "unrated_movie"]
    wide = reduce(DataFrame.unionByName, parts).agg(
        *[F.sum(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])
    return wide.selectExpr(
        "stack(6, 'rows', rows, 'repeated_rows', rows - distinct_rows,"
        " 'repeated_user_movie', rows - distinct_pairs, 'off_scale', off_scale,"
        " 'unknown_movie', unknown_movie, 'unrated_movie', unrated_movie) AS (check, n_rows)"
    ).select("check", F.col("n_rows").cast("bigint"))


def external_id_conflicts(links: DataFrame) -> DataFrame:
    """tmdb_id, n_movies, movie_ids for external ids claimed by two or more movies.

    Ids are counted first; only conflicting ids collect their movie list.
    """
    pairs = links.filter(F.col("tmdb_id").isNotNull()).select("tmdb_id", "movie_id").distinct()
    counts = pairs.groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("n_movies")) \
        .filter(F.col("n_movies") >= 2)
    conflicted = pairs.join(counts, "tmdb_id", "left_semi")
    lists = conflicted.groupBy("tmdb_id").agg(F.array_sort(F.collect_list("movie_id"))
                                              .alias("movie_ids"))
    return lists.join(counts, "tmdb_id").select("tmdb_id", "n_movies", "movie_ids")


def genre_vocabulary(movies: DataFrame) -> DataFrame:
    """token, normalized, n_rows, n_movies for every genre token spelling in the
    catalogue, empty tokens included; normalized is trimmed and lower-cased."""
    tokens = movies.filter(F.col("genres").isNotNull()).select(
        "movie_id", F.explode(F.array_distinct(F.split("genres", "[|]"))).alias("token"))
    per_movie = tokens.groupBy("token", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    return per_movie.groupBy("token").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                          F.count(F.lit(1)).alias("n_movies")) \
        .select("token", F.lower(strip_space("token")).alias("normalized"), "n_rows", "n_movies")
