"""Rating activity reports: per user, per day, per movie and per genre.

Every report aggregates the ratings to the coarsest key it can (per movie, per
(user, movie), per (movie, year) ...) before it joins the catalogue or explodes
genres, so the shuffled data shrinks early and a hot movie or user is reduced
map side to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.dates import utc_day, utc_year
from cinemetric.functions.genres import genre_set, job_genre_tokens
from cinemetric.functions.titles import decade, release_year
from cinemetric.operators.catalogue import one_genres_per_movie
from cinemetric.session import materialize, partitions_for


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """user_id, n_ratings, avg_rating, n_movies, first_ts, last_ts.

    Two aggregation levels: (user, movie) then user, so the distinct movie
    count needs no separate distinct pass.
    """
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"),
        F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    return per_pair.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))


def daily_rating_activity(ratings: DataFrame) -> DataFrame:
    """day, n_ratings, n_users, n_movies, avg_rating per UTC day."""
    return ratings.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """movie_id, rating, n: rows per star value of each movie."""
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def genre_rating_histogram(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """genre, rating, n with genres assigned as in the genre job ('null' for a
    movie without catalogue genres; repeated tokens count each time)."""
    hist = movie_rating_histogram(ratings)
    genres = one_genres_per_movie(movies)
    joined = hist.join(genres, "movie_id", "left")
    exploded = joined.select("rating", "n", F.explode(job_genre_tokens("genres")).alias("genre"))
    return exploded.groupBy("genre", "rating").agg(F.sum("n").cast("bigint").alias("n"))


def top_rated_movies(movies: DataFrame, ratings: DataFrame, min_ratings: int = 50,
                     k: int = 10) -> DataFrame:
    """rank, movie_id, title, avg_rating, n_ratings of the k best-rated movies
    with at least ``min_ratings`` ratings (catalogue or not).

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition; only the k winners meet the catalogue.
    """
    stats = ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                            F.count(F.lit(1)).alias("n_ratings"))
    order = [F.desc("avg_rating"), F.desc("n_ratings"), F.asc("movie_id")]
    top = stats.filter(F.col("n_ratings") >= min_ratings).orderBy(*order).limit(k)
    titles = movies.groupBy("movie_id").agg(F.max("title").alias("title"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(titles, "movie_id", "left").select("rank", "movie_id", "title",
                                                          "avg_rating", "n_ratings")


def movie_genre_sets(movies: DataFrame) -> DataFrame:
    """movie_id, genre: one row per distinct non-empty genre token of each movie's
    greatest non-NULL genre list."""
    return one_genres_per_movie(movies).select("movie_id",
                                               F.explode(genre_set("genres")).alias("genre"))


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """user_id, genre, n_ratings, avg_rating over the user's ratings of movies
    carrying the genre."""
    # Pairs hardly repeat, so they are dealt out before they are summed: summing them in each task of the scan
    # would fill memory, the more the larger the files are.
    pairs = ratings.select("user_id", "movie_id", "rating").repartition(partitions_for(ratings), "user_id", "movie_id")
    per_pair = pairs.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    # Written first, so that adaptive execution can broadcast it or split a hot movie's rows.
    genres = materialize(movie_genre_sets(movies), "movie-genres")
    joined = per_pair.join(genres, "movie_id")
    return joined.groupBy("user_id", "genre").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"))


def genre_ratings_by_rating_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """genre, year, n_ratings, avg_rating by the UTC year of each rating."""
    per_year = ratings.groupBy("movie_id", utc_year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    joined = per_year.join(movie_genre_sets(movies), "movie_id")
    return joined.groupBy("genre", "year").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"))


def _movie_decades(movies: DataFrame) -> DataFrame:
    per_id = movies.groupBy("movie_id").agg(F.max("title").alias("title"),
                                            F.max("genres").alias("genres"))
    return per_id.select("movie_id", "genres", decade(release_year("title")).alias("decade"))


def genre_ratings_by_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """genre, decade, avg_rating, n_movies, n_ratings: the genre job's roll-up
    split by release decade, over catalogue movies with ratings."""
    stats = ratings.groupBy("movie_id").agg(F.avg("rating").alias("m"),
                                            F.count(F.lit(1)).alias("c"))
    joined = stats.join(_movie_decades(movies), "movie_id")
    exploded = joined.select("m", "c", "decade", F.explode(job_genre_tokens("genres")).alias("genre"))
    return exploded.groupBy("genre", "decade").agg(
        F.avg("m").alias("avg_rating"), F.count(F.lit(1)).alias("n_movies"),
        F.sum("c").cast("bigint").alias("n_ratings"))


def genre_decade_rollup(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """level, genre, decade, n_ratings, avg_rating for the groups (genre, decade),
    (genre), (decade) and (). A rating counts once per distinct genre in the
    genre levels and once in the others; ratings of movies without catalogue
    genres are left out."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("rating").alias("s"))
    attrs = _movie_decades(movies).withColumn("gs", genre_set("genres")) \
        .filter(F.size("gs") > 0)
    joined = per_movie.join(attrs, "movie_id")
    exploded = joined.select("n", "s", "decade", F.explode("gs").alias("genre"))
    by_genre = exploded.rollup("genre", "decade").agg(
        F.grouping_id().alias("gid"), F.sum("n").alias("n"), F.sum("s").alias("s")) \
        .filter(F.col("gid") < 3) \
        .select(F.when(F.col("gid") == 0, "genre_decade").otherwise("genre").alias("level"),
                "genre", "decade", "n", "s")
    by_decade = joined.rollup("decade").agg(
        F.grouping_id().alias("gid"), F.sum("n").alias("n"), F.sum("s").alias("s")) \
        .select(F.when(F.col("gid") == 0, "decade").otherwise("all").alias("level"),
                F.lit(None).cast("string").alias("genre"), "decade", "n", "s")
    return by_genre.unionByName(by_decade).select(
        "level", "genre", F.col("decade").cast("int").alias("decade"),
        F.col("n").cast("bigint").alias("n_ratings"), (F.col("s") / F.col("n")).alias("avg_rating"))


def rating_scale_drift(ratings: DataFrame) -> DataFrame:
    """year, n_ratings, half_star_share, avg_rating per UTC year of rating: how
    the use of half stars (0.5, 1.5, ...) changes over time."""
    half = F.when((F.col("rating") * 2) % 2 == 1, 1).otherwise(0)
    return ratings.groupBy(utc_year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg(half).alias("half_star_share"),
        F.avg("rating").alias("avg_rating"))


def rating_value_histogram_by_year(ratings: DataFrame) -> DataFrame:
    """year, rating, n_ratings, share: how often each star value occurs in a UTC year,
    and its share of that year's ratings."""
    counts = ratings.groupBy(utc_year("ts").cast("int").alias("year"), "rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.withColumn("share", F.col("n_ratings") / F.sum("n_ratings").over(Window.partitionBy("year")))
