"""The genre job's operators: per-movie rating statistics, the left outer join to
the catalogue, genre explosion and the per-genre roll-up.

Plan shape: scan -> partial aggregate -> exchange on movie_id -> final aggregate
-> join with the per-id catalogue (broadcast when small, decided by adaptive
execution from runtime sizes) -> explode -> partial aggregate -> exchange on
genre -> final aggregate. Aggregating before the join keeps the hot movie (a
tenth of all ratings) to one row per map task, so it cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.genres import MISSING_GENRE, job_genre_tokens
from cinemetric.operators.catalogue import one_genres_per_movie


def movie_rating_stats(ratings: DataFrame, key: str = "movie_id",
                       value: str = "rating") -> DataFrame:
    """movie_id, avg_rating, n_ratings: mean and row count per movie.

    Every row counts: repeats and re-ratings are not removed.
    """
    return ratings.groupBy(key).agg(F.avg(value).alias("avg_rating"),
                                    F.count(F.lit(1)).alias("n_ratings"))


def join_ratings_genres(stats: DataFrame, movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """movie_id, avg_rating, n_ratings, genres: left outer join of the statistics
    with one genre list per catalogue id.

    Rated movies missing from the catalogue keep a NULL genre list; unrated
    catalogue movies drop out.
    """
    genres = one_genres_per_movie(movies, key)
    return stats.join(genres, key, "left").select(key, "avg_rating", "n_ratings", "genres")


def label_missing_genres(df: DataFrame, genres: str = "genres",
                         label: str = MISSING_GENRE) -> DataFrame:
    """Replace a NULL genre list with a label, so those ratings survive explosion."""
    return df.withColumn(genres, F.coalesce(F.col(genres), F.lit(label)))


def explode_genres(df: DataFrame, genres: str = "genres", out: str = "genre") -> DataFrame:
    """One row per genre token, each carrying the movie's full statistics.

    Trailing empty tokens drop; other tokens stay verbatim, so a movie naming a
    genre twice is counted twice. An empty list gives no rows.
    """
    return df.select("*", F.explode(job_genre_tokens(genres)).alias(out))


def genre_rating_rollup(exploded: DataFrame, genre: str = "genre") -> DataFrame:
    """genre, avg_rating, n_movies, n_ratings from exploded movie statistics.

    avg_rating is the unweighted mean of the movies' means: a movie with one
    rating weighs as much as one with thousands.
    """
    return exploded.groupBy(genre).agg(
        F.avg("avg_rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n_ratings").cast("bigint").alias("n_ratings"),
    )


def genre_rollup_from_stats(stats: DataFrame) -> DataFrame:
    """genre, avg_rating, n_movies, n_ratings from per-movie statistics with genres."""
    exploded = explode_genres(label_missing_genres(stats))
    return genre_rating_rollup(exploded).select("genre", "avg_rating", "n_movies", "n_ratings")


def genre_ratings(movies: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(movie_stats, genre_ratings): the whole genre job as one lazy plan."""
    stats = join_ratings_genres(movie_rating_stats(ratings), movies)
    return stats, genre_rollup_from_stats(stats)
