"""Catalogue clean-up: one row per movie id.

The catalogue may hold several rows for one id. Joining such a catalogue would
multiply fact rows, so every join goes through one of these per-id reductions.
Bytewise-greatest (``max`` on strings compares UTF-8 bytes) makes the pick
independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.genres import genre_set
from cinemetric.functions.titles import clean_title, release_year


def one_genres_per_movie(movies: DataFrame, key: str = "movie_id",
                         genres: str = "genres") -> DataFrame:
    """movie_id, genres: the greatest non-NULL genre list of each id, else NULL."""
    return movies.groupBy(key).agg(F.max(genres).alias(genres))


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """movie_id, title, genres, n_rows: one row per id, greatest non-NULL values."""
    return movies.groupBy("movie_id").agg(
        F.max("title").alias("title"),
        F.max("genres").alias("genres"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def movie_release_years(movies: DataFrame) -> DataFrame:
    """movie_id, clean_title, year from each id's greatest non-NULL title."""
    titles = movies.groupBy("movie_id").agg(F.max("title").alias("title"))
    return titles.select("movie_id", clean_title("title").alias("clean_title"),
                         release_year("title").alias("year"))


def movie_attributes(movies: DataFrame) -> DataFrame:
    """movie_id, title, genres, clean_title, year: per-id values for reports."""
    dedup = movies.groupBy("movie_id").agg(F.max("title").alias("title"),
                                           F.max("genres").alias("genres"))
    return dedup.select("movie_id", "title", "genres",
                        clean_title("title").alias("clean_title"),
                        release_year("title").alias("year"))


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """genre_a, genre_b, n_movies: movies carrying both genres of each unordered
    pair (genre_a the bytewise-lesser). A movie's genres are the distinct
    non-empty tokens of its greatest non-NULL list; case is kept.

    Pairs are formed inside one movie's token array, whose size is bounded by
    the genre list, never across rows.
    """
    sets = one_genres_per_movie(movies).select(
        "movie_id", F.array_sort(genre_set("genres")).alias("g"))
    pairs = F.flatten(F.transform(
        F.col("g"),
        lambda a, i: F.transform(F.slice(F.col("g"), i + 2, F.size(F.col("g"))),
                                 lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = sets.filter(F.size("g") >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.genre_a").alias("genre_a"),
                            F.col("p.genre_b").alias("genre_b")) \
        .agg(F.count(F.lit(1)).alias("n_movies"))
