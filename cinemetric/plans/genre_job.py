"""The genre job: per-movie rating mean and count joined to the catalogue, rolled
up per genre, with both results saved as keyed text.

Saved layout under the output folder:

* ``genre_join_rating/``: ``movie_id:avg_rating,n_ratings,genres`` in movie id order
* ``genre_rating/``: ``genre:avg_rating,n_movies,n_ratings`` in bytewise genre order

A rerun replaces these two folders and nothing else.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.ordering import number_in_order
from cinemetric.operators.ratings import genre_ratings, genre_rollup_from_stats
from cinemetric.session import fresh_dir
from cinemetric.sinks.text import (genre_rating_line, movie_stats_line, sink_genre_ratings,
                                   sink_movie_stats)
from cinemetric.sources.delimited import scan_genre_ratings, scan_movie_stats
from cinemetric.sources.tables import read_table

MOVIE_STATS_DIR = "genre_join_rating"
GENRE_RATING_DIR = "genre_rating"


def run_genre_job(movies: DataFrame, ratings: DataFrame, out_dir: str,
                  single_file: bool = False) -> tuple[DataFrame, DataFrame]:
    """Compute and save both genre-job results; return (movie_stats, genre_ratings)
    as read back from the saved text, so the ratings are scanned once.

    The per-movie statistics feed both writes, so they are persisted for the
    duration of the job (memory, spilling to disk) and released afterwards.
    """
    stats, _ = genre_ratings(movies, ratings)
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sink_movie_stats(stats, f"{out_dir}/{MOVIE_STATS_DIR}", single_file)
        sink_genre_ratings(genre_rollup_from_stats(stats), f"{out_dir}/{GENRE_RATING_DIR}",
                           single_file)
    finally:
        stats.unpersist()
    spark = movies.sparkSession
    return (scan_movie_stats(spark, f"{out_dir}/{MOVIE_STATS_DIR}"),
            scan_genre_ratings(spark, f"{out_dir}/{GENRE_RATING_DIR}"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: mean rating, rating count and genre list (NULL when the
    movie is missing from the catalogue)."""
    stats, _ = genre_ratings(*_inputs(spark, data_dir))
    return stats


def genre_ratings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: unweighted mean of movie means, movie occurrences, ratings."""
    _, genres = genre_ratings(*_inputs(spark, data_dir))
    return genres


def genre_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole genre job into a fresh output folder; return the per-genre result."""
    movies, ratings = _inputs(spark, data_dir)
    _, genres = run_genre_job(movies, ratings, fresh_dir(spark, "genre-job"))
    return genres


def movie_stats_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no, line: the saved per-movie text in movie id order."""
    stats, _ = genre_ratings(*_inputs(spark, data_dir))
    lines = stats.select("movie_id", movie_stats_line().alias("line"))
    return number_in_order(lines, [F.col("movie_id")]).select("line_no", "line")


def genre_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no, line: the saved per-genre text in bytewise genre order."""
    _, genres = genre_ratings(*_inputs(spark, data_dir))
    lines = genres.select("genre", genre_rating_line().alias("line"))
    return number_in_order(lines, [F.col("genre")]).select("line_no", "line")


# Equivalent SQL (DuckDB, tables as views) for the per-movie statistics.
MOVIE_RATING_STATS_SQL = """
WITH stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
               FROM ratings GROUP BY movie_id),
     cat AS (SELECT movie_id, max(genres) AS genres FROM movies GROUP BY movie_id)
SELECT s.movie_id, s.avg_rating, s.n_ratings, cat.genres
FROM stats s LEFT JOIN cat ON s.movie_id = cat.movie_id
"""

# Equivalent SQL for the per-genre roll-up of movie means.
GENRE_RATINGS_SQL = """
WITH stats AS (SELECT movie_id, avg(rating) AS m, count(*) AS c FROM ratings GROUP BY movie_id),
     cat AS (SELECT movie_id, max(genres) AS genres FROM movies GROUP BY movie_id),
     j AS (SELECT s.m, s.c, regexp_replace(coalesce(cat.genres, 'null'), '[|]+$', '') AS g
           FROM stats s LEFT JOIN cat ON s.movie_id = cat.movie_id),
     t AS (SELECT m, c, unnest(string_split(g, '|')) AS genre FROM j WHERE g <> '')
SELECT genre, avg(m) AS avg_rating, count(*) AS n_movies, CAST(sum(c) AS BIGINT) AS n_ratings
FROM t GROUP BY genre
"""

# Equivalent SQL for the saved per-movie text; means of half stars print the same
# in both engines.
MOVIE_STATS_LINES_SQL = """
WITH stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
               FROM ratings GROUP BY movie_id),
     cat AS (SELECT movie_id, max(genres) AS genres FROM movies GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY s.movie_id) AS BIGINT) AS line_no,
       CAST(s.movie_id AS VARCHAR) || ':' || CAST(s.avg_rating AS VARCHAR) || ','
         || CAST(s.n_ratings AS VARCHAR) || ',' || coalesce(cat.genres, 'null') AS line
FROM stats s LEFT JOIN cat ON s.movie_id = cat.movie_id
"""
