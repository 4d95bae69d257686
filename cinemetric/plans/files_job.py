"""The genre and tag jobs over delivered CSV text.

Input is either files (``spark.read.text``) or a table of raw lines with a
``file`` and a ``line`` column; both reach the same parsers. Lines of every
delivery folder form one input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.ordering import number_in_order
from cinemetric.operators.tags import join_scores_tags, concat_tag_names, tag_relevance_sum
from cinemetric.plans.genre_job import run_genre_job
from cinemetric.plans.tag_job import TAG_RESULT_DIR
from cinemetric.session import fresh_dir, materialize
from cinemetric.sinks.text import genre_rating_line, sink_tag_tsv
from cinemetric.sources.delimited import (lines_of_files, movie_lines, parse_movie_lines,
                                          parse_rating_lines, rating_lines, read_lines,
                                          split_genome_lines)
from cinemetric.sources.tables import read_table


def genre_inputs_from_lines(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(movies, ratings) parsed from the movie and rating lines of raw lines."""
    movies = parse_movie_lines(movie_lines(lines_of_files(raw_lines, "/movies.csv")))
    ratings = parse_rating_lines(rating_lines(lines_of_files(raw_lines, "/ratings.csv")))
    return movies, ratings


def tag_result_from_lines(raw_lines: DataFrame) -> DataFrame:
    """tag_id, tag, total_relevance from tag and score lines read as one input."""
    genome = lines_of_files(raw_lines, "genome-tags.csv", "genome-scores.csv")
    tags, scores = split_genome_lines(genome)
    return join_scores_tags(tag_relevance_sum(scores), concat_tag_names(tags))


def run_genre_job_on_files(spark: SparkSession, movie_paths, rating_paths,
                           out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Genre job over movies.csv and ratings.csv files, with or without headers."""
    movies = parse_movie_lines(movie_lines(read_lines(spark, movie_paths)))
    ratings = parse_rating_lines(rating_lines(read_lines(spark, rating_paths)))
    return run_genre_job(movies, ratings, out_dir)


def genre_lines_of_deliveries(raw_lines: DataFrame, out_dir: str) -> DataFrame:
    """line_no, line, genre, avg_rating, n_movies, n_ratings: the saved per-genre text in
    bytewise genre order. Header lines in any case are skipped; both results are written."""
    _, genres = run_genre_job(*genre_inputs_from_lines(raw_lines), out_dir)
    lines = genres.withColumn("line", genre_rating_line())
    return number_in_order(lines, [F.col("genre")]).select(
        "line_no", "line", "genre", "avg_rating", "n_movies", "n_ratings")


def genre_rating_lines_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre job over the lines of the first and the later delivery, as saved text."""
    first, later = (read_table(spark, data_dir, name).select("file", "line") for name in ("raw_lines", "redelivery_lines"))
    return genre_lines_of_deliveries(first.union(later), fresh_dir(spark, "genre-lines"))


def run_tag_job_on_files(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """Tag job over genome-tags.csv and genome-scores.csv files read as one input."""
    tags, scores = split_genome_lines(read_lines(spark, paths))
    result = materialize(join_scores_tags(tag_relevance_sum(scores), concat_tag_names(tags)), "tag-totals")
    sink_tag_tsv(result, f"{out_dir}/{TAG_RESULT_DIR}")
    return result


def genre_ratings_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre job over the delivered movie and rating lines; both text results are
    written to a fresh folder and the per-genre result is returned."""
    movies, ratings = genre_inputs_from_lines(read_table(spark, data_dir, "raw_lines"))
    _, genres = run_genre_job(movies, ratings, fresh_dir(spark, "genre-files"))
    return genres


def tag_relevance_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag job over the delivered tag and score lines; the tab-separated result is
    written to a fresh folder and returned."""
    result = materialize(tag_result_from_lines(read_table(spark, data_dir, "raw_lines")), "tag-totals")
    sink_tag_tsv(result, f"{fresh_dir(spark, 'tag-files')}/{TAG_RESULT_DIR}")
    return result


# Equivalent SQL (DuckDB) for the genre job over delivered lines.
GENRE_RATINGS_FROM_FILES_SQL = """
WITH ml AS (SELECT line FROM raw_lines
            WHERE file LIKE '%/movies.csv' AND NOT regexp_matches(line, '^\\s*$')
              AND NOT starts_with(lower(line), 'movieid')),
     rl AS (SELECT line FROM raw_lines
            WHERE file LIKE '%/ratings.csv' AND NOT regexp_matches(line, '^\\s*$')
              AND NOT starts_with(lower(line), 'userid')),
     m AS (SELECT CAST(split_part(line, ',', 1) AS BIGINT) AS movie_id,
                  regexp_extract(line, '[^,]*$') AS genres FROM ml),
     r AS (SELECT CAST(split_part(line, ',', 2) AS BIGINT) AS movie_id,
                  CAST(split_part(line, ',', 3) AS DOUBLE) AS rating FROM rl),
     stats AS (SELECT movie_id, avg(rating) AS m, count(*) AS c FROM r GROUP BY movie_id),
     cat AS (SELECT movie_id, max(genres) AS genres FROM m GROUP BY movie_id),
     j AS (SELECT s.m, s.c, regexp_replace(coalesce(cat.genres, 'null'), '[|]+$', '') AS g
           FROM stats s LEFT JOIN cat ON s.movie_id = cat.movie_id),
     t AS (SELECT m, c, unnest(string_split(g, '|')) AS genre FROM j WHERE g <> '')
SELECT genre, avg(m) AS avg_rating, count(*) AS n_movies, CAST(sum(c) AS BIGINT) AS n_ratings
FROM t GROUP BY genre
"""

# Equivalent SQL (DuckDB) for the tag job over delivered lines: quote-aware
# fields, routed by their count.
TAG_RELEVANCE_FROM_FILES_SQL = """
WITH g AS (SELECT list_transform(
                    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                    lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                     THEN replace(f[2:length(f) - 1], '""', '"')
                                     ELSE f END, '')) AS f
           FROM raw_lines
           WHERE file LIKE '%genome-tags.csv' OR file LIKE '%genome-scores.csv'),
     tags AS (SELECT CAST(f[1] AS BIGINT) AS tag_id, f[2] AS tag FROM g
              WHERE len(f) = 2 AND regexp_matches(f[1], '^[0-9]+$')),
     scores AS (SELECT CAST(f[2] AS BIGINT) AS tag_id, CAST(f[3] AS DOUBLE) AS relevance FROM g
                WHERE len(f) = 3 AND regexp_matches(f[2], '^[0-9]+$')
                  AND regexp_matches(f[3], '^[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?$')),
     totals AS (SELECT tag_id, sum(relevance) AS total_relevance FROM scores GROUP BY tag_id),
     names AS (SELECT tag_id, string_agg(tag, chr(9) ORDER BY tag) AS tag FROM tags GROUP BY tag_id)
SELECT coalesce(t.tag_id, n.tag_id) AS tag_id, n.tag, t.total_relevance
FROM totals t FULL JOIN names n ON t.tag_id = n.tag_id
"""
