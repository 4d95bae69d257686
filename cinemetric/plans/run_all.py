"""Both jobs into one output folder: the genre job first, then the tag job.

The tag job starts only after both genre results were written; any error
propagates, so a failed genre job leaves no tag result behind.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.plans.genre_job import GENRE_RATING_DIR, MOVIE_STATS_DIR, run_genre_job
from cinemetric.plans.tag_job import TAG_RESULT_DIR, run_tag_job
from cinemetric.session import fresh_dir
from cinemetric.sources.tables import read_tables

RESULT_DIRS = (MOVIE_STATS_DIR, GENRE_RATING_DIR, TAG_RESULT_DIR)


def run_all(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Run the genre job, then the tag job, into ``out_dir``."""
    run_genre_job(tables["movies"], tables["ratings"], out_dir)
    run_tag_job(tables["genome_tags"], tables["genome_scores"], out_dir)


def count_result_lines(spark: SparkSession, out_dir: str, column: str = "n_lines") -> DataFrame:
    """result, n_lines: non-empty text lines in each result folder of ``out_dir``."""
    parts = [spark.read.text(f"{out_dir}/{name}")
             .filter(F.length("value") > 0)
             .agg(F.count(F.lit(1)).alias(column))
             .select(F.lit(name).alias("result"), column)
             for name in RESULT_DIRS]
    return reduce(DataFrame.unionByName, parts)


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, "movies", "ratings", "genome_tags", "genome_scores")


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs into a fresh folder; return each written result's row count."""
    out_dir = fresh_dir(spark, "all-jobs")
    run_all(_tables(spark, data_dir), out_dir)
    return count_result_lines(spark, out_dir, "n_rows")


def rerun_replaces_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs, then the genre job again into the same folder; return the
    line count of every result folder afterwards. A rerun replaces its own two
    folders and leaves the tag result untouched."""
    out_dir = fresh_dir(spark, "rerun")
    tables = _tables(spark, data_dir)
    run_all(tables, out_dir)
    run_genre_job(tables["movies"], tables["ratings"], out_dir)
    return count_result_lines(spark, out_dir, "n_lines")


# Equivalent SQL for the row count of each result of one run.
RUN_ALL_COUNTS_SQL = """
WITH cat AS (SELECT movie_id, max(genres) AS genres FROM movies GROUP BY movie_id),
     stats AS (SELECT movie_id FROM ratings GROUP BY movie_id),
     g AS (SELECT regexp_replace(coalesce(cat.genres, 'null'), '[|]+$', '') AS g
           FROM stats s LEFT JOIN cat ON s.movie_id = cat.movie_id),
     genres AS (SELECT DISTINCT unnest(string_split(g, '|')) AS genre FROM g WHERE g <> ''),
     tags AS (SELECT tag_id FROM genome_tags
              UNION SELECT tag_id FROM genome_scores
              WHERE relevance IS NOT NULL AND NOT isnan(relevance) AND relevance >= 0)
SELECT 'genre_join_rating' AS result, CAST(count(*) AS BIGINT) AS n_rows FROM stats
UNION ALL SELECT 'genre_rating', CAST(count(*) AS BIGINT) FROM genres
UNION ALL SELECT 'tags_genome', CAST(count(*) AS BIGINT) FROM tags
"""
