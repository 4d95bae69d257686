"""Reproducible consistent samples of the tables and of delivered CSV files.

Table samples are written with their input schemas; file samples keep the chosen
lines byte for byte, headerless, under the input file's name. Headers are found
by content, so sampling a sample loses no row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.draws import check_fraction, keyed_draw
from cinemetric.functions.text import csv_values, is_blank
from cinemetric.operators.sampling import sample_dataset, semi_join_keys
from cinemetric.session import fresh_dir
from cinemetric.sinks.text import refuse_same_folder
from cinemetric.sources.tables import read_tables

SAMPLED_TABLES = ("movies", "ratings", "genome_tags", "genome_scores")
_KEY_COLUMNS = ("movie_id", "user_id", "tag_id", "ts")
_HEADER_NAMES = ("movieid", "userid", "tagid")


def write_table_sample(tables: dict[str, DataFrame], out_dir: str, in_dir: str | None = None,
                       **fractions) -> dict[str, str]:
    """Sample the four tables and write each as parquet under ``out_dir/<name>``."""
    if in_dir is not None:
        refuse_same_folder(in_dir, out_dir)
    sampled = sample_dataset(tables, **fractions)
    paths = {}
    for name in SAMPLED_TABLES:
        paths[name] = f"{out_dir}/{name}"
        sampled[name].write.mode("overwrite").parquet(paths[name])
    return paths


def sample_rows_view(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """table_name, movie_id, user_id, tag_id, ts over written samples: one row
    per kept row, key columns copied where the table has them."""
    parts = []
    for name in SAMPLED_TABLES:
        df = spark.read.parquet(paths[name])
        cols = [F.lit(name).alias("table_name")]
        for key in _KEY_COLUMNS:
            cols.append(F.col(key).cast("bigint").alias(key) if key in df.columns
                        else F.lit(None).cast("bigint").alias(key))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def sample_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample movies (0.1%) with all their ratings and tags (2%) with a tenth of
    their scores, seed 42; write the samples and list every kept row."""
    tables = read_tables(spark, data_dir, *SAMPLED_TABLES)
    paths = write_table_sample(tables, fresh_dir(spark, "sample"), in_dir=data_dir)
    return sample_rows_view(spark, paths)


def sample_lines(raw_lines: DataFrame, movie_fraction: float = 0.001, tag_fraction: float = 0.02,
                 score_fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """file, line_no, line of the kept delivered lines.

    Blank lines and headers (first field movieId, userId or tagId in any case)
    are never kept; nor are lines whose key fields are not integers. Movie and
    tag lines draw on their id; rating lines follow their kept movie; score
    lines follow their kept tag and draw on (movie id, tag id).
    """
    movie_fraction = check_fraction(movie_fraction, "movie_fraction")
    tag_fraction = check_fraction(tag_fraction, "tag_fraction")
    score_fraction = check_fraction(score_fraction, "score_fraction")
    fields = csv_values(F.col("line"))
    lines = raw_lines.filter(~is_blank(F.col("line"))).select(
        "file", "line_no", "line",
        F.get(fields, 0).alias("f0"), F.get(fields, 1).alias("f1"))
    lines = lines.filter(~F.coalesce(F.lower(F.trim("f0")).isin(*_HEADER_NAMES), F.lit(False)))

    def as_id(c: str):
        return F.when(F.col(c).rlike(r"^[0-9]+$"), F.col(c).try_cast("long"))

    def of(suffix: str) -> DataFrame:
        return lines.filter(F.col("file").endswith(suffix))

    movies = of("movies.csv").withColumn("movie_id", as_id("f0")) \
        .filter(F.col("movie_id").isNotNull())
    movies = movies.filter(keyed_draw(seed, "movies", "movie_id") < F.lit(movie_fraction))
    ratings = of("ratings.csv").withColumn("movie_id", as_id("f1"))
    ratings = semi_join_keys(ratings, movies.select("movie_id"), "movie_id")
    tags = of("genome-tags.csv").withColumn("tag_id", as_id("f0")) \
        .filter(F.col("tag_id").isNotNull())
    tags = tags.filter(keyed_draw(seed, "genome_tags", "tag_id") < F.lit(tag_fraction))
    scores = of("genome-scores.csv").withColumn("movie_id", as_id("f0")) \
        .withColumn("tag_id", as_id("f1")).filter(F.col("movie_id").isNotNull())
    scores = semi_join_keys(scores, tags.select("tag_id"), "tag_id")
    scores = scores.filter(keyed_draw(seed, "genome_scores", "movie_id", "tag_id")
                           < F.lit(score_fraction))
    parts = [df.select("file", "line_no", "line") for df in (movies, ratings, tags, scores)]
    return reduce(DataFrame.unionByName, parts)


def write_line_sample(kept: DataFrame, out_dir: str) -> None:
    """Write kept lines headerless under ``out_dir/<input file path>``.

    One write per delivered file kind; each delivery folder becomes a partition
    folder under the file's own name. The lines are range-partitioned on
    (delivery, line number), so part files keep the original order and no
    single task writes a whole file.
    """
    base = F.substring_index(F.col("file"), "/", -1)
    folder = F.regexp_extract(F.col("file"), r"^(.*)/[^/]*$", 1)
    staged = kept.select(base.alias("name"), folder.alias("delivery"), "line_no", "line")
    for name in ("movies.csv", "ratings.csv", "genome-tags.csv", "genome-scores.csv"):
        (staged.filter(F.col("name") == name)
         .orderBy("delivery", "line_no")
         .select(F.col("line").alias("value"), "delivery")
         .write.mode("overwrite").partitionBy("delivery").text(f"{out_dir}/{name}"))


def sample_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the delivered lines consistently (seed 42) and write them under
    their file names in a fresh folder; return the kept lines."""
    tables = read_tables(spark, data_dir, "raw_lines")
    out_dir = fresh_dir(spark, "sample-files")
    refuse_same_folder(data_dir, out_dir)
    sample_lines(tables["raw_lines"]).write.parquet(f"{out_dir}/_kept")
    kept = spark.read.parquet(f"{out_dir}/_kept")
    write_line_sample(kept, out_dir)
    return kept


# Equivalent SQL (DuckDB) for the rows kept by the table sample.
SAMPLE_TABLES_SQL = """
WITH m AS (SELECT * FROM movies
           WHERE CAST('0x' || substr(md5('42:movies:' || movie_id), 1, 8) AS BIGINT)
                 < 0.001 * 4294967296),
     t AS (SELECT * FROM genome_tags
           WHERE CAST('0x' || substr(md5('42:genome_tags:' || tag_id), 1, 8) AS BIGINT)
                 < 0.02 * 4294967296)
SELECT 'movies' AS table_name, movie_id, CAST(NULL AS BIGINT) AS user_id,
       CAST(NULL AS BIGINT) AS tag_id, CAST(NULL AS BIGINT) AS ts FROM m
UNION ALL
SELECT 'ratings', movie_id, user_id, NULL, ts FROM ratings
WHERE movie_id IN (SELECT movie_id FROM m)
UNION ALL
SELECT 'genome_tags', NULL, NULL, tag_id, NULL FROM t
UNION ALL
SELECT 'genome_scores', movie_id, NULL, tag_id, NULL FROM genome_scores
WHERE tag_id IN (SELECT tag_id FROM t)
  AND CAST('0x' || substr(md5('42:genome_scores:' || movie_id || ':' || tag_id), 1, 8) AS BIGINT)
      < 0.1 * 4294967296
"""

# Equivalent SQL (DuckDB) for the kept delivered lines.
SAMPLE_RAW_FILES_SQL = """
WITH l AS (SELECT file, line_no, line, split_part(line, ',', 1) AS f0,
                  split_part(line, ',', 2) AS f1
           FROM raw_lines
           WHERE NOT regexp_matches(line, '^\\s*$')
             AND lower(trim(split_part(line, ',', 1))) NOT IN ('movieid', 'userid', 'tagid')),
     m AS (SELECT *, TRY_CAST(f0 AS BIGINT) AS movie_id FROM l
           WHERE file LIKE '%movies.csv' AND regexp_matches(f0, '^[0-9]+$')),
     mk AS (SELECT * FROM m WHERE CAST('0x' || substr(md5('42:movies:' || movie_id), 1, 8)
                                        AS BIGINT) < 0.001 * 4294967296),
     t AS (SELECT *, TRY_CAST(f0 AS BIGINT) AS tag_id FROM l
           WHERE file LIKE '%genome-tags.csv' AND regexp_matches(f0, '^[0-9]+$')),
     tk AS (SELECT * FROM t WHERE CAST('0x' || substr(md5('42:genome_tags:' || tag_id), 1, 8)
                                        AS BIGINT) < 0.02 * 4294967296),
     s AS (SELECT *, TRY_CAST(f0 AS BIGINT) AS movie_id, TRY_CAST(f1 AS BIGINT) AS tag_id FROM l
           WHERE file LIKE '%genome-scores.csv' AND regexp_matches(f0, '^[0-9]+$')
             AND regexp_matches(f1, '^[0-9]+$'))
SELECT file, line_no, line FROM mk
UNION ALL
SELECT file, line_no, line FROM l
WHERE file LIKE '%ratings.csv' AND regexp_matches(f1, '^[0-9]+$')
  AND TRY_CAST(f1 AS BIGINT) IN (SELECT movie_id FROM mk)
UNION ALL
SELECT file, line_no, line FROM tk
UNION ALL
SELECT file, line_no, line FROM s
WHERE tag_id IN (SELECT tag_id FROM tk)
  AND CAST('0x' || substr(md5('42:genome_scores:' || movie_id || ':' || tag_id), 1, 8) AS BIGINT)
      < 0.1 * 4294967296
"""
