"""The genre, tag and sampling jobs' operators, each run on its own over a folder
of tables, so every step can be inspected and checked by itself.

Sink steps write their result to a fresh folder under the shared root and return
the written lines; sampling steps use seed 42 and the jobs' fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.draws import keyed_draw
from cinemetric.operators import catalogue, ordering, sampling
from cinemetric.operators import ratings as rating_ops
from cinemetric.operators import tags as tag_ops
from cinemetric.session import fresh_dir
from cinemetric.sinks import text as sinks
from cinemetric.sources import delimited
from cinemetric.sources.tables import read_table

SEED = 42


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_ops.join_ratings_genres(
        rating_ops.movie_rating_stats(_t(spark, data_dir, "ratings")), _t(spark, data_dir, "movies"))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines without headers, found by content in every file."""
    raw = _t(spark, data_dir, "raw_lines")
    movies = delimited.drop_header(delimited.lines_of_files(raw, "movies.csv"), "movieId", ignore_case=True)
    ratings = delimited.drop_header(delimited.lines_of_files(raw, "ratings.csv"), "userId", ignore_case=True)
    genome = delimited.drop_header(
        delimited.lines_of_files(raw, "genome-tags.csv", "genome-scores.csv"),
        "tagId", ignore_case=True, first_field=True)
    genome = delimited.drop_header(genome, "movieId", ignore_case=True, first_field=True)
    return movies.unionByName(ratings).unionByName(genome).select("line_id", "file", "line_no",
                                                                  "line")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns the genre job keeps: movie id and rating of every rating."""
    return _t(spark, data_dir, "ratings").select(F.col("movie_id").cast("bigint"),
                                                 F.col("rating").cast("double"))


def filter_valid_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows with a usable relevance (not NULL, not NaN, at least 0)."""
    return tag_ops.filter_valid_relevance(_t(spark, data_dir, "genome_scores"))


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows kept by a caller's predicate: here, ratings of at least 4 stars."""
    return sampling.filter_rows(_t(spark, data_dir, "ratings"), F.col("rating") >= 4.0)


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (rated movie, genre token), genres labelled first."""
    exploded = rating_ops.explode_genres(rating_ops.label_missing_genres(_stats(spark, data_dir)))
    return exploded.select("movie_id", "genre", "avg_rating", "n_ratings")


def label_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics with a missing genre list labelled 'null'."""
    return rating_ops.label_missing_genres(_stats(spark, data_dir))


def join_ratings_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics left outer joined with one genre list per id."""
    return _stats(spark, data_dir)


def join_scores_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance totals full outer joined with the tag names."""
    totals = tag_ops.tag_relevance_sum(
        tag_ops.filter_valid_relevance(_t(spark, data_dir, "genome_scores")))
    return tag_ops.join_scores_tags(totals, tag_ops.concat_tag_names(_t(spark, data_dir,
                                                                        "genome_tags")))


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose movie is in the catalogue."""
    return sampling.semi_join_keys(_t(spark, data_dir, "ratings"),
                                   _t(spark, data_dir, "movies"), "movie_id")


def genre_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-genre roll-up of exploded movie statistics."""
    exploded = rating_ops.explode_genres(rating_ops.label_missing_genres(_stats(spark, data_dir)))
    return rating_ops.genre_rating_rollup(exploded)


def tag_relevance_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain relevance sum per tag over valid scores."""
    return tag_ops.tag_relevance_sum(
        tag_ops.filter_valid_relevance(_t(spark, data_dir, "genome_scores")))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integer tag ids of the delivered score lines' second field;
    fields that do not parse are skipped."""
    raw = delimited.lines_of_files(_t(spark, data_dir, "raw_lines"), "genome-scores.csv")
    fields = raw.select(F.get(F.split("line", ","), 1).alias("tag_id"))
    return sampling.distinct_keys(fields, "tag_id")


def one_genres_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """One genre list per catalogue id, the greatest non-NULL one."""
    return catalogue.one_genres_per_movie(_t(spark, data_dir, "movies"))


def concat_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tab-joined name entry per tag id."""
    return tag_ops.concat_tag_names(_t(spark, data_dir, "genome_tags"))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag result rows with their position when ordered by the id's text."""
    result = tag_ops.tag_relevance(_t(spark, data_dir, "genome_tags"),
                                   _t(spark, data_dir, "genome_scores"))
    return ordering.number_in_order(result, [ordering.text_key("tag_id")], "position")


def sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies kept by the keyed draw (fraction 0.1, salt 'movies')."""
    return sampling.sample_bernoulli(_t(spark, data_dir, "movies"), 0.1, SEED, ["movie_id"],
                                     "movies")


def sample_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of the movies kept with fraction 0.1."""
    movies = sampling.sample_bernoulli(_t(spark, data_dir, "movies"), 0.1, SEED, ["movie_id"],
                                       "movies")
    return sampling.sample_children(_t(spark, data_dir, "ratings"), movies, "movie_id")


def sample_children_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the scores of the tags kept with fraction 0.1."""
    tags = sampling.sample_bernoulli(_t(spark, data_dir, "genome_tags"), 0.1, SEED, ["tag_id"],
                                     "genome_tags")
    return sampling.sample_children_thinned(_t(spark, data_dir, "genome_scores"), tags, "tag_id",
                                            0.1, SEED, ["movie_id", "tag_id"], "genome_scores")


def scan_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-movie result written as saved text and read back as rows."""
    folder = fresh_dir(spark, "movie-stats-text")
    sinks.sink_movie_stats(_stats(spark, data_dir), folder)
    return delimited.scan_movie_stats(spark, folder)


def sink_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-genre result written as keyed text; returns the written lines."""
    folder = fresh_dir(spark, "keyed-text")
    _, genres = rating_ops.genre_ratings(_t(spark, data_dir, "movies"), _t(spark, data_dir,
                                                                          "ratings"))
    sinks.sink_keyed_text(genres, folder, "genre", ["avg_rating", "n_movies", "n_ratings"])
    return _lines(spark, folder)


def sink_tag_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag result written as tab-separated text; returns the written lines."""
    folder = fresh_dir(spark, "tag-tsv")
    sinks.sink_tag_tsv(tag_ops.tag_relevance(_t(spark, data_dir, "genome_tags"),
                                             _t(spark, data_dir, "genome_scores")), folder)
    return _lines(spark, folder)


def sink_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept movie lines (fraction 0.1) written unchanged under their file name;
    returns the written lines."""
    raw = delimited.lines_of_files(_t(spark, data_dir, "raw_lines"), "movies.csv")
    body = delimited.movie_lines(raw)
    ids = body.withColumn("movie_id", F.substring_index("line", ",", 1).try_cast("long")) \
        .filter(F.col("movie_id").isNotNull())
    kept = ids.filter(keyed_draw(SEED, "movies", "movie_id") < F.lit(0.1))
    out_dir = fresh_dir(spark, "sample-csv")
    sinks.sink_sample_csv(kept.orderBy("file", "line_no"), out_dir, "movies.csv")
    return _lines(spark, f"{out_dir}/movies.csv")


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag result written twice into one folder; the second write replaces
    the first, so the folder holds one copy."""
    folder = fresh_dir(spark, "overwrite")
    result = tag_ops.tag_relevance(_t(spark, data_dir, "genome_tags"),
                                   _t(spark, data_dir, "genome_scores"))
    sinks.sink_overwrite(result, folder)
    sinks.sink_overwrite(result, folder)
    return spark.read.parquet(folder)


# Equivalent SQL (DuckDB, tables as views) for the steps above.
_VALID = "relevance IS NOT NULL AND NOT isnan(relevance) AND relevance >= 0"

PROJECT_COLUMNS_SQL = "SELECT movie_id, rating FROM ratings"

FILTER_VALID_RELEVANCE_SQL = f"SELECT * FROM genome_scores WHERE {_VALID}"

FILTER_ROWS_SQL = "SELECT * FROM ratings WHERE rating >= 4.0"

SEMI_JOIN_KEYS_SQL = "SELECT * FROM ratings WHERE movie_id IN (SELECT movie_id FROM movies)"

ONE_GENRES_PER_MOVIE_SQL = "SELECT movie_id, max(genres) AS genres FROM movies GROUP BY movie_id"

TAG_RELEVANCE_SUM_SQL = f"""
SELECT tag_id, sum(relevance) AS total_relevance FROM genome_scores WHERE {_VALID} GROUP BY tag_id
"""

CONCAT_TAG_NAMES_SQL = """
SELECT tag_id, string_agg(tag, chr(9) ORDER BY tag) AS tag FROM genome_tags GROUP BY tag_id
"""

_STATS = """
WITH s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings
           GROUP BY movie_id),
     c AS (SELECT movie_id, max(genres) AS genres FROM movies GROUP BY movie_id),
     j AS (SELECT s.movie_id, avg_rating, n_ratings, c.genres
           FROM s LEFT JOIN c ON s.movie_id = c.movie_id)
"""

LABEL_MISSING_GENRES_SQL = _STATS + """
SELECT movie_id, avg_rating, n_ratings, coalesce(genres, 'null') AS genres FROM j
"""

EXPLODE_GENRES_SQL = _STATS + """
, g AS (SELECT *, regexp_replace(coalesce(genres, 'null'), '[|]+$', '') AS g FROM j)
SELECT movie_id, unnest(string_split(g, '|')) AS genre, avg_rating, n_ratings FROM g WHERE g <> ''
"""

SORT_BY_KEY_SQL = f"""
WITH t AS (SELECT tag_id, sum(relevance) AS total_relevance FROM genome_scores WHERE {_VALID}
           GROUP BY tag_id),
     n AS (SELECT tag_id, string_agg(tag, chr(9) ORDER BY tag) AS tag FROM genome_tags
           GROUP BY tag_id),
     r AS (SELECT coalesce(t.tag_id, n.tag_id) AS tag_id, n.tag, t.total_relevance
           FROM t FULL JOIN n ON t.tag_id = n.tag_id)
SELECT CAST(row_number() OVER (ORDER BY CAST(tag_id AS VARCHAR)) AS BIGINT) AS position, *
FROM r
"""

_DRAW = "CAST('0x' || substr(md5({text}), 1, 8) AS BIGINT) < {fraction} * 4294967296"

SAMPLE_BERNOULLI_SQL = "SELECT * FROM movies WHERE " + _DRAW.format(
    text="'42:movies:' || movie_id", fraction=0.1)

SAMPLE_CHILDREN_SQL = "SELECT * FROM ratings WHERE movie_id IN (" + SAMPLE_BERNOULLI_SQL.replace(
    "SELECT *", "SELECT movie_id") + ")"

SAMPLE_CHILDREN_THINNED_SQL = (
    "SELECT * FROM genome_scores WHERE tag_id IN (SELECT tag_id FROM genome_tags WHERE "
    + _DRAW.format(text="'42:genome_tags:' || tag_id", fraction=0.1) + ") AND "
    + _DRAW.format(text="'42:genome_scores:' || movie_id || ':' || tag_id", fraction=0.1))

SINK_SAMPLE_CSV_SQL = """
SELECT line FROM raw_lines
WHERE file LIKE '%movies.csv' AND NOT regexp_matches(line, '^\\s*$')
  AND NOT starts_with(line, 'movieId')
  AND TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NOT NULL
  AND """ + _DRAW.format(text="'42:movies:' || CAST(TRY_CAST(split_part(line, ',', 1) AS BIGINT)"
                              " AS VARCHAR)", fraction=0.1)
