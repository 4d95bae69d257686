"""Delivered CSV text: files, or a table of raw lines, parsed into typed rows.

Lines are kept as strings until they are classified, so headers (which may
reappear anywhere in a file) are recognised by content rather than by position,
and a headerless file loses no row. Every parser takes a DataFrame with a text
column (``line`` by default); ``read_lines`` builds one from files.

Movie and rating lines follow the genre job: the movie id is the text before the
first comma and the genres the text after the last, so commas inside a quoted
title are harmless; a non-integer movie id fails the job. Tag and score lines
follow the tag job: fields are split on commas outside double quotes and routed
by their count, and lines that do not fit are dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.text import (DECIMAL, INTEGER, NUMBER, csv_values, is_blank)

LINE = "line"

# Header names that open each delivered file, in file order.
MOVIES_HEADER = "movieId"
RATINGS_HEADER = "userId"
SCORES_HEADER = "movieId"
TAGS_HEADER = "tagId"

_SAVED_STATS = r"^([^:]*):([^,]*),([^,]*),(.*)$"
_SAVED_GENRE = r"^(.*):([^:,]*),([^:,]*),([^:,]*)$"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """file, line: every line of the given text files or folders."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"),
                                         F.col("value").alias(LINE))


def lines_of_files(raw_lines: DataFrame, *suffixes: str, file_col: str = "file") -> DataFrame:
    """Raw lines whose file name ends with one of the suffixes."""
    cond = None
    for suffix in suffixes:
        c = F.col(file_col).endswith(suffix)
        cond = c if cond is None else cond | c
    return raw_lines.filter(cond)


def drop_header(df: DataFrame, token: str, col: str = LINE, ignore_case: bool = False,
                first_field: bool = False) -> DataFrame:
    """Drop header lines anywhere in the input.

    By default a header is a line starting with ``token``; with ``first_field``
    it is a line whose first comma field equals ``token`` (case-blind with
    ``ignore_case``).
    """
    text = F.col(col)
    if first_field:
        head = F.substring_index(text, ",", 1)
        cond = (F.lower(head) == token.lower()) if ignore_case else (head == token)
    elif ignore_case:
        cond = F.lower(text).startswith(token.lower())
    else:
        cond = text.startswith(token)
    return df.filter(~F.coalesce(cond, F.lit(False)))


def skip_blank(df: DataFrame, col: str = LINE) -> DataFrame:
    """Drop empty and white-space-only lines."""
    return df.filter(~is_blank(F.col(col)))


def strict_long(text: Column, what: str) -> Column:
    """Parse an integer, failing the job on anything else."""
    return F.when(text.rlike(INTEGER) & text.try_cast("long").isNotNull(), text.cast("long")) \
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "),
                                          F.coalesce(text, F.lit("NULL"))))).cast("long")


def strict_double(text: Column, what: str) -> Column:
    """Parse a decimal such as '4' or '3.5', failing the job on anything else."""
    return F.when(text.rlike(DECIMAL), text.cast("double")) \
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "),
                                          F.coalesce(text, F.lit("NULL"))))).cast("double")


def parse_movie_lines(lines: DataFrame, col: str = LINE) -> DataFrame:
    """movie_id, genres from movie lines (headers and blanks already removed)."""
    text = F.col(col)
    return lines.select(strict_long(F.substring_index(text, ",", 1), "movie id").alias("movie_id"),
                        F.substring_index(text, ",", -1).alias("genres"))


def parse_rating_lines(lines: DataFrame, col: str = LINE) -> DataFrame:
    """movie_id, rating from rating lines: the second and third comma fields."""
    fields = F.split(F.col(col), ",")
    return lines.select(strict_long(F.get(fields, 1), "movie id").alias("movie_id"),
                        strict_double(F.get(fields, 2), "rating").alias("rating"))


def movie_lines(lines: DataFrame, col: str = LINE) -> DataFrame:
    """Movie lines without blanks and ``movieId`` headers in any case."""
    return drop_header(skip_blank(lines, col), MOVIES_HEADER, col, ignore_case=True)


def rating_lines(lines: DataFrame, col: str = LINE) -> DataFrame:
    """Rating lines without blanks and ``userId`` headers in any case."""
    return drop_header(skip_blank(lines, col), RATINGS_HEADER, col, ignore_case=True)


def scan_movies(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """movie_id, genres from movies.csv files, with or without header."""
    return parse_movie_lines(movie_lines(read_lines(spark, path)))


def scan_ratings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """movie_id, rating from ratings.csv files, with or without header."""
    return parse_rating_lines(rating_lines(read_lines(spark, path)))


def split_genome_lines(lines: DataFrame, col: str = LINE) -> tuple[DataFrame, DataFrame]:
    """(tags, scores) from tag and score lines read as one input.

    Fields are split on commas outside double quotes. Two fields make a tag line
    (tag_id, tag; an empty name is NULL); three fields a score line (tag_id,
    relevance); other counts drop. Lines whose tag id is not a plain integer drop,
    which removes headers in any case. A score counts only when its text is an
    unsigned decimal (``NUMBER``); the others drop silently.
    """
    fields = lines.select(csv_values(F.col(col)).alias("f"))
    n = F.size("f")
    tag_id = F.get(F.col("f"), 1)
    tags = fields.filter(n == 2).select(F.get(F.col("f"), 0).alias("id_text"),
                                        tag_id.alias("tag"))
    tags = tags.filter(F.col("id_text").rlike(r"^[0-9]+$")) \
        .select(F.col("id_text").try_cast("long").alias("tag_id"), "tag") \
        .filter(F.col("tag_id").isNotNull())
    rel = F.get(F.col("f"), 2)
    scores = fields.filter((n == 3) & tag_id.rlike(r"^[0-9]+$") & rel.rlike(NUMBER)) \
        .select(tag_id.try_cast("long").alias("tag_id"), rel.cast("double").alias("relevance")) \
        .filter(F.col("tag_id").isNotNull())
    return tags, scores


def scan_genome_tags(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """tag_id, tag from genome-tags.csv files; names such as '007' stay text."""
    tags, _ = split_genome_lines(read_lines(spark, path))
    return tags


def scan_genome_scores(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """tag_id, relevance of score lines whose relevance text is a valid number."""
    _, scores = split_genome_lines(read_lines(spark, path))
    return scores


def scan_genome_mixed(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """(tags, scores) from several tag and score files read as one input."""
    return split_genome_lines(read_lines(spark, paths))


def parse_movie_stats_lines(lines: DataFrame, col: str = LINE) -> DataFrame:
    """movie_id, avg_rating, n_ratings, genres from saved ``id:avg,count,genres``
    lines; empty lines are skipped and the text ``null`` reads back as NULL.
    The genres are all text after the second comma, colons and pipes included."""
    text = F.col(col)
    kept = lines.filter(F.length(F.trim(text)) > 0)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _SAVED_STATS, i)

    genres = part(4)
    return kept.select(part(1).cast("long").alias("movie_id"),
                       part(2).cast("double").alias("avg_rating"),
                       part(3).cast("long").alias("n_ratings"),
                       F.when(genres != "null", genres).alias("genres"))


def scan_movie_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved per-movie result folder back into typed rows."""
    return parse_movie_stats_lines(read_lines(spark, path))


def parse_genre_rating_lines(lines: DataFrame, col: str = LINE) -> DataFrame:
    """genre, avg_rating, n_movies, n_ratings from saved ``genre:avg,n,n`` lines.

    The three numbers are taken from the end of the line, so a genre label may
    hold colons and commas.
    """
    text = F.col(col)
    kept = lines.filter(F.length(text) > 0)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _SAVED_GENRE, i)

    return kept.select(part(1).alias("genre"), part(2).cast("double").alias("avg_rating"),
                       part(3).cast("long").alias("n_movies"),
                       part(4).cast("long").alias("n_ratings"))


def scan_genre_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved per-genre result folder back into typed rows."""
    return parse_genre_rating_lines(read_lines(spark, path))
