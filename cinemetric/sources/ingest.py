"""Load delivered CSV lines into typed tables, quarantining lines that fail their
file's schema.

Each line is classified once: ``blank`` (empty or white space), ``header`` (first
field equals the file's first header name, in any case), ``loaded`` or
``rejected``. Fields are split on commas outside double quotes, quotes removed,
``""`` unescaped and empty fields read as NULL.

Schemas per file kind:

* movies: at least 3 fields, integer id; the title is every field between the
  first and the last, rejoined with commas; the genres are the last field.
* ratings: exactly 4 fields; integer user, movie and timestamp; decimal rating.
* genome-scores: exactly 3 fields; integer ids; relevance an unsigned decimal.
* genome-tags: exactly 2 fields; integer id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.text import DECIMAL, INTEGER, NUMBER, csv_values, is_blank

KINDS = ("movies", "ratings", "genome-scores", "genome-tags")

# First header name of each delivered file kind.
HEADER_FIRST = {"movies": "movieId", "ratings": "userId", "genome-scores": "movieId",
                "genome-tags": "tagId"}

TABLE_OF_KIND = {"movies": "movies", "ratings": "ratings", "genome-scores": "genome_scores",
                 "genome-tags": "genome_tags"}


def _int(c: Column) -> Column:
    return c.rlike(INTEGER) & c.try_cast("long").isNotNull()


def file_kind(file: Column) -> Column:
    """The file name after the last '/', without '.csv'."""
    return F.regexp_replace(F.substring_index(file, "/", -1), r"\.csv$", "")


def classify_lines(raw_lines: DataFrame) -> DataFrame:
    """line_id, file, line_no, line, kind, status, f (the field values)."""
    f = F.col("f")
    n = F.size(f)

    def get(i: int) -> Column:
        return F.get(f, i)

    header = F.lit(None).cast("string")
    for kind, name in HEADER_FIRST.items():
        header = F.when(F.col("kind") == kind, F.lit(name.lower())).otherwise(header)
    valid = (
        F.when(F.col("kind") == "movies", (n >= 3) & _int(get(0)))
        .when(F.col("kind") == "ratings",
              (n == 4) & _int(get(0)) & _int(get(1)) & _int(get(3)) & get(2).rlike(DECIMAL))
        .when(F.col("kind") == "genome-scores",
              (n == 3) & _int(get(0)) & _int(get(1)) & get(2).rlike(NUMBER))
        .when(F.col("kind") == "genome-tags", (n == 2) & _int(get(0)))
        .otherwise(F.lit(False)))
    status = (F.when(is_blank(F.col("line")), "blank")
              .when(F.coalesce(F.lower(get(0)) == header, F.lit(False)), "header")
              .when(F.coalesce(valid, F.lit(False)), "loaded")
              .otherwise("rejected"))
    return (raw_lines
            .select("line_id", "file", "line_no", "line",
                    file_kind(F.col("file")).alias("kind"), csv_values(F.col("line")).alias("f"))
            .withColumn("status", status))


def typed_tables(classified: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of the loaded lines, one DataFrame per table."""
    loaded = classified.filter(F.col("status") == "loaded")
    f = F.col("f")

    def of(kind: str) -> DataFrame:
        return loaded.filter(F.col("kind") == kind)

    n = F.size(f)
    title = F.when(n == 3, F.get(f, 1)).otherwise(F.array_join(F.slice(f, F.lit(2), n - 2), ",", ""))
    movies = of("movies").select(F.get(f, 0).cast("long").alias("movie_id"),
                                 title.alias("title"),
                                 F.element_at(f, -1).alias("genres"))
    ratings = of("ratings").select(F.get(f, 0).cast("long").alias("user_id"),
                                   F.get(f, 1).cast("long").alias("movie_id"),
                                   F.get(f, 2).cast("double").alias("rating"),
                                   F.get(f, 3).cast("long").alias("ts"))
    scores = of("genome-scores").select(F.get(f, 0).cast("long").alias("movie_id"),
                                        F.get(f, 1).cast("long").alias("tag_id"),
                                        F.get(f, 2).cast("double").alias("relevance"))
    tags = of("genome-tags").select(F.get(f, 0).cast("long").alias("tag_id"),
                                    F.get(f, 1).alias("tag"))
    return {"movies": movies, "ratings": ratings, "genome_scores": scores, "genome_tags": tags}


def quarantine(classified: DataFrame) -> DataFrame:
    """file, line_no, line, kind of the rejected lines."""
    return classified.filter(F.col("status") == "rejected").select("file", "line_no", "line", "kind")


def ingest_lines(raw_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed tables and the quarantine under ``out_dir``; return the
    per-line classification (line_id, kind, status).

    The classification feeds five writes, so it is persisted for the job.
    """
    classified = classify_lines(raw_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in typed_tables(classified).items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        quarantine(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        classified.select("line_id", "kind", "status").write.mode("overwrite") \
            .parquet(f"{out_dir}/line_status")
    finally:
        classified.unpersist()
    return raw_lines.sparkSession.read.parquet(f"{out_dir}/line_status")
