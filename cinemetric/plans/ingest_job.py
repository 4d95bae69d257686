"""Ingest delivered CSV lines into typed tables with a quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.session import fresh_dir
from cinemetric.sources.ingest import ingest_lines
from cinemetric.sources.tables import read_table


def ingest_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every delivered line, write the typed tables and the quarantine
    to a fresh folder, and return line_id, kind, status."""
    return ingest_lines(read_table(spark, data_dir, "raw_lines"), fresh_dir(spark, "ingest"))


# Equivalent SQL (DuckDB) for the line classification.
INGEST_STATUS_SQL = """
WITH f AS (SELECT line_id, line,
                  regexp_replace(split_part(file, '/', -1), '\\.csv$', '') AS kind,
                  list_transform(
                    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                    lambda x: CASE WHEN x = '' THEN NULL
                              WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                              THEN replace(x[2:length(x) - 1], '""', '"')
                              ELSE x END) AS f
           FROM raw_lines),
     g AS (SELECT *, len(f) AS n,
                  coalesce(regexp_matches(f[1], '^[+-]?[0-9]+$'), false) AS i1,
                  coalesce(regexp_matches(f[2], '^[+-]?[0-9]+$'), false) AS i2,
                  coalesce(regexp_matches(f[4], '^[+-]?[0-9]+$'), false) AS i4
           FROM f)
SELECT line_id, kind,
       CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
            WHEN lower(f[1]) = CASE kind WHEN 'movies' THEN 'movieid' WHEN 'ratings' THEN 'userid'
                                        WHEN 'genome-scores' THEN 'movieid'
                                        WHEN 'genome-tags' THEN 'tagid' END THEN 'header'
            WHEN (kind = 'movies' AND n >= 3 AND i1)
              OR (kind = 'ratings' AND n = 4 AND i1 AND i2 AND i4
                  AND coalesce(regexp_matches(f[3],
                        '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'), false))
              OR (kind = 'genome-scores' AND n = 3 AND i1 AND i2
                  AND coalesce(regexp_matches(f[3], '^[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?$'),
                               false))
              OR (kind = 'genome-tags' AND n = 2 AND i1) THEN 'loaded'
            ELSE 'rejected' END AS status
FROM g
"""
