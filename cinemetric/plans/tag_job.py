"""The tag job: total genome relevance per tag, full outer joined with the tag
dictionary, saved as tab-separated text ordered by the id's text.

Saved layout under the output folder: ``tags_genome/`` with lines
``id<TAB>name<TAB>total``. A rerun replaces this folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.operators.ordering import number_in_order, text_key
from cinemetric.operators.tags import tag_relevance
from cinemetric.session import fresh_dir, materialize
from cinemetric.sinks.text import sink_tag_tsv, tag_line
from cinemetric.sources.tables import read_table

TAG_RESULT_DIR = "tags_genome"


def run_tag_job(genome_tags: DataFrame, genome_scores: DataFrame, out_dir: str,
                single_file: bool = False) -> DataFrame:
    """Compute and save the tag result; return it as a DataFrame."""
    result = materialize(tag_relevance(genome_tags, genome_scores), "tag-totals")
    sink_tag_tsv(result, f"{out_dir}/{TAG_RESULT_DIR}", single_file)
    return result


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "genome_tags"), read_table(spark, data_dir, "genome_scores")


def tag_relevance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """tag_id, tag, total_relevance without saving anything."""
    return tag_relevance(*_inputs(spark, data_dir))


def tag_relevance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tag job into a fresh output folder; return its result."""
    return run_tag_job(*_inputs(spark, data_dir), fresh_dir(spark, "tag-job"))


def tag_relevance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no, line: the saved tag text, ordered bytewise by the id's text."""
    result = tag_relevance(*_inputs(spark, data_dir))
    lines = result.select("tag_id", tag_line().alias("line"))
    return number_in_order(lines, [text_key("tag_id")]).select("line_no", "line")


# Equivalent SQL (DuckDB, tables as views) for the tag result.
TAG_RELEVANCE_SQL = """
WITH totals AS (SELECT tag_id, sum(relevance) AS total_relevance FROM genome_scores
                WHERE relevance IS NOT NULL AND NOT isnan(relevance) AND relevance >= 0
                GROUP BY tag_id),
     names AS (SELECT tag_id, string_agg(tag, chr(9) ORDER BY tag) AS tag
               FROM genome_tags GROUP BY tag_id)
SELECT coalesce(t.tag_id, n.tag_id) AS tag_id, n.tag, t.total_relevance
FROM totals t FULL JOIN names n ON t.tag_id = n.tag_id
"""
