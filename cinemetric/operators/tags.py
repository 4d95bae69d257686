"""The tag job's operators: valid-score filter, relevance totals per tag, one name
entry per tag id, and the full outer join of the two.

The score matrix is large and the dictionary small, so the total is aggregated
(partially, map side) before the join; the full outer join then meets one row
per tag on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_relevance(relevance: str | Column = "relevance") -> Column:
    """True for a usable score: not NULL, not NaN, at least 0 (above 1 is kept).

    NaN compares greater than every number in Spark, so it is excluded by name.
    """
    col = F.col(relevance) if isinstance(relevance, str) else relevance
    return col.isNotNull() & ~F.isnan(col) & (col >= 0)


def filter_valid_relevance(scores: DataFrame, relevance: str = "relevance") -> DataFrame:
    """Keep score rows with a usable relevance."""
    return scores.filter(valid_relevance(relevance))


def tag_relevance_sum(scores: DataFrame, key: str = "tag_id",
                      relevance: str = "relevance") -> DataFrame:
    """tag_id, total_relevance: plain sum per tag of the rows given (not normalised)."""
    return scores.groupBy(key).agg(F.sum(relevance).alias("total_relevance"))


def concat_tag_names(tags: DataFrame, key: str = "tag_id", name: str = "tag") -> DataFrame:
    """tag_id, tag: all non-NULL names of an id sorted bytewise and joined with a
    tab; NULL when the id has no non-NULL name."""
    names = F.array_sort(F.collect_list(name))
    return tags.groupBy(key).agg(
        F.when(F.size(names) > 0, F.array_join(names, "\t")).alias(name))


def least_tag_name(tags: DataFrame, key: str = "tag_id", name: str = "tag") -> DataFrame:
    """tag_id, tag: the bytewise-least non-NULL name of each id."""
    return tags.groupBy(key).agg(F.min(name).alias(name))


def join_scores_tags(totals: DataFrame, names: DataFrame, key: str = "tag_id") -> DataFrame:
    """tag_id, tag, total_relevance: full outer join of totals and names.

    A tag without scores has a NULL total (not zero); a scored id missing from
    the dictionary has a NULL name.
    """
    return totals.join(names, key, "full").select(key, "tag", "total_relevance")


def tag_relevance(genome_tags: DataFrame, genome_scores: DataFrame) -> DataFrame:
    """The whole tag job as one lazy plan."""
    totals = tag_relevance_sum(filter_valid_relevance(genome_scores))
    return join_scores_tags(totals, concat_tag_names(genome_tags))
