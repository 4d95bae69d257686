"""Free-text user tags: popularity after normalisation, per-movie tag clouds and
matching to the genome dictionary.

Normalisation (Unicode NFC, lower case, trimmed, inner white space collapsed)
is the one per-row Python step, an Arrow-batched pandas UDF; it runs once per
row before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.text import normalize_tag
from cinemetric.operators.ordering import top_k_per_group


def normalized_user_tags(user_tags: DataFrame) -> DataFrame:
    """user_id, movie_id, key: rows whose normalised tag is not empty."""
    return user_tags.select("user_id", "movie_id", normalize_tag("tag").alias("key")) \
        .filter(F.col("key").isNotNull())


def user_tag_counts(user_tags: DataFrame) -> DataFrame:
    """tag, n_applications, n_movies, n_users per normalised tag."""
    keyed = normalized_user_tags(user_tags)
    return keyed.groupBy(F.col("key").alias("tag")).agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.countDistinct("user_id").alias("n_users"))


def movie_tag_cloud(user_tags: DataFrame, k: int = 5) -> DataFrame:
    """movie_id, rank, tag, n_users: each movie's k tags applied by the most
    distinct users, ties by tag text (code point order). A movie holding a
    large share of all tags is ranked in salted sub-groups first."""
    keyed = normalized_user_tags(user_tags)
    per_tag = keyed.select("movie_id", "key", "user_id").distinct() \
        .groupBy("movie_id", "key").agg(F.count(F.lit(1)).alias("n_users"))
    ranked = top_k_per_group(per_tag, ["movie_id"], [F.desc("n_users"), F.asc("key")], k,
                             salt_of=["key"])
    return ranked.select("movie_id", "rank", F.col("key").alias("tag"), "n_users")


def user_tags_to_genome(user_tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """tag_id, n_applications, n_movies, n_users: user-tag rows matched to every
    dictionary id with a name of the same normalised text (an id's several names
    count once)."""
    names = genome_tags.filter(F.col("tag").isNotNull()) \
        .select("tag_id", normalize_tag("tag").alias("key")) \
        .filter(F.col("key").isNotNull()).distinct()
    keyed = normalized_user_tags(user_tags)
    per_key = keyed.groupBy("key", "movie_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    matched = per_key.join(names, "key")
    return matched.groupBy("tag_id").agg(
        F.sum("n").cast("bigint").alias("n_applications"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.countDistinct("user_id").alias("n_users"))


def user_tag_genome_gap(user_tags: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """tag, n_applications, n_users for normalised user tags that match no
    dictionary name: candidates for extending the dictionary."""
    names = genome_tags.filter(F.col("tag").isNotNull()) \
        .select(normalize_tag("tag").alias("key")).filter(F.col("key").isNotNull()).distinct()
    keyed = normalized_user_tags(user_tags).join(names, "key", "left_anti")
    return keyed.groupBy(F.col("key").alias("tag")).agg(
        F.count(F.lit(1)).alias("n_applications"), F.countDistinct("user_id").alias("n_users"))
