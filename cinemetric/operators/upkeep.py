"""Changes to stored tables as a whole: a later delivery, erased users, a release for publication."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.incremental import RATING_COLUMNS, latest_ratings
from cinemetric.operators.ordering import number_in_order
from cinemetric.session import materialize
from cinemetric.sources.ingest import classify_lines, typed_tables


def delivered_ratings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct rows, rejected lines) of the ratings files among delivered lines."""
    classified = classify_lines(lines.filter(F.col("file").endswith("/ratings.csv")))
    return typed_tables(classified)["ratings"].distinct(), classified.filter("status = 'rejected'").select("file", "line_no", "line")


def add_ratings(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``stored`` with each delivered row that it lacks. Adding the same delivery again changes nothing.

    The delivery first picks out its own rows among the stored ones, so a small delivery never makes
    the stored ratings move.
    """
    delivered = materialize(delivered.select(RATING_COLUMNS), "delivered-ratings")
    known = stored.join(delivered, RATING_COLUMNS, "left_semi").select(RATING_COLUMNS).distinct()
    return stored.select(RATING_COLUMNS).union(delivered.join(known, RATING_COLUMNS, "left_anti").select(RATING_COLUMNS))


def genre_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Genre results side by side; a genre missing on one side has no average and counts of 0 there."""
    both = before.alias("before").join(after.alias("after"), "genre", "full")
    count = lambda side, c: F.coalesce(f"{side}.{c}", F.lit(0)).cast("long").alias(f"{c}_{side}")
    return both.select("genre", *(F.col(f"{side}.avg_rating").alias(f"avg_{side}") for side in ("before", "after")),
                       *(count(side, c) for c in ("n_movies", "n_ratings") for side in ("before", "after")))


def without_users(table: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of ``table`` whose user is not among the user ids of ``requests``."""
    return table.join(requests.select("user_id"), "user_id", "left_anti").select(table.columns)


def erasure_report(ratings: DataFrame, user_tags: DataFrame, requests: DataFrame) -> DataFrame:
    """movie_id, n_ratings, avg_rating, n_tags, erased_ratings, erased_tags of every movie that had rows."""
    rows = ratings.select("user_id", "movie_id", "rating", F.lit(True).alias("rated")).union(
        user_tags.select("user_id", "movie_id", F.lit(None).cast("double"), F.lit(False)))
    marked = rows.join(requests.select("user_id", F.lit(True).alias("gone")).distinct(), "user_id", "left")
    stays = F.col("gone").isNull()
    return marked.groupBy("movie_id").agg(
        F.count_if(stays & F.col("rated")).alias("n_ratings"), F.avg(F.when(stays, F.col("rating"))).alias("avg_rating"),
        F.count_if(stays & ~F.col("rated")).alias("n_tags"), F.count_if(~stays & F.col("rated")).alias("erased_ratings"),
        F.count_if(~stays & ~F.col("rated")).alias("erased_tags"))


def release_tables(tables: dict[str, DataFrame], least: int = 20) -> dict[str, DataFrame]:
    """The tables to publish: users with at least ``least`` rated catalogue movies, under anonymous ids, with
    their latest rating of each movie and their tags, and only the movies that these name.

    Anonymous ids run from 1 in the order of a hash with a secret that is drawn for each release and kept nowhere,
    so ids of two releases do not match. The genome tables stay as they are.
    """
    catalogue = tables["movies"].groupBy("movie_id").agg(F.max("title").alias("title"), F.max("genres").alias("genres"))
    listed = materialize(catalogue, "release-catalogue")
    rated = materialize(latest_ratings(tables["ratings"].withColumn("n_versions", F.lit(1)).join(
        listed, "movie_id", "left_semi")), "release-ratings")
    users = rated.groupBy("user_id").count().filter(F.col("count") >= least).select("user_id")
    order = F.sha2(F.concat_ws(":", F.lit(secrets.token_hex(32)), F.col("user_id").cast("string")), 256)
    numbers = materialize(number_in_order(users, [order], "number"), "release-users")

    def anonymous(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.join(numbers, "user_id").select(F.col("number").alias("user_id"), *columns)

    ratings = materialize(anonymous(rated, "movie_id", "rating", "ts"), "release-ratings")
    tagged = tables["user_tags"].filter("tag <> ''").select("user_id", "movie_id", "tag", "ts").distinct()
    tags = materialize(anonymous(tagged.join(listed, "movie_id", "left_semi"), "movie_id", "tag", "ts"), "release-tags")
    named = materialize(ratings.select("movie_id").union(tags.select("movie_id")).distinct(), "release-movies")
    return {"movies": listed.join(named, "movie_id", "left_semi"), "ratings": ratings, "user_tags": tags,
            "links": tables["links"].join(named, "movie_id", "left_semi").select(tables["links"].columns),
            "genome_tags": tables["genome_tags"], "genome_scores": tables["genome_scores"]}
