"""Association rules between liked movies."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import materialize


def liked_movie_rules(ratings: DataFrame, liked: float = 4.0, one_in: int = 10) -> DataFrame:
    """antecedent, consequent, n_users, confidence, lift: every rule with one further movie, from every set of movies
    that at least one in ``one_in`` of the users with any liked movie like together.

    A movie is liked by who ever rated it ``liked`` or more. Sets are found by Spark's parallel FP-growth, and only
    movies that are frequent by themselves take part in it.
    """
    likes = materialize(ratings.filter(F.col("rating") >= liked).select("user_id", "movie_id").distinct(), "likes")
    n_users = likes.select("user_id").distinct().count()
    frequent = materialize(likes.groupBy("movie_id").count().filter(F.col("count") * one_in >= n_users).select("movie_id"), "frequent")
    baskets = likes.join(frequent, "movie_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("items"))
    # Supports are shares of the baskets here, which leave out users who like no frequent movie. Half a user below
    # the least count, so that rounding never moves the bound.
    n_baskets = baskets.count()
    least = (-(-n_users // one_in) - 0.5) / max(1, n_baskets)
    rules = FPGrowth(itemsCol="items", minSupport=min(1.0, max(0.0, least)), minConfidence=0.0).fit(baskets).associationRules
    return rules.select(
        F.sort_array("antecedent").cast("array<bigint>").alias("antecedent"), F.col("consequent")[0].cast("long").alias("consequent"),
        F.round(F.col("support") * n_baskets).cast("long").alias("n_users"), "confidence",
        (F.col("lift") * n_users / max(1, n_baskets)).alias("lift"))
