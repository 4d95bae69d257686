"""Consistent sampling: parents by a keyed draw, children by a semi join on the
kept parents, optionally thinned by a second keyed draw.

A keyed draw gives the same rows under any partitioning and on every evaluation
of a plan, so a parent sample that is both saved and joined stays consistent
without caching. The kept-parent side of each semi join is usually small and is
broadcast by adaptive execution when its measured size allows; otherwise the
join shuffles, with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.draws import check_fraction, keyed_draw


def filter_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Rows satisfying a caller's predicate; no predicate keeps every row."""
    return df if condition is None else df.filter(condition)


def distinct_keys(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Distinct integer ids of a column, skipping values that do not parse."""
    key = F.col(col).try_cast("long").alias(out or col)
    return df.select(key).dropna().distinct()


def semi_join_keys(child: DataFrame, parent: DataFrame, on: str | list[str]) -> DataFrame:
    """Child rows whose key occurs in the parent (a left semi join)."""
    keys = [on] if isinstance(on, str) else list(on)
    return child.join(parent.select(*keys), keys, "left_semi").select(*child.columns)


def sample_bernoulli(df: DataFrame, fraction: float, seed: int, keys: list[str] | None = None,
                     salt: str = "") -> DataFrame:
    """Keep each row independently with probability ``fraction`` in (0, 1].

    With ``keys`` the draw is keyed on those columns (reproducible under any
    partitioning); without, Spark's row sampler is used.
    """
    fraction = check_fraction(fraction)
    if keys:
        return df.filter(keyed_draw(seed, salt, *keys) < F.lit(fraction))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_children(child: DataFrame, sampled_parent: DataFrame, on: str) -> DataFrame:
    """Every child row of each sampled parent."""
    return semi_join_keys(child, sampled_parent, on)


def sample_children_thinned(child: DataFrame, sampled_parent: DataFrame, on: str,
                            fraction: float, seed: int, keys: list[str],
                            salt: str = "") -> DataFrame:
    """Child rows of sampled parents, each kept with probability ``fraction``."""
    fraction = check_fraction(fraction)
    kept = semi_join_keys(child, sampled_parent, on)
    return kept.filter(keyed_draw(seed, salt, *keys) < F.lit(fraction))


def sample_dataset(tables: dict[str, DataFrame], movie_fraction: float = 0.001,
                   tag_fraction: float = 0.02, score_fraction: float = 0.1,
                   seed: int = 42) -> dict[str, DataFrame]:
    """Movies with all their ratings; tags with a share of their scores.

    Scores are limited to the sampled tags, not to the sampled movies. Each
    table's draw is salted with its name, so movie 5 and tag 5 draw
    independently.
    """
    movie_fraction = check_fraction(movie_fraction, "movie_fraction")
    tag_fraction = check_fraction(tag_fraction, "tag_fraction")
    score_fraction = check_fraction(score_fraction, "score_fraction")
    movies = sample_bernoulli(tables["movies"], movie_fraction, seed, ["movie_id"], "movies")
    tags = sample_bernoulli(tables["genome_tags"], tag_fraction, seed, ["tag_id"], "genome_tags")
    ratings = sample_children(tables["ratings"], movies, "movie_id")
    scores = sample_children_thinned(tables["genome_scores"], tags, "tag_id", score_fraction,
                                     seed, ["movie_id", "tag_id"], "genome_scores")
    return {"movies": movies, "ratings": ratings, "genome_tags": tags, "genome_scores": scores}


def cross_validation_folds(ratings: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """``ratings`` with a fold from 1 to ``folds`` for every row.

    A user's distinct movies are dealt to the folds in turn, in the order of a keyed draw,
    so their numbers differ by at most one between folds. All ratings of one movie by one
    user share a fold. Rows and their order do not matter.
    """
    draw = F.substring(F.md5(F.concat_ws(":", F.lit(f"{seed}:folds"), "user_id", "movie_id").cast("binary")), 1, 8)
    order = Window.partitionBy("_user").orderBy("_draw", "_movie")
    dealt = ratings.select(F.col("user_id").alias("_user"), F.col("movie_id").alias("_movie"), draw.alias("_draw")) \
        .distinct().withColumn("_k", F.row_number().over(order) + F.coalesce("_user", F.lit(0)))
    return ratings.join(dealt, F.col("user_id").eqNullSafe(F.col("_user")) & F.col("movie_id").eqNullSafe(F.col("_movie"))) \
        .select(*ratings.columns, (1 + F.pmod("_k", F.lit(folds))).cast("int").alias("fold"))
