"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

* Distinct counts use one HyperLogLog sketch per group with 2^14 registers, about
  0.8% relative standard deviation. Sketches of small groups list their values, so
  one scan and one path serve groups of any size.
* Quantiles are read off the counts of each rating value, a handful per genre.
* Heavy hitters use a Misra-Gries summary of k counters per partition, built
  over Arrow batches and merged by summation: every estimate undercounts by at
  most N / (k + 1), independent of how skewed the keys are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.dates import utc_day
from cinemetric.operators.activity import movie_genre_sets

LOG2_REGISTERS = 14


def approx_distinct_by(df: DataFrame, keys: list[str], value: str, log2_registers: int = LOG2_REGISTERS,
                       extra=()) -> DataFrame:
    """keys..., n_approx (and ``extra`` aggregates): estimated distinct ``value`` count per group."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(value, log2_registers))
    return df.groupBy(*keys).agg(sketch.cast("bigint").alias("n_approx"), *extra)


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """movie_id, n_users_approx: estimated distinct raters of each movie."""
    return approx_distinct_by(ratings, ["movie_id"], "user_id") \
        .select("movie_id", F.col("n_approx").alias("n_users_approx"))


def approx_distinct_users_per_day(ratings: DataFrame) -> DataFrame:
    """day, n_users_approx, n_ratings: estimated distinct raters per UTC day and
    the exact row count."""
    days = ratings.select(utc_day("ts").alias("day"), "user_id")
    return approx_distinct_by(days, ["day"], "user_id", extra=[F.count(F.lit(1)).alias("n_ratings")]) \
        .select("day", F.col("n_approx").alias("n_users_approx"), "n_ratings")


def approx_rating_quantiles_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """genre, n_ratings, p50, p90 over the ratings of each genre's movies.

    Ratings shrink to one row per movie and star value before they meet the genres.
    """
    values = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n")) \
        .join(movie_genre_sets(movies), "movie_id").groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    genre = Window.partitionBy("genre")
    ranked = values.select("genre", "rating", "n", F.sum("n").over(genre).alias("all"),
                           F.sum("n").over(genre.orderBy("rating")).alias("upto"))
    at = lambda share: F.min(F.when(F.col("upto") >= F.ceil(F.col("all") * share), F.col("rating")))
    return ranked.groupBy("genre").agg(F.sum("n").alias("n_ratings"), at(0.5).alias("p50"), at(0.9).alias("p90"))


def _misra_gries(key: str, k: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = counts.add(pdf[key].value_counts(), fill_value=0)
            if len(counts) > k:
                cut = np.partition(counts.to_numpy(), len(counts) - k - 1)[len(counts) - k - 1]
                counts = counts[counts > cut] - cut
        out = pd.DataFrame({key: counts.index.astype("int64"),
                            "est": counts.to_numpy().astype("int64"),
                            "rows": np.zeros(len(counts), dtype="int64")})
        total = pd.DataFrame({key: [None], "est": [0], "rows": [rows]}).astype(
            {key: "Int64", "est": "int64", "rows": "int64"})
        yield pd.concat([out.astype({key: "Int64"}), total], ignore_index=True)
    return summarise


def heavy_hitter_summary(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """key, est, rows: each partition's Misra-Gries counters (est) and, on one
    row with a NULL key, the partition's row count."""
    schema = f"{key} bigint, est bigint, rows bigint"
    return df.select(key).mapInPandas(_misra_gries(key, k), schema)


def approx_heavy_hitter_movies(ratings: DataFrame, share: float = 0.01,
                               k: int = 2000) -> DataFrame:
    """movie_id, est_count for every movie with at least ``share`` of all rows.

    Estimates undercount by at most N / (k + 1); a movie is reported when its
    estimate reaches ``share * N - N / (k + 1)``, so every movie at or above the
    share is reported and none below ``share * N - N / (k + 1)``. N is the
    row count, a scalar read from the table.
    """
    n = ratings.count()
    summary = heavy_hitter_summary(ratings, "movie_id", k)
    merged = summary.filter(F.col("movie_id").isNotNull()) \
        .groupBy("movie_id").agg(F.sum("est").alias("est"))
    threshold = n * share - n / (k + 1)
    return merged.filter(F.col("est") >= F.lit(threshold)) \
        .select("movie_id", F.col("est").cast("bigint").alias("est_count"))
