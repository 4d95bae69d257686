"""Estimates within their stated bounds on the sf0.01 ratings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinemetric.operators.approx import (approx_distinct_by, approx_distinct_raters_per_movie,
                                         approx_distinct_users_per_day,
                                         approx_heavy_hitter_movies,
                                         approx_rating_quantiles_per_genre)
from cinemetric.operators.activity import movie_genre_sets
from cinemetric.functions.dates import utc_day
from cinemetric.sources.tables import read_table


@pytest.fixture(scope="module")
def ratings(spark, sf_dir):
    return read_table(spark, sf_dir, "ratings")


def test_distinct_raters_within_five_percent(ratings):
    exact = ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("x"))
    both = approx_distinct_raters_per_movie(ratings).join(exact, "movie_id")
    worst = both.select(F.max(F.abs(F.col("n_users_approx") - F.col("x")) / F.col("x"))).first()[0]
    assert both.count() == exact.count() and worst <= 0.05


def test_distinct_users_per_day_within_five_percent(ratings):
    exact = ratings.groupBy(utc_day("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("x"), F.count(F.lit(1)).alias("n"))
    both = approx_distinct_users_per_day(ratings).join(exact, "day")
    assert both.filter(F.col("n") != F.col("n_ratings")).count() == 0
    worst = both.select(F.max(F.abs(F.col("n_users_approx") - F.col("x")) / F.col("x"))).first()[0]
    assert worst <= 0.05


def test_heavy_hitters_bounds(ratings):
    n = ratings.count()
    exact = {r.movie_id: r.c for r in ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("c")).collect()}
    got = {r.movie_id: r.est_count for r in approx_heavy_hitter_movies(ratings).collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n for m in got)
    assert all(abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def test_heavy_hitters_with_few_counters_stay_within_bound(spark):
    rows = [(i % 7 if i % 3 else 1000 + i, ) for i in range(20000)]
    df = spark.createDataFrame(rows, "movie_id bigint").repartition(4)
    got = {r.movie_id: r.est_count for r in approx_heavy_hitter_movies(df, k=50).collect()}
    exact = {}
    for (m,) in rows:
        exact[m] = exact.get(m, 0) + 1
    assert {m for m, c in exact.items() if c >= 200} <= set(got)
    assert all(0 <= exact[m] - got[m] <= 20000 / 51 for m in got)


def test_quantiles_within_rank_error(spark, sf_dir, ratings):
    movies = read_table(spark, sf_dir, "movies")
    got = {r.genre: r for r in approx_rating_quantiles_per_genre(movies, ratings).collect()}
    rows = ratings.select("movie_id", "rating").join(movie_genre_sets(movies), "movie_id") \
        .groupBy("genre").agg(F.sort_array(F.collect_list("rating")).alias("v")).collect()
    for r in rows:
        values = r.v
        n = len(values)
        g = got[r.genre]
        assert g.n_ratings == n
        for q, est in ((0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n or \
                ranks[0] <= q * n <= ranks[-1]


def test_sf_dir_exists(sf_dir):
    assert os.path.isdir(sf_dir)


def test_distinct_small_groups_exact_large_within_bound(spark):
    rows = [(1, u % 10) for u in range(300)] + [(2, u) for u in range(5000)] + [(2, 7)] * 50
    df = spark.createDataFrame(rows, "g long, v long")
    got = {r.g: r.n_approx for r in approx_distinct_by(df, ["g"], "v").collect()}
    assert got[1] == 10
    assert abs(got[2] - 5000) <= 0.05 * 5000
