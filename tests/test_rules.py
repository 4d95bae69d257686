"""Rules between liked movies, against a count of every set."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cinemetric.operators.rules import liked_movie_rules
from cinemetric.sources.tables import read_table

RATINGS = "user_id long, movie_id long, rating double, ts long"


def plain_rules(rows, one_in=10):
    likes = {}
    for user, movie, rating, _ in rows:
        if rating >= 4:
            likes.setdefault(user, set()).add(movie)
    count = lambda items: sum(items <= mine for mine in likes.values())
    frequent = [frozenset([m]) for m in sorted(set().union(*likes.values())) if count({m}) * one_in >= len(likes)]
    single, rules = {m for s in frequent for m in s}, []
    while frequent:
        frequent = [s for s in {a | {m} for a in frequent for m in single - a} if count(s) * one_in >= len(likes)]
        for items in frequent:
            for movie in items:
                confidence = count(items) / count(items - {movie})
                rules.append((sorted(items - {movie}), movie, count(items), round(confidence, 9),
                              round(confidence * len(likes) / count({movie}), 9)))
    return sorted(rules)


def found_rules(ratings, **options):
    return sorted((r.antecedent, r.consequent, r.n_users, round(r.confidence, 9), round(r.lift, 9))
                  for r in liked_movie_rules(ratings, **options).collect())


@pytest.mark.parametrize("users", [7, 30, 41])
def test_matches_plain_counts(spark, users):
    rng = random.Random(users)
    rows = [(u, m, rng.choice([2.0, 4.0, 5.0]), 1) for u in range(users) for m in rng.sample(range(12), 4)]
    rows += rows[:9] + [(100 + k, 1000 + k, 5.0, 1) for k in range(users // 3)]
    assert found_rules(spark.createDataFrame(rows, RATINGS), one_in=8) == plain_rules(rows, 8)


def test_matches_plain_counts_on_tables(spark, small_dir):
    ratings = read_table(spark, small_dir, "ratings")
    found = found_rules(ratings)
    assert found == plain_rules([tuple(r) for r in ratings.collect()])


def test_no_liked_movie_gives_no_rule(spark):
    assert found_rules(spark.createDataFrame([(1, 1, 2.0, 1)], RATINGS)) == []
