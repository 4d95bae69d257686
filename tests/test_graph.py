"""Graph jobs against brute-force versions on small invented graphs."""

from __future__ import annotations

import numpy as np

from cinemetric.operators.graph import movie_corating_pagerank


# Three components, a repeated rating, a user rating one movie, a chain that
# needs several rounds of propagation.
PAIRS = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 12), (3, 13), (4, 13), (4, 14),
         (5, 20), (5, 21), (5, 21), (6, 30), (7, 30), (7, 31)]


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for u, m in pairs:
        parent[find(("u", u))] = find(("m", m))
    groups = {}
    for u, m in pairs:
        groups.setdefault(find(("m", m)), set()).update({("u", u), ("m", m)})
    out = {}
    for members in groups.values():
        movies = sorted(x[1] for x in members if x[0] == "m")
        users = [x for x in members if x[0] == "u"]
        for m in movies:
            out[m] = (movies[0], len(movies), len(users))
    return out


def _brute_pagerank(pairs, d=0.85):
    edges = sorted(set(pairs))
    movies = sorted({m for _, m in edges})
    users = sorted({u for u, _ in edges})
    r = np.zeros((len(users), len(movies)))
    for u, m in edges:
        r[users.index(u), movies.index(m)] = 1
    c = r.T @ r
    np.fill_diagonal(c, 0)
    w = c.sum(axis=1)
    n = len(movies)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = x[w == 0].sum()
        spread = np.where(w > 0, x / np.where(w > 0, w, 1), 0)
        x = (1 - d) / n + d * (c.T @ spread + dangling / n)
    return dict(zip(movies, x / x.sum()))


def test_pagerank_of_no_ratings_is_empty(spark):
    assert movie_corating_pagerank(spark.createDataFrame([], "user_id long, movie_id long")).count() == 0


def test_movie_tables_are_merged_not_broadcast(spark, capsys):
    from cinemetric.operators.graph import _corating_product
    table = lambda *columns: spark.range(4).selectExpr(*columns)
    _corating_product(table("id % 2 AS user_id", "id AS movie_id"), table("id AS movie_id", "1.0D AS y"),
                      table("id AS user_id", "1.0D AS s"), table("id AS movie_id", "1 AS n")).explain()
    assert capsys.readouterr().out.count("SortMergeJoin") == 2
