"""Incremental spectra against a plain eigendecomposition, and whitened vectors' covariance."""

from __future__ import annotations

import numpy as np

from cinemetric.llm import whitening as wh


def test_rank_one_updates_match_plain_decomposition():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 20):
        for kind in range(4):
            values, vectors, plain = np.zeros(size), np.eye(size), np.zeros((size, size))
            for _ in range(25):
                change = rng.standard_normal(size) * 10.0 ** rng.integers(-3, 4)
                if kind == 1:
                    change[rng.integers(size):] = 0
                if kind == 2:
                    change = np.round(change)
                if kind == 3:
                    change = np.eye(size)[rng.integers(size)] * 7
                values, vectors = wh.rank_one_update(values, vectors, change)
                plain += np.outer(change, change)
            scale = max(1e-9, np.abs(plain).max())
            assert np.abs(vectors @ np.diag(values) @ vectors.T - plain).max() < 1e-11 * scale
            assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-11


def whitened(spark, x, components=6):
    frame = spark.createDataFrame([(k, row.tolist(), 1) for k, row in enumerate(x)], "vec_id long, x array<long>, n int").repartition(7)
    fitted = wh.fit(frame, components)
    return fitted, {r.vec_id: r for r in wh.whiten(frame, fitted).collect()}


def test_matches_plain_covariance(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((400, 10)) @ rng.standard_normal((10, 10)) * 64).astype(int) + 1_000_000
    x[100:250] = x[3]
    fitted, rows = whitened(spark, x)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.values, values[::-1][:6], rtol=1e-12)
    assert np.allclose(np.abs((fitted.vectors * vectors[:, ::-1][:, :6]).sum(axis=0)), 1, atol=1e-12)
    got = np.array([rows[k].whitened for k in range(len(x))])
    assert np.abs(got.T @ got / len(x) - np.eye(6)).max() < 1e-9 and fitted.error < 1e-9
    for k in (0, 3, 399):
        assert rows[k].deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[k], x.sum(axis=0)))


def test_odd_tables(spark):
    same, rows = whitened(spark, np.full((9, 4), 5))
    assert same.n == 9 and len(same.values) == 0 and [len(r.whitened) for r in rows.values()] == [0] * 9
    flat, rows = whitened(spark, np.array([[1, 1, 0], [2, 2, 0], [3, 3, 0]]))
    assert len(flat.values) == 1 and {round(abs(r.whitened[0]), 9) for r in rows.values()} == {0, round(1.5 ** 0.5, 9)}
    empty = spark.createDataFrame([], "vec_id long, x array<long>")
    assert wh.whiten(empty, wh.fit(empty)).count() == 0


def test_query_leaves_out_unusable_vectors(spark, tmp_path):
    good = [(k, [float(k), float(k * k % 7)], 0) for k in range(50)]
    odd = [(100, None, 0), (101, [1.0, None], 0), (102, [float("nan"), 1.0], 0), (103, [1.0, float("-inf")], 0)]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, component int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = wh.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(k, c) for k in range(50) for c in (1, 2)]
    assert abs(sum(r.explained for r in rows if r.vec_id == 0) - 1) < 1e-9 and rows[0].n == 50
