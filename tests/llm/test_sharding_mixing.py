"""Shards and mixtures against their stated laws."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from cinemetric.llm import mixing, sharding


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(3)
    texts = [None, "", "é" * 50] + ["x" * rng.choice([1, 40, 900]) for _ in range(3000)] + ["same text"] * 1500
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    for part_bytes in (128 << 20, 20_000):
        rows = sharding.shard(docs, shards=7, tolerance=0.01, part_bytes=part_bytes).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        assert all(r.size == len((r.text or "").encode()) + 16 for r in rows)
        slots, size = defaultdict(list), defaultdict(int)
        for r in rows:
            slots[r.shard].append(r.slot)
            size[r.shard] += r.size
        assert sorted(slots) == list(range(7))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        mean = sum(size.values()) / 7
        assert all(abs(s - mean) < 0.03 * mean for s in size.values())


def test_few_repeated_or_no_rows(spark):
    schema = "doc_id long, text string"
    assert sharding.shard(spark.createDataFrame([], schema), 4).count() == 0
    rows = sharding.shard(spark.createDataFrame([(None, None), (1, "a"), (1, "a")], schema), 4).collect()
    assert len(rows) == 3 and all(0 <= r.shard < 4 for r in rows)


def test_shares_stop_at_the_cap():
    found = mixing.shares({"b": 10, "a": 1000, None: 500, "c": 0}, (5, 2, 1), 3)
    assert [(s.source, s.number) for s in found] == [("a", 0), ("b", 1), ("c", 2), (None, 3)]
    assert abs(sum(s.target for s in found) - 1510) < 1e-6
    assert found[1].target == 30 and found[2].target == 0
    assert abs(found[0].target - 740) < 1e-6 and abs(found[3].target - 740) < 1e-6


def test_permutation_hits_every_block_once():
    for n in (1, 2, 3, 17, 64, 1000):
        got = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 9))
        assert sorted(got.tolist()) == list(range(n))


def test_mixture_meets_targets(spark):
    rng = random.Random(8)
    rows = []
    for source, n in (("big", 300), ("mid", 60), ("small", 8), (None, 20)):
        rows += [(len(rows) + k, " ".join(f"{source}{k}-{j}" for j in range(rng.choice([0, 3, 50, 400]))), source)
                 for k in range(n)]
    rows += [(9999, None, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    table, _ = mixing.mix(docs, block_words=16)
    found = {r.doc_id: r for r in table.collect()}
    again = {r.doc_id: r.taken for r in mixing.mix(docs.repartition(7), block_words=16)[0].collect()}
    assert {i: r.taken for i, r in found.items()} == again
    assert {i: r.size for i, r in found.items()} == {i: len((t or "").split()) for i, t, _ in rows}
    assert all(0 <= r.taken <= 3 * r.size for r in found.values())
    for source in {s for _, _, s in rows}:
        mine = [r for r in found.values() if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 40
    mixed = defaultdict(list)
    for r in mixing.mixed_documents(docs, block_words=16).collect():
        mixed[r.doc_id] += r.text.split()
    assert {i: len(words) for i, words in mixed.items()} == {i: r.taken for i, r in found.items() if r.taken}
    assert mixing.mix(docs.limit(0))[0].count() == 0 and mixing.mixed_documents(docs.limit(0)).count() == 0


def test_small_sources_meet_their_targets_and_other_columns_stay(spark):
    rows = [(k, " ".join(f"{name}{k}-{j}" for j in range(50)), name, 7, 8) for k in range(6) for name in "abc"[k // 2]]
    docs = spark.createDataFrame(rows + [(99, "word " * 300_000, "d", 7, 8)], "doc_id long, text string, source string, pieces int, body int")
    table, _ = mixing.mix(docs.filter("doc_id < 99"))
    taken, target = defaultdict(int), {}
    for r in table.collect():
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in "abc")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {(r.pieces, r.body) for r in mixed.select("pieces", "body").distinct().collect()} == {(7, 8)}


def test_equal_texts_share_a_shard_where_they_fit(spark):
    rng = random.Random(4)
    texts = [f"text {rng.randrange(2500)} " + "x" * 40 for _ in range(6000)]
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, part int, key int")
    rows = sharding.shard(docs, shards=5).collect()
    where, sizes = defaultdict(set), defaultdict(int)
    for r in rows:
        where[r.text].add(r.shard)
        sizes[r.shard] += r.size
    assert all(len(found) == 1 for found in where.values())
    assert max(sizes.values()) <= 1.05 * min(sizes.values()) and {(r.part, r.key) for r in rows} == {(1, 2)}
