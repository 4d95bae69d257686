"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from cinemetric.llm import simhash


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """Smallest reachable id by flood fill over all close pairs."""
    ids = sorted(prints)
    near = {i: [j for j in ids if (prints[i] ^ prints[j]).bit_count() <= distance] for i in ids}
    group = {}
    for i in ids:
        todo = [i] if i not in group else []
        while todo:
            j = todo.pop()
            if j not in group:
                group[j] = i
                todo += near[j]
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one", "ONE two", "é É", " "]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 40, 200]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 6])):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy) if rng.random() < 0.5 else " ".join(words).upper())
            texts.append(" ".join(copy))
    rows = [(i * 3, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(text, 4) for i, text, _ in rows}
    assert {i: f[0] for i, f in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: f[1] for i, f in found.items()} == plain_groups(prints, 4)


@pytest.mark.parametrize("batch", [7, 100])
def test_links_survive_files_cut_into_pieces(spark, batch):
    """Many codes around one centre share their bits and span many small batches."""
    rng = random.Random(batch)
    centre = rng.getrandbits(64)
    codes = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 6, 9]))) for _ in range(300)}
    codes |= {rng.getrandbits(64) for _ in range(200)}
    codes = sorted(codes)
    frame = spark.createDataFrame([(int(np.uint64(c).astype(np.int64)),) for c in codes], "fingerprint long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        links = [(int(np.int64(r.a).astype(np.uint64)), int(np.int64(r.b).astype(np.uint64)))
                 for r in simhash.near_links(frame, 4).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert all(0 < (a ^ b).bit_count() for a, b in links)
    root = {c: c for c in codes}

    def top(c):
        while root[c] != c:
            c = root[c]
        return c

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    assert {c: top(c) for c in codes} == plain_groups({c: c for c in codes}, 4)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
