"""Removal of repeated byte strings against a plain dictionary of all strings."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from cinemetric.llm import suffixes


def plain_removal(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            string = data[k:k + length]
            if string in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g for g, _ in groupby(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("part_rows,batch_bytes,seed", [(4096, 1 << 19, 1), (3, 1 << 19, 2), (4096, 300, 3), (5, 200, 4)])
def test_matches_all_strings(spark, part_rows, batch_bytes, seed):
    rng = random.Random(seed)
    letters = "abcdé ü\0\n"
    some = lambda n: "".join(rng.choices(letters, k=n))
    shared = [some(n) for n in (70, 100, 101, 130, 400)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "a" * 350, "ab" * 200, shared[4] + "x" + shared[4]]
    for _ in range(60):
        texts.append("".join(rng.choice([some(rng.choice([20, 150, 300])), rng.choice(shared)]) for _ in range(4)))
    texts += rng.choices(texts, k=20)
    for _ in range(40):
        at = rng.randrange(400)
        texts.append(shared[4][:at] + str(rng.random()) + shared[4][at:])
    rng.shuffle(texts)
    rows = [(i * 5 - 40, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, start int").repartition(5)
    found = suffixes.remove_repeated_strings(docs, 100, part_rows, batch_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == plain_removal(rows, 100)


def test_batches_that_cross_parts_of_a_group(spark):
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    rows = []
    for shared in [some(130) for _ in range(12)]:
        rows += [(len(rows) + k, some(40) + shared + some(40)) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = suffixes.remove_repeated_strings(docs, 100, part_rows=10, batch_bytes=700).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == plain_removal(rows, 100)


def test_rows_without_id_and_empty_table(spark):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, text)], "doc_id long, text string")
    found = suffixes.remove_repeated_strings(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (4, 0), (4, 0), (5, len(text))]
    assert suffixes.remove_repeated_strings(docs.limit(0)).count() == 0
