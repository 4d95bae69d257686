"""Removal of repeated word passages against a plain dictionary of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from cinemetric.llm import passages


def plain_removal(rows, width):
    docs = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in docs:
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            first[window] = min(i, first.get(window, i))
    out = {}
    for i, words in docs:
        gone = set()
        for k in range(len(words) - width + 1):
            if first[tuple(words[k:k + width])] < i:
                gone.update(range(k, k + width))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def corpus(seed, width):
    rng = random.Random(seed)
    vocabulary = [f"w{k}é" for k in range(400)] + ["the", "a"] * 60
    shared = [rng.choices(vocabulary, k=n) for n in (width - 1, width, width + 1, 3 * width, 5 * width)]
    texts = [None, "", " \t ", "one two", "the " * 3 * width, "the " * (3 * width + 1)]
    for _ in range(70):
        words = rng.choices(vocabulary, k=rng.choice([5, width, 2 * width, 6 * width]))
        for _ in range(rng.choice([0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        texts.append("\n".join(words) if rng.random() < 0.3 else " ".join(words))
    texts += rng.choices(texts, k=25)
    long_text = shared[4] * 2
    for _ in range(40):
        edited = list(long_text)
        edited[rng.randrange(len(edited))] = "edit" + str(rng.random())
        texts.append(" ".join(edited))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 7 - 50, texts[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("part_rows", [4096, 3])
def test_matches_all_windows(spark, part_rows):
    rows = corpus(part_rows, 20)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_words int").repartition(5)
    found = passages.remove_repeated_passages(docs, width=20, part_rows=part_rows).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == plain_removal(rows, 20)
    assert all(hashlib.sha256(r.kept.encode()).hexdigest() == r.kept_sha256 for r in found)


def test_rows_without_id_and_empty_table(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (5, text)],
                                 "doc_id long, text string")
    found = passages.remove_repeated_passages(docs, width=50).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (0, 0), (4, 0), (4, 0), (5, 60)]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0
