"""Aligned tokens against a plain comparison of all token pairs of a text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from cinemetric.llm import alignment, tokens


@pytest.fixture(scope="module")
def files():
    return tokens.vocabulary_file("byte_bpe_50k.json"), tokens.vocabulary_file("piece_bpe_32k.model")


def plain(texts, files):
    """Expected rows, by comparing every token with every other one of the same text."""
    first, second = tokenizers.Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    spelt = [tokens.byte_level(files[0]).spelt, tokens.pieces(files[1])[1]]
    spans = lambda ids, names: [(sum(len(names[i]) for i in ids[:k]), sum(len(names[i]) for i in ids[:k + 1])) for k in range(len(ids))]
    links, total, rows = [], Counter(), []
    for text in texts:
        a, b = first.encode(" " + text, add_special_tokens=False).ids if text else [], second.encode(text or "")
        if not text or any(b"".join(n[i] for i in ids) != b" " + text.encode() for ids, n in zip((a, b), spelt)):
            links.append(None)
            continue
        sa, sb = spans(a, spelt[0]), spans(b, spelt[1])
        own = [(a[i], b[j]) for i, (s, e) in enumerate(sa) for j, (t, f) in enumerate(sb) if s < f and t < e]
        total.update(own)
        common = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = ";".join("|".join(",".join(str(i) for i, (_, e) in zip(ids, sp) if low < e <= high)
                                   for ids, sp in ((a, sa), (b, sb))) for low, high in zip([0, *common], common))
        links.append((len(a), len(b), len(common), own, hashlib.sha256(groups.encode()).hexdigest()))
    best = {}
    for (_, j), n in total.items():
        best[j] = max(n, best.get(j, 0))
    return [(0,) * 6 + ("",) if row is None else
            (*row[:3], len(row[3]), sum(total[p] == best[p[1]] for p in row[3]), sum(total[p] for p in row[3]), row[4])
            for row in links]


def test_matches_plain_comparison(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 2000)
    rng = random.Random(2)
    some = ["tokenization", "straße", "naïve", "42", "x" * 9, "\n", "\t", "  ", "<s>", "<|endoftext|>", "▁", "<0x41>", "中文", "é", "the", "…"]
    texts = ["".join(rng.choice(some) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 25))) for _ in range(150)]
    texts += [None, "", " ", "a", "the the the", "the the the"]
    docs = spark.createDataFrame([(k, text, 5) for k, text in enumerate(texts)], "doc_id long, text string, row int").repartition(5)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
           for r in alignment.align(docs, *files).collect()}
    assert [got[k] for k in range(len(texts))] == plain(texts, files)
    monkeypatch.setattr(alignment, "SHARD_PAIRS", 64)
    monkeypatch.setattr(alignment, "SLICE_PAIRS", 256)
    again = {r.doc_id: (r.n_best, r.count_sum, r.groups) for r in alignment.align(docs, *files).collect()}
    assert again == {k: row[4:] for k, row in got.items()}


def test_odd_tables(spark, files):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, None), (2, "word " * 200_000)], "doc_id long, text string")
    rows = alignment.align(docs, *files).collect()
    assert sorted((r.doc_id or 0, r.n_links > 0) for r in rows) == [(0, False), (1, True), (1, True), (2, True)]
    assert alignment.align(docs.limit(0), *files).count() == 0


def test_hash_function_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 40, 20_000))
    index = alignment.PairIndex(7, {s: alignment.hash_levels(keys[keys % 7 == s]) for s in range(7)})
    assert sorted(index.numbers(keys)) == list(range(len(keys)))
