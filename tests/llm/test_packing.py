"""Packed sequences: no gaps, nothing lost, few sequences, and ids as the tokenizer gives them."""

from __future__ import annotations

import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cinemetric.llm import packing, tokens


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.vocabulary_file("byte_bpe_50k.json")


def sequences(plan, lengths):
    """Every sequence's (offset, length) from a plan's runs."""
    found, runs = {}, sorted(plan.runs)
    for k, (length, rank, each, sequence, offset) in enumerate(runs):
        end = runs[k + 1][1] if k + 1 < len(runs) and runs[k + 1][0] == length else lengths[length]
        for n in range(rank, end):
            turn, inside = divmod(n - rank, each)
            found.setdefault(sequence + turn, []).append((offset + inside * length, length))
    return found


def gapless(places, capacity):
    at = 0
    for offset, length in sorted(places):
        assert offset == at
        at += length
    assert at <= capacity


@settings(max_examples=150, deadline=None)
@given(st.integers(2, 70).flatmap(lambda c: st.tuples(st.just(c), st.dictionaries(st.integers(1, c), st.integers(1, 40)))),
       st.integers(1, 9))
def test_plans_hold_everything(drawn, groups):
    capacity, lengths = drawn
    plan = packing.plan_packing(lengths, capacity, groups=groups)
    found = sequences(plan, lengths)
    assert Counter(length for places in found.values() for _, length in places) == Counter(lengths)
    assert len(found) == plan.sequences
    for places in found.values():
        gapless(places, capacity)


def test_few_sequences():
    rng = np.random.default_rng(4)
    for low, high, most in ((1, 1025, 1.01), (20, 500, 1.002), (300, 600, 1.04)):
        values, counts = np.unique(rng.integers(low, high, 100_000), return_counts=True)
        lengths = dict(zip(values.tolist(), counts.tolist()))
        assert packing.plan_packing(lengths, 1024).sequences <= most * (values @ counts) / 1024
    assert packing.plan_packing({600: 50, 424: 50}, 1024).sequences == 50


def test_ids_are_the_tokenizers_own(vocabulary):
    plain = tokenizers.Tokenizer.from_str(vocabulary.decode())

    @settings(max_examples=1000, deadline=None)
    @given(st.text(max_size=40))
    def check(text):
        for text in (text, f"it's  {text}\n<|endoftext|> {text}"):
            ids = tokens.byte_level(vocabulary).ids(text, special=True)
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids

    check()


def test_best_filling_is_best():
    rng = np.random.default_rng(9)
    for _ in range(300):
        capacity = int(rng.integers(5, 40))
        sizes = np.unique(rng.integers(max(1, capacity // 5), capacity + 1, 5))
        prices = rng.random(len(sizes)) * (rng.random(len(sizes)) < 0.8)
        worth = [0.0] * (capacity + 1)
        for c in range(1, capacity + 1):
            worth[c] = max([worth[c - 1], *(worth[c - s] + p for s, p in zip(sizes, prices) if s <= c)])
        filling = packing.best_filling(sizes, prices, capacity)
        assert filling @ sizes <= capacity and abs(filling @ prices - worth[capacity]) < 1e-9


def test_ids_around_very_long_white_space(vocabulary):
    plain = tokenizers.Tokenizer.from_str(vocabulary.decode())
    for text in (" " * 1_200_000 + "b", "a" + "\n" * 1_200_000 + "<|endoftext|> b"):
        assert tokens.byte_level(vocabulary).ids(text, special=True).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packed_documents_come_back(spark, vocabulary):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["river", "stone", "meadow.", "é"], k=rng.choice([0, 3, 40, 300, 900]))) for _ in range(200)]
    texts += [None, "", "word " * 50_000] + ["copy of one text"] * 60
    docs = spark.createDataFrame([(k if k % 9 else None, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, part int")
    pieces = packing.token_pieces(docs, vocabulary, capacity=256, with_ids=True)
    packed = packing.pack(pieces.selectExpr("*", "7 AS part", "8 AS rank"), 256)
    assert {(r.part, r.rank) for r in packed.select("part", "rank").distinct().collect()} == {(7, 8)}
    rows = packed.collect()
    places = {}
    for r in rows:
        assert crc32(np.array(r.ids, "<u4")) == r.ids_crc32 and len(r.ids) == r.length
        assert r.length == 256 or r.piece == 0
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for found in places.values():
        gapless(found, 256)
    encoder = tokens.byte_level(vocabulary)
    whole = Counter(len(encoder.ids(text or "")) + 1 for text in texts)
    assert sum(n * k for n, k in whole.items()) == sum(r.length for r in rows)
    by_doc = {}
    for r in sorted((r for r in rows if r.doc_id is not None), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, []))
        by_doc[r.doc_id] += r.ids
    for k, text in enumerate(texts):
        if k % 9:
            assert by_doc[k] == encoder.ids(text or "").tolist() + [2]
    made = {r.sequence_id: r for r in packing.token_sequences(packed).collect()}
    for r in rows:
        assert made[r.sequence_id].ids[r.offset:r.offset + r.length] == r.ids


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, vocabulary)).count() == 0
