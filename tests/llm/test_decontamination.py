"""Leaked benchmark items, whole and paraphrased, among clean documents."""

from __future__ import annotations

import random

from cinemetric.llm import decontamination as dc


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        ahead = 0
        for k, y in enumerate(b, 1):
            ahead, row[k] = row[k], ahead + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(500):
        a, b = (rng.choices([b"a", b"b", b"c"], k=rng.randrange(1, 12)) for _ in range(2))
        assert dc.common_subsequence(a, b) == plain_common(a, b)


def test_finds_leaks_and_paraphrases_only(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(4000)] + ["the", "of", "and", "is"] * 400
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(rng.choice([12, 20, 40, 70, 130])) for _ in range(60)]
    rows, truth = [], set()
    for k in range(300):
        words = prose(rng.choice([10, 60, 700]))
        if k % 3 == 0:
            item = rng.randrange(60)
            leak = list(items[item])
            if k % 2:
                for at in rng.sample(range(len(leak)), len(leak) // 10):
                    leak[at] = rng.choice(vocabulary)
            at = rng.randrange(len(words))
            words[at:at] = leak
            truth.add((k, item))
        rows.append((k, " ".join(words).capitalize(), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(99, None), (98, "")],
                                      "item_id long, text string")
    retriever = dc.build(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, retriever).collect()} == truth
    assert dc.without_leaks(docs, retriever).count() == len(rows) - len({k for k, _ in truth})
    empty = dc.build(docs.limit(0), benchmark.limit(0))
    assert dc.find_leaks(docs, empty).count() == 0


def test_finds_copies_of_any_item_of_a_large_benchmark(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(4000)] + ["the", "of", "and", "is"] * 400
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(rng.choice([3, 15, 30, 60])) for _ in range(3000)]
    leaks = rng.sample(range(3000), 150)
    docs = spark.createDataFrame([(k, " ".join(prose(90) + items[item] + prose(90))) for k, item in enumerate(leaks)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, dc.build(docs, benchmark)).collect()}
    assert set(enumerate(leaks)) <= found


def test_finds_most_paraphrases_with_a_large_benchmark(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(4000)] + ["the", "of", "and", "is"] * 400
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(rng.choice([20, 40, 90])) for _ in range(1000)]
    leaks, rows = rng.sample(range(1000), 200), []
    for k, item in enumerate(leaks):
        words = list(items[item])
        for at in rng.sample(range(len(words)), len(words) * 15 // 100):
            words[at] = rng.choice(vocabulary)
        rows.append((k, " ".join(prose(rng.choice([0, 200])) + words + prose(150))))
    docs = spark.createDataFrame(rows + [(k, None) for k in range(200, 220)] + [(220, "word " * 300_000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, dc.build(docs, benchmark)).collect()}
    assert len(found & set(enumerate(leaks))) >= 190 and found <= set(enumerate(leaks))
