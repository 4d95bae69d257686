"""Text statistics against plain Python, and learned rules on held-out rows."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from cinemetric.llm import decision_list
from cinemetric.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for k in range(len(words) - 2):
        windows.setdefault(tuple(words[k:k + 3]), []).append(k)
    inside = {k + d for places in windows.values() if len(places) > 1 for k in places for d in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_statistics_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n ", "a", "a b", "a a a", "a a a a", "x y z x y z", "é b\x0bc\x85d # | <", "l\nl\n\nl \nl",
             "a b " * 30_000]
    texts += ["".join(rng.choice(["a", "b", "cc", "É", "#"]) + rng.choice([" ", "\n", "\t ", "  "])
                      for _ in range(rng.choice([3, 20, 200]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
             for r in decision_list.statistics(docs).collect()}
    assert found == {i: plain_statistics(t) for i, t in enumerate(texts)}
    assert {r.words for r in decision_list.statistics(docs).select("words").collect()} == {"w"}


def test_rules_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = decision_list.fit(docs, labels.filter("doc_id % 3 <> 0"))
    assert learned.rules
    rows = decision_list.judge(docs.join(labels, "doc_id").filter("doc_id % 3 = 0"), learned) \
        .groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = dict(map(tuple, rows))
    assert kept[1] > 0.85 and kept[0] < 0.3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (None, "a " * 60)], "doc_id long, text string")
    learned = decision_list.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert learned.rules == []
    assert sorted(r.kept for r in decision_list.judge(docs, learned).collect()) == [False, False]
    assert decision_list.judge(docs.limit(0), learned).count() == 0
