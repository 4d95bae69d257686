"""Toxicity scores on held-out documents and on odd rows."""

from __future__ import annotations

import os

from cinemetric.llm import toxicity
from cinemetric.sources.tables import read_table


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = toxicity.toxicity_scores(spark, folder).filter("held_out")
    rows = scores.join(read_table(spark, folder, "labels"), "doc_id").select("score", "predicted", "toxic").collect()
    toxic = sum(r.toxic for r in rows)
    caught = sum(r.predicted for r in rows if r.toxic)
    wrong = sum(r.predicted for r in rows if not r.toxic)
    assert all(0 <= r.score <= 1 for r in rows)
    assert caught >= 0.9 * toxic and wrong <= 0.02 * len(rows)


def test_features_see_disguise_and_address():
    # Mild insults, made up for the test.
    lexicon = frozenset({"clown"})
    plain = toxicity.features("you are a clown", lexicon, frozenset())
    assert plain[0] == 0.25 and plain[3] == 0.25
    assert toxicity.features("such a cl0wn", lexicon, frozenset())[2] > 0
    assert toxicity.features(None, lexicon, frozenset()) == (0.0,) * len(toxicity.FEATURES)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1.0), (1, "", 2.0), (1, "", 2.0), (2, "word " * 50_000, None)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    rows = toxicity.fit(docs, labels).score(docs).collect()
    assert len(rows) == 4 and all(r.score == 0 for r in rows)
    assert toxicity.fit(docs.limit(0), labels.limit(0)).score(docs.limit(0)).count() == 0
