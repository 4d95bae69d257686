"""Stages of the corpus pipeline on odd rows: NULLs, repeated rows and ids, extra columns, empty tables."""

from __future__ import annotations

import random

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int"


def tables(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(40)
    # "vile" and "scum" stand for the insults of toxic texts, made up for the test.
    insult = lambda: " ".join(w for pair in zip(rng.choices(words, k=30), ["you vile", "scum!!"] * 15) for w in pair)
    rows = [(k, insult() if k % 4 == 0 else prose(60)) for k in range(300)]
    labels = [(k, 1, int(k % 4 == 0)) for k in range(300)]
    copy = prose(80)
    rows += [(400, copy), (401, copy), (401, copy), (402, prose(70)), (402, prose(70)), (None, copy), (403, f"{prose(9)} {item} {prose(9)}"),
             (404, None), (405, "")]
    docs = spark.createDataFrame([(k, t, None if k == 402 else "en", rng.choice(["a", "b", None]), len(t or ""), 5) for k, t in rows], SCHEMA)
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return docs, str(tmp_path), copy


def test_stages_keep_their_rules(spark, tmp_path):
    docs, folder, copy = tables(spark, tmp_path)
    stages = dict(cp.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    ids = {r.doc_id for r in clean.collect()}
    assert clean.columns == docs.columns and {400, 401, 402, 403, 404, 405} <= ids
    assert len(ids & set(range(0, 300, 4))) <= 4 and len(ids & set(range(300))) >= 215
    single = stages["near-duplicates"](spark, docs, folder)
    rows = single.collect()
    assert single.columns == docs.columns and [r.doc_id for r in rows if r.text == copy] == [400]
    assert sum(r.doc_id == 402 for r in rows) == 2 and [r.doc_id for r in rows if not r.text] == [404]
    fresh = stages["benchmark decontamination"](spark, docs, folder)
    assert fresh.columns == docs.columns and {r.doc_id for r in docs.collect()} - {r.doc_id for r in fresh.collect()} == {403}
    mixed = stages["mixing"](spark, single, folder)
    assert mixed.columns == docs.columns and all(r.n_chars == len(r.text) and r.part == 5 for r in mixed.collect())
    placed = stages["sharding"](spark, docs, folder).collect()
    assert len(placed) == docs.count() and {r.part for r in placed} == {5}
    for name, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
