"""Global line numbers follow the sort order across many partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cinemetric.operators.ordering import number_in_order, text_key, top_k_per_group


def test_numbers_follow_global_order(spark):
    rng = np.random.default_rng(5)
    keys = [int(x) for x in rng.choice(10 ** 6, size=5000, replace=False)]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(7)
    got = [(r.line_no, r.k) for r in number_in_order(df, [F.col("k")]).collect()]
    assert sorted(got) == list(enumerate(sorted(keys), start=1))


def test_text_order_puts_10_before_2(spark):
    df = spark.createDataFrame([(2,), (10,), (1,), (100,)], "tag_id bigint")
    got = [r.tag_id for r in number_in_order(df, [text_key("tag_id")]).orderBy("line_no").collect()]
    assert got == [1, 10, 100, 2]


def test_top_k_per_group_matches_full_ranking(spark):
    rng = np.random.default_rng(9)
    rows = [(int(g), int(i), int(rng.integers(0, 20))) for g in (0, 0, 0, 1, 2) for i in range(400)]
    rows = list({(g, i): (g, i, v) for g, i, v in rows}.values())
    df = spark.createDataFrame(rows, "g long, i long, v long")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("i")], 7,
                                                   salt_of=["i"], buckets=8)
                 .select("g", "rank", "i", "v").collect())
    want = []
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:7]
        want += [(g, n + 1, i, v) for n, (_, i, v) in enumerate(ordered)]
    assert got == sorted(want)
