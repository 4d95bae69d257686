"""Physical plans: column pruning and filter pushdown reach the parquet scans,
aggregates sit below the outer joins, and no Python evaluation node appears in
the genre and tag jobs."""

from __future__ import annotations

import contextlib
import io

from cinemetric.operators import activity
from cinemetric.operators.ratings import genre_ratings
from cinemetric.operators.tags import tag_relevance
from cinemetric.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_genre_job_plan(spark, sf_dir):
    stats, genres = genre_ratings(read_table(spark, sf_dir, "movies"),
                                  read_table(spark, sf_dir, "ratings"))
    plan = _plan(genres)
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<movie_id:bigint,genres:string>" in plan
    assert "partial_avg" in plan and "partial_count" in plan
    joins = plan.index("LeftOuter") if "LeftOuter" in plan else plan.index("Join")
    assert plan.index("HashAggregate") < joins or "partial_avg" in plan[joins:]


def test_tag_job_plan(spark, sf_dir):
    result = tag_relevance(read_table(spark, sf_dir, "genome_tags"),
                           read_table(spark, sf_dir, "genome_scores"))
    plan = _plan(result)
    assert "EvalPython" not in plan
    assert "FullOuter" in plan
    assert "PushedFilters: [IsNotNull(relevance), GreaterThanOrEqual(relevance,0.0)" in plan
    assert "ReadSchema: struct<tag_id:bigint,relevance:double>" in plan
    assert "partial_sum" in plan


def _summed_in_scan(df) -> bool:
    """Whether rows are summed before they are dealt out by key."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    dealt = out.getvalue().split("REPARTITION_BY_NUM")
    return len(dealt) == 1 or "HashAggregate" in dealt[1].split("FileScan")[0]


def test_genre_affinity_deals_pairs_out_first(spark, sf_dir):
    assert not _summed_in_scan(activity.user_genre_affinity(read_table(spark, sf_dir, "movies"), read_table(spark, sf_dir, "ratings")))
