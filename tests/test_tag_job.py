"""Tag job: golden tab-separated text on an invented dictionary and score matrix,
and the routing and validity edge cases of delivered tag and score lines."""

from __future__ import annotations

import os

import pytest

from cinemetric.operators.tags import tag_relevance
from cinemetric.plans.files_job import run_tag_job_on_files
from cinemetric.plans.tag_job import TAG_RESULT_DIR
from cinemetric.sources.delimited import split_genome_lines

from .test_genre_job import _read_lines, _write

# Invented tag dictionary and scores.
TAGS_CSV = [
    "tagId,tag",
    "1,404",
    "2,1880s",
    "3,24/7",
    "4,based on:radio play",
    "10,never scored",
]

SCORES_CSV = [
    "movieId,tagId,relevance",
    "1,1,0.25",
    "2,1,0.5",
    "1,2,0.125",
    "2,2,-0.5",
    "1,3,1.0",
    "1,4,0.0625",
    "2,4,.5",
    "1,20,0.75",
]

EXPECTED = [
    "1\t404\t0.75",
    "10\tnever scored\t",
    "2\t1880s\t0.125",
    "20\t0.75",
    "3\t24/7\t1.0",
    "4\tbased on:radio play\t0.0625",
]


@pytest.mark.parametrize("with_header", [True, False])
def test_golden_text(spark, tmp_out, with_header):
    tags = TAGS_CSV if with_header else TAGS_CSV[1:]
    scores = SCORES_CSV if with_header else SCORES_CSV[1:]
    tpath = _write(os.path.join(tmp_out, "genome-tags.csv"), tags)
    spath = _write(os.path.join(tmp_out, "genome-scores.csv"), scores)
    out = os.path.join(tmp_out, "out")
    run_tag_job_on_files(spark, [tpath, spath], out)
    assert _read_lines(os.path.join(out, TAG_RESULT_DIR)) == EXPECTED


def _parse(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    tags, scores = split_genome_lines(df)
    return sorted(tuple(r) for r in tags.collect()), sorted(tuple(r) for r in scores.collect())


def test_names_that_look_like_numbers_stay_names(spark):
    tags, scores = _parse(spark, ["5,7", "6,3.14", "8,20-20", "9,!!!"])
    assert tags == [(5, "7"), (6, "3.14"), (8, "20-20"), (9, "!!!")]
    assert scores == []


def test_exponent_score_is_summed(spark):
    _, scores = _parse(spark, ["1,5,2.5E-4"])
    assert scores == [(5, 2.5e-4)]


def test_quoted_name_with_comma_is_a_tag(spark):
    tags, _ = _parse(spark, ['5,"slow, quiet"', '6,"say ""hi"""'])
    assert tags == [(5, "slow, quiet"), (6, 'say "hi"')]


def test_trailing_empty_score_dropped(spark):
    tags, scores = _parse(spark, ["1,25,", "1,26,NaN", "1,27,1-2", "1,x9,0.5", "1,28,0.5,extra"])
    assert tags == [] and scores == []


def test_empty_name_is_null(spark):
    tags, _ = _parse(spark, ["5,"])
    assert tags == [(5, None)]


def test_header_in_any_case_dropped(spark):
    tags, scores = _parse(spark, ["TAGID,TAG", "movieId,tagId,relevance", "1,2,0.5"])
    assert tags == [] and scores == [(2, 0.5)]
