"""The command line runs the jobs over a folder of delivered files."""

from __future__ import annotations

import os

import pytest

from cinemetric import cli

from .test_genre_job import (EXPECTED_GENRES, EXPECTED_MOVIE_STATS, MOVIES_CSV, RATINGS_CSV,
                             _read_lines, _write)
from .test_tag_job import EXPECTED, SCORES_CSV, TAGS_CSV


def _inputs(folder):
    os.makedirs(folder)
    _write(os.path.join(folder, "movies.csv"), MOVIES_CSV)
    _write(os.path.join(folder, "ratings.csv"), RATINGS_CSV)
    _write(os.path.join(folder, "genome-tags.csv"), TAGS_CSV)
    _write(os.path.join(folder, "genome-scores.csv"), SCORES_CSV)
    return folder


def test_all_task(spark, tmp_out):
    in_dir = _inputs(os.path.join(tmp_out, "in"))
    out = os.path.join(tmp_out, "out")
    assert cli.main(["all", in_dir, out]) == 0
    assert _read_lines(os.path.join(out, "genre_join_rating")) == EXPECTED_MOVIE_STATS
    assert _read_lines(os.path.join(out, "genre_rating")) == EXPECTED_GENRES
    assert _read_lines(os.path.join(out, "tags_genome")) == EXPECTED


def test_sample_task_refuses_own_input(spark, tmp_out):
    in_dir = _inputs(os.path.join(tmp_out, "in"))
    with pytest.raises(ValueError):
        cli.main(["sample", in_dir, in_dir])
    cli.main(["sample", in_dir, os.path.join(tmp_out, "s")])
    assert os.path.isdir(os.path.join(tmp_out, "s", "movies.csv"))


def test_unknown_task(tmp_out):
    with pytest.raises(SystemExit):
        cli.main(["nope", tmp_out, tmp_out])


def test_all_stops_when_genre_job_fails(spark, tmp_out):
    in_dir = _inputs(os.path.join(tmp_out, "in"))
    _write(os.path.join(in_dir, "movies.csv"), ["x,Broken,Drama"])
    out = os.path.join(tmp_out, "out")
    with pytest.raises(Exception):
        cli.main(["all", in_dir, out])
    assert not os.path.exists(os.path.join(out, "tags_genome"))
