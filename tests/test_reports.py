"""Report and job queries against equivalent SQL run in DuckDB, over the sf0.01
tables and the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cinemetric.plans import (genre_job,
                               tag_job)

from .conftest import duck_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck_views(folder)


def _parse_genre_line(line):
    genre, rest = line.rsplit(":", 1)
    avg, n_movies, n_ratings = rest.split(",")
    return genre, float(avg), int(n_movies), int(n_ratings)


def test_genre_rating_lines(spark, folder, con):
    got = [r.line for r in genre_job.genre_rating_lines(spark, folder).orderBy("line_no").collect()]
    want = sorted(con.execute(genre_job.GENRE_RATINGS_SQL).fetchall(),
                  key=lambda r: r[0].encode("utf-8"))
    assert len(got) == len(want)
    for line, (genre, avg, n_movies, n_ratings) in zip(got, want):
        g, a, m, n = _parse_genre_line(line)
        assert (g, m, n) == (genre, n_movies, n_ratings)
        assert abs(a - avg) <= 1e-9 * abs(avg)
        assert "." in line.rsplit(":", 1)[1].split(",")[0]


def test_tag_relevance_lines(spark, folder, con):
    got = [r.line for r in tag_job.tag_relevance_lines(spark, folder).orderBy("line_no").collect()]
    want = sorted(con.execute(tag_job.TAG_RELEVANCE_SQL).fetchall(), key=lambda r: str(r[0]))
    assert len(got) == len(want)
    for line, (tag_id, tag, total) in zip(got, want):
        fields = line.split("\t")
        assert fields[0] == str(tag_id)
        if tag is None:
            assert len(fields) == 2
        else:
            assert "\t".join(fields[1:-1]) == tag
        if total is None:
            assert fields[-1] == ""
        else:
            assert abs(float(fields[-1]) - total) <= 1e-9 * max(1.0, abs(total))
