"""Genre job: golden text on a small invented catalogue, with and without header
rows, and one test per parsing and semantics edge case."""

from __future__ import annotations

import os

import pytest

from cinemetric.operators.ratings import genre_ratings
from cinemetric.plans.files_job import run_genre_job_on_files
from cinemetric.plans.genre_job import GENRE_RATING_DIR, MOVIE_STATS_DIR

# Invented catalogue and ratings; the titles are made up for the test.
MOVIES_CSV = [
    "movieId,title,genres",
    "1,Paper Harbor (1999),Comedy|Drama",
    '2,"Long Tide, The (2004)",Drama',
    "3,Café Étoile (2011),(no genres listed)",
    "4,Never Rated (1987),Horror",
    '10,"Say ""When"", Please (2015)",Comedy|Sci-Fi',
]

RATINGS_CSV = [
    "userId,movieId,rating,timestamp",
    "1,1,4.0,1000000000",
    "2,1,5.0,1000000060",
    "3,1,3.0,1000000120",
    "1,2,2.0,1000000180",
    "2,3,0.5,1000000240",
    "1,10,3.5,1000000300",
    "1,10,4.5,1000000360",
    "3,98,1.0,1000000420",
    "3,99,2.0,1000000480",
    "4,99,3.0,1000000540",
]

EXPECTED_MOVIE_STATS = [
    "1:4.0,3,Comedy|Drama",
    "2:2.0,1,Drama",
    "3:0.5,1,(no genres listed)",
    "10:4.0,2,Comedy|Sci-Fi",
    "98:1.0,1,null",
    "99:2.5,2,null",
]

EXPECTED_GENRES = [
    "(no genres listed):0.5,1,1",
    "Comedy:4.0,2,5",
    "Drama:3.0,2,4",
    "Sci-Fi:4.0,1,2",
    "null:1.75,2,3",
]


def _write(path: str, lines: list[str]) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def _read_lines(folder: str) -> list[str]:
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    out = []
    for part in parts:
        with open(os.path.join(folder, part), encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh if line.strip() != "")
    return out


@pytest.mark.parametrize("with_header", [True, False])
def test_golden_text(spark, tmp_out, with_header):
    movies = MOVIES_CSV if with_header else MOVIES_CSV[1:]
    ratings = RATINGS_CSV if with_header else RATINGS_CSV[1:]
    mpath = _write(os.path.join(tmp_out, "movies.csv"), movies)
    rpath = _write(os.path.join(tmp_out, "ratings.csv"), ratings)
    out = os.path.join(tmp_out, "out")
    run_genre_job_on_files(spark, mpath, rpath, out)
    assert _read_lines(os.path.join(out, MOVIE_STATS_DIR)) == EXPECTED_MOVIE_STATS
    assert _read_lines(os.path.join(out, GENRE_RATING_DIR)) == EXPECTED_GENRES


def test_rerun_replaces_only_own_results(spark, tmp_out):
    mpath = _write(os.path.join(tmp_out, "movies.csv"), MOVIES_CSV)
    rpath = _write(os.path.join(tmp_out, "ratings.csv"), RATINGS_CSV)
    out = os.path.join(tmp_out, "out")
    os.makedirs(os.path.join(out, "sibling"))
    _write(os.path.join(out, "sibling", "keep.txt"), ["untouched"])
    run_genre_job_on_files(spark, mpath, rpath, out)
    run_genre_job_on_files(spark, mpath, rpath, out)
    assert _read_lines(os.path.join(out, MOVIE_STATS_DIR)) == EXPECTED_MOVIE_STATS
    assert _read_lines(os.path.join(out, GENRE_RATING_DIR)) == EXPECTED_GENRES
    with open(os.path.join(out, "sibling", "keep.txt"), encoding="utf-8") as fh:
        assert fh.read().strip() == "untouched"


def test_malformed_movie_id_fails(spark, tmp_out):
    mpath = _write(os.path.join(tmp_out, "movies.csv"), ["x,T,Drama"])
    rpath = _write(os.path.join(tmp_out, "ratings.csv"), ["1,1,4.0,0"])
    with pytest.raises(Exception):
        run_genre_job_on_files(spark, mpath, rpath, os.path.join(tmp_out, "out"))


def test_non_numeric_rating_fails(spark, tmp_out):
    mpath = _write(os.path.join(tmp_out, "movies.csv"), ["7,T,Drama"])
    rpath = _write(os.path.join(tmp_out, "ratings.csv"), ["1,7,good,0"])
    with pytest.raises(Exception):
        run_genre_job_on_files(spark, mpath, rpath, os.path.join(tmp_out, "out"))


def test_blank_lines_skipped(spark, tmp_out):
    mpath = _write(os.path.join(tmp_out, "movies.csv"), ["7,T,Drama", "", "   "])
    rpath = _write(os.path.join(tmp_out, "ratings.csv"), ["", "1,7,4,0", "  "])
    out = os.path.join(tmp_out, "out")
    run_genre_job_on_files(spark, mpath, rpath, out)
    assert _read_lines(os.path.join(out, MOVIE_STATS_DIR)) == ["7:4.0,1,Drama"]


def test_missing_input_fails(spark, tmp_out):
    with pytest.raises(Exception):
        run_genre_job_on_files(spark, os.path.join(tmp_out, "absent.csv"),
                               os.path.join(tmp_out, "absent2.csv"), os.path.join(tmp_out, "o"))


def test_malformed_rating_movie_id_fails(spark, tmp_out):
    mpath = _write(os.path.join(tmp_out, "movies.csv"), ["7,T,Drama"])
    rpath = _write(os.path.join(tmp_out, "ratings.csv"), ["1,x,4.0,0"])
    with pytest.raises(Exception):
        run_genre_job_on_files(spark, mpath, rpath, os.path.join(tmp_out, "out"))


def test_rated_movie_with_empty_genre_field(spark, tmp_out):
    mpath = _write(os.path.join(tmp_out, "movies.csv"), ["7,T,"])
    rpath = _write(os.path.join(tmp_out, "ratings.csv"), ["1,7,4.0,0"])
    out = os.path.join(tmp_out, "out")
    run_genre_job_on_files(spark, mpath, rpath, out)
    assert _read_lines(os.path.join(out, MOVIE_STATS_DIR)) == ["7:4.0,1,"]
    assert _read_lines(os.path.join(out, GENRE_RATING_DIR)) == []
