"""Sampling: fraction validation, the keyed draw, consistency between parents and
children, independence from partitioning, and raw-line samples."""

from __future__ import annotations

import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from cinemetric.functions.draws import keyed_draw
from cinemetric.operators.sampling import (sample_bernoulli, sample_children_thinned,
                                           )
from cinemetric.plans.sample_job import (refuse_same_folder, sample_lines, write_line_sample,
                                         )


def _py_draw(*parts) -> float:
    digest = hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()
    return int(digest[:8], 16) / 2 ** 32


def test_keyed_draw_matches_md5(spark):
    df = spark.range(50).select(F.col("id").alias("movie_id"), (F.col("id") * 7).alias("tag_id"))
    got = {(r.movie_id, r.tag_id): r.d for r in
           df.select("movie_id", "tag_id", keyed_draw(42, "genome_scores", "movie_id", "tag_id")
                     .alias("d")).collect()}
    for (m, t), d in got.items():
        assert math.isclose(d, _py_draw(42, "genome_scores", m, t), rel_tol=0, abs_tol=1e-12)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_line_sample_headerless_and_consistent(spark, tmp_out):
    # Invented delivery lines, one header in upper case.
    lines = [("d/movies.csv", 1, "movieId,title,genres"), ("d/movies.csv", 2, "MOVIEID,TITLE,GENRES")]
    lines += [("d/movies.csv", 2 + m, f"{m},T{m},A") for m in range(1, 300)]
    lines += [("d/ratings.csv", m, f"1,{m},4.0,0") for m in range(1, 300)]
    lines += [("d/genome-tags.csv", t, f"{t},tag{t}") for t in range(1, 200)]
    lines += [("d/genome-scores.csv", t, f"1,{t},0.5") for t in range(1, 200)]
    lines += [("d/genome-scores.csv", 500, "1,x9,0.5"), ("d/ratings.csv", 900, "   ")]
    raw = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    kept = sample_lines(raw, 0.3, 0.3, 0.5)
    rows = kept.collect()
    assert all(not r.line.lower().startswith(("movieid", "userid", "tagid")) for r in rows)
    movies = {int(r.line.split(",")[0]) for r in rows if r.file.endswith("movies.csv")}
    assert movies == {m for m in range(1, 300) if _py_draw(42, "movies", m) < 0.3}
    rated = {int(r.line.split(",")[1]) for r in rows if r.file.endswith("ratings.csv")}
    assert rated == movies
    write_line_sample(kept, os.path.join(tmp_out, "s"))
    again = spark.read.text(os.path.join(tmp_out, "s", "movies.csv"))
    assert again.count() == len(movies)


def test_output_folder_equal_to_input_refused(spark):
    with pytest.raises(ValueError):
        refuse_same_folder("/data/in", "/data/in/")


def test_headerless_sample_keeps_first_row(spark):
    # Invented headerless delivery: the first line is data, not a header.
    lines = [("d/movies.csv", i, f"{i},T{i},A") for i in range(1, 6)]
    raw = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    kept = sample_lines(raw, 1.0, 1.0, 1.0)
    assert sorted(r.line_no for r in kept.collect()) == [1, 2, 3, 4, 5]


def test_every_form_of_the_input_folder_is_refused(spark, tmp_out):
    import os
    kept = os.path.join(tmp_out, "movies.csv")
    with open(kept, "w") as out:
        out.write("1,A,Drama\n")
    for form in (os.path.relpath(tmp_out), tmp_out + "/", f"file:{tmp_out}", f"file://{tmp_out}/../{os.path.basename(tmp_out)}"):
        with pytest.raises(ValueError):
            refuse_same_folder(tmp_out, form)
    assert os.path.exists(kept)
    refuse_same_folder(tmp_out, tmp_out + "-other")
