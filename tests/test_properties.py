"""Property checks of the column expressions against plain Python versions of
the same rules, on generated strings with pipes, quotes, commas and spaces."""

from __future__ import annotations

import csv
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinemetric.functions.genres import genre_set, job_genre_tokens
from cinemetric.functions.text import csv_values
from cinemetric.operators.windows import movie_running_average
from cinemetric.sources.delimited import split_genome_lines
from cinemetric.sources.ingest import classify_lines

GENRE_TEXT = st.one_of(st.none(), st.text(alphabet="ab|D ", max_size=12))
FIELD = st.text(alphabet='ab ,"x', max_size=6)


def _job_tokens(text):
    text = "null" if text is None else text
    text = text.rstrip("|")
    return [] if text == "" else text.split("|")


def _genre_set(text):
    if text is None:
        return None
    out = []
    for token in text.split("|"):
        if token and token not in out:
            out.append(token)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(GENRE_TEXT, min_size=1, max_size=30))
def test_genre_readings_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [(r.j, r.s) for r in df.select(job_genre_tokens("g").alias("j"),
                                         genre_set("g").alias("s")).collect()]
    assert got == [(_job_tokens(v), _genre_set(v)) for v in values]


def _csv_line(fields):
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(FIELD, min_size=2, max_size=4), min_size=1, max_size=20))
def test_csv_fields_round_trip(spark, rows):
    lines = [_csv_line(r) for r in rows]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(csv_values("line").alias("f")).collect()]
    assert got == [[v if v != "" else None for v in r] for r in rows]


EVENTS = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(0, 20000)),
                  min_size=1, max_size=40)


RATING_FIELD = st.sampled_from(["1", "42", "-3", "4.5", "4", ".5", "x", "", "1e3", " 2", "NaN"])


def _python_status(line):
    if line.strip() == "":
        return "blank"
    fields = next(csv.reader([line]))
    values = [f if f != "" else None for f in fields]
    if values and values[0] is not None and values[0].lower() == "userid":
        return "header"

    def integer(v):
        return v is not None and re.fullmatch(r"[+-]?[0-9]+", v) is not None

    def decimal(v):
        return v is not None and re.fullmatch(
            r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", v) is not None
    ok = (len(values) == 4 and integer(values[0]) and integer(values[1])
          and integer(values[3]) and decimal(values[2]))
    return "loaded" if ok else "rejected"


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(RATING_FIELD, min_size=1, max_size=5), min_size=1, max_size=25))
def test_rating_line_status_matches_python(spark, rows):
    lines = [",".join(r) for r in rows] + ["userId,movieId,rating,timestamp", "   "]
    raw = spark.createDataFrame([(i, "d/ratings.csv", i + 1, x) for i, x in enumerate(lines)],
                                "line_id long, file string, line_no long, line string")
    got = [r.status for r in classify_lines(raw).orderBy("line_id").collect()]
    assert got == [_python_status(x) for x in lines]


GENOME_FIELD = st.sampled_from(["1", "7", "x9", "", "0.5", ".5", "-0.5", "2.5E-4", "NaN",
                                "a b", "slow, quiet", 'say "hi"', "tagId"])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.lists(GENOME_FIELD, min_size=1, max_size=4), min_size=1, max_size=25))
def test_genome_routing_matches_python(spark, rows):
    lines = [_csv_line(r) for r in rows]
    tags, scores = split_genome_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    want_tags, want_scores = [], []
    for r in rows:
        values = [v if v != "" else None for v in r]
        if len(values) == 2 and values[0] and re.fullmatch(r"[0-9]+", values[0]):
            want_tags.append((int(values[0]), values[1]))
        if (len(values) == 3 and values[1] and re.fullmatch(r"[0-9]+", values[1]) and values[2]
                and re.fullmatch(r"[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?", values[2])):
            want_scores.append((int(values[1]), float(values[2])))
    assert sorted(tuple(r) for r in tags.collect()) == sorted(want_tags)
    assert sorted(tuple(r) for r in scores.collect()) == sorted(want_scores)
