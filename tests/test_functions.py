"""Column expressions: CSV fields, number text, tag normalisation, titles and
UTC calendar parts."""

from __future__ import annotations

import datetime
import unicodedata

from cinemetric.functions.dates import utc_day, utc_day_start, utc_year
from cinemetric.functions.genres import genre_set, job_genre_tokens
from cinemetric.functions.text import csv_values, double_text, normalize_tag
from cinemetric.functions.titles import clean_title, release_year
from cinemetric.operators.usertags import user_tag_genome_gap


def test_csv_values(spark):
    rows = ['a,b,c', '1,"x, y",3', '"say ""hi""",,', '', 'tail,']
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r.f for r in df.select(csv_values("line").alias("f")).collect()]
    assert got == [["a", "b", "c"], ["1", "x, y", "3"], ['say "hi"', None, None], [None],
                   ["tail", None]]


def test_double_text_matches_saved_layout(spark):
    df = spark.createDataFrame([(4.0,), (3.6875,), (2.5e-4,), (1e7,), (0.001,)], "x double")
    assert [r.t for r in df.select(double_text("x").alias("t")).collect()] == \
        ["4.0", "3.6875", "2.5E-4", "1.0E7", "0.001"]


def test_normalize_tag_laws(spark):
    composed = unicodedata.normalize("NFC", "Café")
    decomposed = unicodedata.normalize("NFD", "Café")
    rows = [(composed,), (decomposed,), ("  CAFÉ  ",), ("café",), ("a \t  b",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "tag string")
    got = [r.k for r in df.select(normalize_tag("tag").alias("k")).collect()]
    assert got == ["café", "café", "café", "café", "a b", None, None]


def test_titles(spark):
    rows = [("Heat (1995)",), ("  Heat (1995)  ",), ("No Year",), ("Odd (19x5)",),
            ("Two (1990) (2001)",), (None,)]
    df = spark.createDataFrame(rows, "title string")
    got = [(r.c, r.y) for r in df.select(clean_title("title").alias("c"),
                                         release_year("title").alias("y")).collect()]
    assert got == [("Heat", 1995), ("Heat", 1995), ("No Year", None), ("Odd (19x5)", None),
                   ("Two (1990)", 2001), (None, None)]


def test_genre_readings(spark):
    rows = [("A|B|A",), ("A||B|",), ("",), ("|",), (None,), ("drama|Drama",)]
    df = spark.createDataFrame(rows, "g string")
    got = [(r.j, r.s) for r in df.select(job_genre_tokens("g").alias("j"),
                                         genre_set("g").alias("s")).collect()]
    assert got == [(["A", "B", "A"], ["A", "B"]), (["A", "", "B"], ["A", "B"]), ([], []),
                   ([], []), (["null"], None), (["drama", "Drama"], ["drama", "Drama"])]


def test_utc_parts(spark):
    df = spark.createDataFrame([(0,), (86399,), (86400,), (1262304000,), (-1,)], "ts long")
    got = [(r.d, r.s, r.y) for r in df.select(utc_day("ts").alias("d"), utc_day_start("ts").alias("s"),
                                              utc_year("ts").alias("y")).collect()]
    assert got == [(datetime.date(1970, 1, 1), 0, 1970), (datetime.date(1970, 1, 1), 0, 1970),
                   (datetime.date(1970, 1, 2), 86400, 1970),
                   (datetime.date(2010, 1, 1), 1262304000, 2010),
                   (datetime.date(1969, 12, 31), -86400, 1969)]


def test_user_tag_gap_excludes_dictionary_names(spark):
    # Invented user tags and dictionary names.
    tags = spark.createDataFrame([(1, 1, "Dark  Comedy", 0), (2, 1, "dark comedy", 0),
                                  (3, 2, "Twist", 0), (3, 2, None, 0), (4, 3, "twist ", 0)],
                                 "user_id long, movie_id long, tag string, ts long")
    names = spark.createDataFrame([(1, "TWIST"), (2, None)], "tag_id long, tag string")
    got = sorted(tuple(r) for r in user_tag_genome_gap(tags, names).collect())
    assert got == [("dark comedy", 2, 2)]


def test_csv_values_keep_empty_fields_as_missing(spark):
    rows = [",", ",5,0.5", ",,", '"",x', "a"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r.f for r in df.select(csv_values("line").alias("f")).collect()]
    assert got == [[None, None], [None, "5", "0.5"], [None, None, None], [None, "x"], ["a"]]


def test_csv_fields_by_hand(spark):
    from cinemetric.functions.text import csv_values
    long = "x, " * 40_000
    cases = {'5,say "hi, you" now': ["5", 'say "hi, you" now'], '"a"b,c': ['"a"b', "c"],
             f'1,"{long}",z': ["1", long, "z"], '1,"say ""yes, no""",': ["1", 'say "yes, no"', None],
             '7,"never closed, at all': ["7", '"never closed, at all'], ",": [None, None]}
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    assert {r.line: r.v for r in rows.select("line", csv_values("line").alias("v")).collect()} == cases
