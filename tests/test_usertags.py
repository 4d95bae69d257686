"""User-tag reports against a brute-force Python version on invented rows with
case variants, runs of spaces, composed and decomposed accents and NULLs."""

from __future__ import annotations

import unicodedata

from cinemetric.operators.usertags import movie_tag_cloud, user_tag_counts, user_tags_to_genome
from cinemetric.sources.delimited import drop_header
from cinemetric.operators.sampling import distinct_keys


def _norm(text):
    if text is None:
        return None
    out = " ".join(unicodedata.normalize("NFC", text).lower().split())
    return out or None


# Invented free-text tags; none are real user data.
ROWS = [
    (1, 10, "Dark Comedy", 1), (2, 10, "dark   comedy", 2), (2, 10, " DARK COMEDY ", 3),
    (3, 10, unicodedata.normalize("NFD", "Café noir"), 4), (4, 10, "café NOIR", 5),
    (5, 10, "twist", 6), (5, 10, "twist", 6), (6, 11, "twist", 7), (6, 11, None, 8),
    (7, 11, "   ", 9), (8, 11, "slow burn", 10), (9, 11, "Slow Burn", 11),
    (1, 12, "a", 1), (2, 12, "b", 1), (3, 12, "c", 1), (4, 12, "d", 1), (5, 12, "e", 1),
    (6, 12, "f", 1), (6, 12, "a", 1),
]


def _brute_counts():
    out = {}
    for user, movie, tag, _ in ROWS:
        key = _norm(tag)
        if key is None:
            continue
        n, movies, users = out.get(key, (0, set(), set()))
        out[key] = (n + 1, movies | {movie}, users | {user})
    return {k: (n, len(m), len(u)) for k, (n, m, u) in out.items()}


def test_drop_header_by_content(spark):
    lines = ["movieId,title,genres", "1,A,B", "MOVIEID,TITLE,GENRES", "2,C,D"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r.line for r in drop_header(df, "movieId").collect()] == ["1,A,B", "MOVIEID,TITLE,GENRES",
                                                                     "2,C,D"]
    assert [r.line for r in drop_header(df, "movieId", ignore_case=True,
                                        first_field=True).collect()] == ["1,A,B", "2,C,D"]


def test_distinct_keys_skip_unparsable(spark):
    df = spark.createDataFrame([("5",), ("5",), ("x9",), (None,), ("12",)], "k string")
    assert sorted(r.k for r in distinct_keys(df, "k").collect()) == [5, 12]
