"""Point-in-time features, the latest earlier rating, catalogue merges and exported files."""

from __future__ import annotations

import csv
import io
import random

import pytest

from cinemetric.operators import films, history
from cinemetric.plans import history_job
from cinemetric.sinks import delivery
from cinemetric.sources.delimited import scan_ratings
from tests.conftest import duck_views
from tests.helpers import assert_same

RATINGS = "user_id long, movie_id long, rating double, ts long"


@pytest.mark.parametrize("name", ["rating_training_features", "user_tag_sentiment", "merge_catalogue_delivery", "merge_duplicate_movies"])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    con, path = duck_views(f"{data_root}/{folder}"), f"{data_root}/{folder}"
    con.execute(f"CREATE VIEW redelivery_lines AS SELECT * FROM read_parquet('{path}/redelivery_lines.parquet')")
    assert_same(getattr(history_job, name)(spark, path), con, getattr(history_job, f"{name.upper()}_SQL"))


def test_features_match_plain_totals(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(4), rng.randrange(6), rng.randrange(1, 11) / 2, rng.choice([5, 6, 7, 10 ** 7, 2 * 10 ** 7])) for _ in range(150)]
    genres = {0: "A|B", 1: "B||B|C", 2: "", 3: None, 4: "C|A|B"}
    movies = spark.createDataFrame([(k, None, g) for k, g in genres.items()] + [(1, "x", "A")], "movie_id long, title string, genres string")
    sets = {k: {t for t in (g or "").split("|") if t} for k, g in genres.items()}

    def stats(values):
        return len(values), sum(values) / len(values) if values else None

    want = []
    for user, movie, rating, ts in rows:
        before = [r for r in rows if r[3] < ts]
        shared = [r[2] for r in before if r[0] == user for _ in sets.get(r[1], set()) & sets.get(movie, set())]
        want.append((user, movie, rating, ts, *stats([r[2] for r in before if r[0] == user]),
                     *stats([r[2] for r in before if r[1] == movie]), *stats(shared)))
    found = [tuple(r) for r in history.training_features(spark.createDataFrame(rows, RATINGS), movies).collect()]
    key = lambda row: tuple((v is None, round(v or 0, 9)) for v in row)
    assert sorted(map(key, found)) == sorted(map(key, want))


def test_rating_at_takes_the_latest_earlier_one(spark):
    ratings = spark.createDataFrame([(1, 1, 2.0, 10), (1, 1, 4.0, 20), (1, 1, 3.0, 20), (1, 1, 5.0, 31), (2, 1, 1.0, 5)], RATINGS)
    events = spark.createDataFrame([(1, 1, ts, ts) for ts in (9, 10, 20, 30, 30)] + [(3, 1, 9, 0)], "user_id long, movie_id long, ts long, event long")
    found = history.rating_at(events, ratings).collect()
    assert sorted((r.user_id, r.event, r.rating or 0) for r in found) == [(1, 9, 0), (1, 10, 2), (1, 20, 4), (1, 30, 4), (1, 30, 4), (3, 0, 0)]


def test_merging_a_delivery_again_changes_nothing(spark):
    stored = spark.createDataFrame([(1, "One", "A"), (1, None, "B"), (2, "Two", None), (3, "Three", "A")], "movie_id long, title string, genres string")
    lines = ["1,One,B", "MOVIEID,TITLE,GENRES", '2,"Two, again",', "2,,", "9,New,A", "x,Bad,A", "7,short", "   "]
    delivered, rejected = films.delivered_movies(spark.createDataFrame(
        [(k, "d/movies.csv", k, line) for k, line in enumerate(lines)] + [(99, "d/ratings.csv", 1, "1,2,3,4")],
        "line_id long, file string, line_no long, line string"))
    merged = films.merge_catalogue(stored, delivered)
    assert sorted(map(tuple, merged.collect())) == [
        (1, "One", "B", "same"), (2, "Two, again", None, "changed"), (3, "Three", "A", "kept"), (9, "New", "A", "new")]
    assert {r.line for r in rejected.collect()} == {"x,Bad,A", "7,short"}
    again = films.merge_catalogue(merged, delivered)
    assert sorted(map(tuple, again.drop("status").collect())) == sorted(map(tuple, merged.drop("status").collect()))
    assert {r.status for r in again.collect()} == {"same", "kept"}


def test_ratings_keep_ids_outside_the_catalogue(spark):
    movies = spark.createDataFrame([(4, "A  film (1999)", ""), (2, "a FILM (1999) ", ""), (5, "A film", "")], "movie_id long, title string, genres string")
    ratings = spark.createDataFrame([(1, 4, 3.0, 0), (1, 5, 2.0, 0), (1, 8, 1.0, 0)], RATINGS)
    found = films.ratings_by_film(ratings, films.film_ids(movies))
    assert found.columns == ["user_id", "film_id", "rating", "ts"]
    assert sorted((r.film_id, r.rating) for r in found.collect()) == [(2, 3.0), (5, 2.0), (8, 1.0)]


def test_shortest_decimals():
    for value, text in ((4.0, "4.0"), (0.001, "0.001"), (0.00042, "4.2E-4"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (0.0, "0.0"),
                        (2.82879384806159e17, "2.82879384806159E17"), (-0.5, "-0.5"), (float("nan"), "NaN"), (2e-3, "0.002")):
        assert delivery.shortest(value) == text
    rng = random.Random(2)
    for _ in range(2000):
        value = rng.random() * 10.0 ** rng.randrange(-12, 20)
        assert float(delivery.shortest(value)) == value and len(delivery.shortest(value).replace("E", "e")) <= len(repr(value)) + 4


def test_exported_files_read_back(spark, small_dir, tmp_path):
    from cinemetric.sources.tables import read_tables
    tables = read_tables(spark, small_dir, *(name for name, _ in delivery.FILES.values()))
    returned = delivery.export_delivery(tables, str(tmp_path)).collect()
    for file, (name, columns) in delivery.FILES.items():
        text = "".join(part.read_text() for part in sorted((tmp_path / file).glob("part-*.txt")))
        header, *rows = csv.reader(io.StringIO(text, newline=""))
        assert header == list(columns.values())
        want = [tuple("" if v is None else v for v in r) for r in tables[name].select(*columns).collect()]
        kinds = [type(v) if v != "" else str for v in want[0]]
        assert len(rows) == len(want) == sum(r.file == file for r in returned)
        typed = sorted(str(tuple(k(v) if v else v for k, v in zip(kinds, row))) for row in rows)
        assert typed == sorted(map(str, want))
        if file in delivery.ORDERED:
            keys = [(int(row[0]), int(row[1])) for row in rows]
            assert keys == sorted(keys)
    assert scan_ratings(spark, str(tmp_path / "ratings.csv")).count() == tables["ratings"].count()


def test_features_of_busy_users_and_movies_are_the_same(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(3), rng.randrange(4), rng.randrange(1, 11) / 2, rng.randrange(12) * 10 ** 6) for _ in range(200)]
    ratings = spark.createDataFrame(rows, RATINGS)
    movies = spark.createDataFrame([(0, "A|B"), (1, "B|C"), (2, None)], "movie_id long, genres string").selectExpr("movie_id", "'x' AS title", "genres")
    found = [sorted(map(str, history.training_features(ratings, movies, busy=busy).collect())) for busy in (0, 10 ** 6)]
    assert len(found[0]) == 200 and found[0] == found[1]
