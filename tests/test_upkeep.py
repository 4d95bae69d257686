"""Deliveries, erasures, releases, cohorts and the dense core of the ratings."""

from __future__ import annotations

from collections import Counter

import pytest

from cinemetric.operators import cohorts, upkeep
from cinemetric.plans import upkeep_job
from cinemetric.sources.tables import read_table, read_tables
from tests.conftest import duck_views
from tests.helpers import assert_same

RATINGS = "user_id long, movie_id long, rating double, ts long"
FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
@pytest.mark.parametrize("name", ["user_cohort_retention", "apply_delivery"])
def test_matches_sql(spark, data_root, name, folder):
    con, path = duck_views(f"{data_root}/{folder}"), f"{data_root}/{folder}"
    con.execute(f"CREATE VIEW redelivery_lines AS SELECT * FROM read_parquet('{path}/redelivery_lines.parquet')")
    assert_same(getattr(upkeep_job, name)(spark, path), con, getattr(upkeep_job, f"{name.upper()}_SQL"))


@FOLDERS
def test_core_matches_plain_removal(spark, data_root, folder):
    ratings = read_table(spark, f"{data_root}/{folder}", "ratings")
    rows = [tuple(r) for r in ratings.collect()]
    for least in (3, 20):
        pairs, before = {r[:2] for r in rows}, None
        while before != len(pairs):
            before = len(pairs)
            users, movies = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
            pairs = {(u, m) for u, m in pairs if users[u] >= least and movies[m] >= least}
        core = cohorts.rating_core(ratings, least)
        found = sorted(tuple(r) for r in core.collect())
        assert found == sorted(r for r in rows if r[:2] in pairs)
    assert cohorts.rating_core(ratings.limit(0)).count() == 0


def test_core_peels_a_chain(spark):
    # A block of three users and movies with a tail that comes off one id at a time.
    block = [(u, m) for u in range(3) for m in range(3)]
    tail = [(u, u) for u in range(3, 9)] + [(u, u - 1) for u in range(3, 9)]
    ratings = spark.createDataFrame([(u, m, 3.0, 1) for u, m in block + tail + block[:1]], RATINGS)
    assert sorted((r.user_id, r.movie_id) for r in cohorts.rating_core(ratings, 2).collect()) == sorted(block + block[:1])


def test_loading_a_delivery_again_changes_nothing(spark, data_root, tmp_out):
    movies, ratings, lines = read_tables(spark, f"{data_root}/odd", "movies", "ratings", "redelivery_lines").values()
    once = upkeep_job.load_delivery(movies, ratings, lines, f"{tmp_out}/once")
    twice = upkeep_job.load_delivery(*once, lines.orderBy("line"), f"{tmp_out}/twice")
    for a, b in zip(once, twice):
        assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    assert once[1].count() > ratings.count()


@FOLDERS
def test_erased_users_leave_no_rows(spark, data_root, folder, tmp_out):
    path = f"{data_root}/{folder}"
    movies, ratings, tags = read_tables(spark, path, "movies", "ratings", "user_tags").values()
    users = [r[0] for r in ratings.select("user_id").union(tags.select("user_id")).distinct().orderBy("user_id").collect()][::3]
    requests = spark.createDataFrame([(u,) for u in users + users[:2] + [-5]], "user_id long")
    report = upkeep_job.erase_users(movies, ratings, tags, requests, f"{tmp_out}/erased")
    con = duck_views(path)
    con.execute(f"CREATE TABLE requests AS SELECT unnest({users}) AS user_id")
    assert_same(report, con, upkeep_job.ERASE_USERS_SQL)
    for name, before in (("ratings", ratings), ("user_tags", tags)):
        left = Counter(map(tuple, read_table(spark, f"{tmp_out}/erased", name).collect()))
        assert left == Counter(tuple(r) for r in before.collect() if r.user_id not in set(users))


@FOLDERS
def test_release_hides_users_and_keeps_their_rows(spark, data_root, folder):
    tables = read_tables(spark, f"{data_root}/{folder}", "movies", "ratings", "user_tags", "links", "genome_tags", "genome_scores")
    released = {name: [tuple(r) for r in t.collect()] for name, t in upkeep.release_tables(tables, 5).items()}
    listed = {r.movie_id for r in tables["movies"].collect()}
    latest = {}
    for r in tables["ratings"].collect():
        if r.movie_id in listed:
            mine = latest.setdefault(r.user_id, {})
            mine[r.movie_id] = max(mine.get(r.movie_id, (r.ts, r.rating)), (r.ts, r.rating))
    latest = {u: mine for u, mine in latest.items() if len(mine) >= 5}
    tagged = {u: set() for u in latest}
    for r in tables["user_tags"].collect():
        if r.user_id in latest and r.movie_id in listed and r.tag:
            tagged[r.user_id].add((r.movie_id, r.tag, r.ts))
    want = Counter((frozenset((m, v, t) for m, (t, v) in mine.items()), frozenset(tagged[u])) for u, mine in latest.items())
    numbers = {r[0] for r in released["ratings"]}
    assert numbers == set(range(1, len(latest) + 1))
    assert Counter((frozenset(r[1:] for r in released["ratings"] if r[0] == n),
                    frozenset(r[1:] for r in released["user_tags"] if r[0] == n)) for n in numbers) == want
    named = {r[1] for r in released["ratings"]} | {r[1] for r in released["user_tags"]}
    assert sorted(r[0] for r in released["movies"]) == sorted(named)
    assert sorted(r[0] for r in released["links"]) == sorted(r.movie_id for r in tables["links"].collect() if r.movie_id in named)


def test_retention_counts_calendar_months(spark):
    times = [(1, 0), (1, 31 * 86400), (1, 31 * 86400 + 5), (2, 31 * 86400 - 1), (3, -1), (3, 365 * 86400)]
    ratings = spark.createDataFrame([(u, 7, 3.0, ts) for u, ts in times], RATINGS)
    found = sorted((str(r.cohort_month), r.month_no, r.n_users, r.n_cohort, r.share) for r in cohorts.cohort_retention(ratings).collect())
    assert found == [("1969-12-01", 0, 1, 1, 1.0), ("1969-12-01", 13, 1, 1, 1.0), ("1970-01-01", 0, 2, 2, 1.0), ("1970-01-01", 1, 1, 2, 0.5)]
