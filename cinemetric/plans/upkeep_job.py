"""Jobs that bring stored tables and saved results to a new state, and reports on groups of raters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import cohorts, films, upkeep
from cinemetric.plans.genre_job import run_genre_job
from cinemetric.session import fresh_dir, materialize
from cinemetric.sinks import delivery
from cinemetric.sources.tables import read_table, read_tables


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first month still rate in each later month."""
    return cohorts.cohort_retention(read_table(spark, data_dir, "ratings"))


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings in which every user has 20 movies and every movie 20 users, written as a table and returned."""
    return materialize(cohorts.rating_core(read_table(spark, data_dir, "ratings")), "rating-core")


def load_delivery(movies: DataFrame, ratings: DataFrame, lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the tables with a delivery's lines loaded, and the lines rejected; return (movies, ratings)."""
    spark = movies.sparkSession
    new_movies, bad_movies = films.delivered_movies(lines)
    new_ratings, bad_ratings = upkeep.delivered_ratings(lines)
    films.merge_catalogue(movies, new_movies).drop("status").write.parquet(f"{out_dir}/movies.parquet")
    upkeep.add_ratings(ratings, new_ratings).write.parquet(f"{out_dir}/ratings.parquet")
    bad_movies.union(bad_ratings).write.parquet(f"{out_dir}/quarantine")
    return read_table(spark, out_dir, "movies"), read_table(spark, out_dir, "ratings")


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a later delivery, replace the saved results of the genre job, and show what changed in each genre."""
    movies, ratings, lines = read_tables(spark, data_dir, "movies", "ratings", "redelivery_lines").values()
    saved = fresh_dir(spark, "genre-job")
    before = materialize(run_genre_job(movies, ratings, saved)[1], "genres-before")
    loaded = load_delivery(movies, ratings, lines, fresh_dir(spark, "loaded"))
    return upkeep.genre_changes(before, run_genre_job(*loaded, saved)[1])


def erase_users(movies: DataFrame, ratings: DataFrame, user_tags: DataFrame, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write ratings and tags without the users of ``requests`` and the genre job's results over what is left.

    Returns what was left and erased of each movie.
    """
    for name, table in (("ratings", ratings), ("user_tags", user_tags)):
        upkeep.without_users(table, requests).write.parquet(f"{out_dir}/{name}.parquet")
    run_genre_job(movies, read_table(movies.sparkSession, out_dir, "ratings"), out_dir)
    return upkeep.erasure_report(ratings, user_tags, requests)


def build_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a data set for publication as comma-separated files; return its records, all tables in one."""
    tables = upkeep.release_tables(read_tables(spark, data_dir, *(name for name, _ in delivery.FILES.values())))
    delivery.export_delivery(tables, fresh_dir(spark, "release"))
    records = None
    for name, table in (("ratings", "ratings"), ("tags", "user_tags"), ("movies", "movies"), ("links", "links")):
        rows = tables[table].withColumn("table_name", F.lit(name))
        records = rows if records is None else records.unionByName(rows, allowMissingColumns=True)
    return records.select("table_name", "user_id", "movie_id", "rating", "tag", "ts", "title", "genres", "imdb_id", "tmdb_id")


# DuckDB: users of each first month who rate in later months.
USER_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month FROM ratings),
     c AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
     n AS (SELECT cohort, count(DISTINCT user_id) AS n_cohort FROM c GROUP BY cohort)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, count(*) AS n_users, n_cohort,
       count(*) / n_cohort AS share
FROM c JOIN n USING (cohort) GROUP BY cohort, month, n_cohort
"""

# DuckDB: the genre result before and after a later delivery.
APPLY_DELIVERY_SQL = """
WITH f AS (SELECT file, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                    lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                   THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
           FROM redelivery_lines WHERE regexp_matches(line, '\\S')),
     nm AS (SELECT CAST(f[1] AS BIGINT) AS movie_id, max(nullif(f[len(f)], '')) AS genres FROM f
            WHERE file LIKE '%/movies.csv' AND len(f) >= 3 AND regexp_matches(f[1], '^-?[0-9]+$') GROUP BY 1),
     om AS (SELECT movie_id, max(genres) AS genres FROM movies GROUP BY 1),
     am AS (SELECT * FROM nm UNION ALL SELECT movie_id, nullif(genres, '') FROM om WHERE movie_id NOT IN (SELECT movie_id FROM nm)),
     nr AS (SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
                   CAST(f[4] AS BIGINT) AS ts
            FROM f WHERE file LIKE '%/ratings.csv' AND len(f) = 4 AND regexp_matches(f[1] || ' ' || f[2] || ' ' || f[4],
                         '^-?[0-9]+ -?[0-9]+ -?[0-9]+$') AND regexp_matches(f[3], '^-?[0-9]+([.][0-9]+)?$')),
     r AS (SELECT 'before' AS side, movie_id, rating FROM ratings UNION ALL SELECT 'after', movie_id, rating FROM ratings UNION ALL
           SELECT 'after', movie_id, rating FROM (SELECT * FROM nr EXCEPT SELECT user_id, movie_id, rating, ts FROM ratings)),
     m AS (SELECT 'before' AS side, * FROM om UNION ALL SELECT 'after', * FROM am),
     s AS (SELECT side, movie_id, avg(rating) AS mean, count(*) AS n FROM r GROUP BY ALL),
     t AS (SELECT side, mean, n, regexp_replace(coalesce(genres, 'null'), '[|]+$', '') AS g FROM s LEFT JOIN m USING (side, movie_id)),
     e AS (SELECT side, mean, n, unnest(string_split(g, '|')) AS genre FROM t WHERE g <> '')
SELECT genre, avg(mean) FILTER (side = 'before') AS avg_before, avg(mean) FILTER (side = 'after') AS avg_after,
       count(*) FILTER (side = 'before') AS n_movies_before, count(*) FILTER (side = 'after') AS n_movies_after,
       CAST(coalesce(sum(n) FILTER (side = 'before'), 0) AS BIGINT) AS n_ratings_before,
       CAST(coalesce(sum(n) FILTER (side = 'after'), 0) AS BIGINT) AS n_ratings_after
FROM e GROUP BY genre
"""

# DuckDB: what was left and erased of each movie, with the erased users in the view requests.
ERASE_USERS_SQL = """
WITH a AS (SELECT user_id, movie_id, rating, 1 AS rated FROM ratings UNION ALL SELECT user_id, movie_id, NULL, 0 FROM user_tags),
     g AS (SELECT *, user_id IN (SELECT user_id FROM requests) AS gone FROM a)
SELECT movie_id, count(*) FILTER (rated = 1 AND NOT gone) AS n_ratings, avg(rating) FILTER (NOT gone) AS avg_rating,
       count(*) FILTER (rated = 0 AND NOT gone) AS n_tags, count(*) FILTER (rated = 1 AND gone) AS erased_ratings,
       count(*) FILTER (rated = 0 AND gone) AS erased_tags
FROM g GROUP BY movie_id
"""
