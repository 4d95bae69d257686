"""Jobs on what was known at a moment, on one catalogue over time, and on exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.operators import films, history
from cinemetric.session import fresh_dir, materialize
from cinemetric.sinks import delivery
from cinemetric.sources.tables import read_table, read_tables


def rating_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for rating models, written and returned."""
    return materialize(history.training_features(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")),
                       "training-features")


def user_tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the users of each free-text tag had rated the movies when they tagged them."""
    return history.user_tag_sentiment(read_table(spark, data_dir, "user_tags"), read_table(spark, data_dir, "ratings"))


def merge_catalogue_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the later delivery into the catalogue. The merged catalogue and the rejected lines are written."""
    delivered, rejected = films.delivered_movies(read_table(spark, data_dir, "redelivery_lines"))
    merged = materialize(films.merge_catalogue(read_table(spark, data_dir, "movies"), delivered), "catalogue-status")
    out_dir = fresh_dir(spark, "catalogue")
    merged.drop("status").write.parquet(f"{out_dir}/movies.parquet")
    rejected.write.parquet(f"{out_dir}/quarantine")
    return merged


def merge_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One id for each film, with its ratings combined. All ratings are written under their film's id."""
    ratings, movies = read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    found = materialize(films.film_ids(movies), "films")
    films.ratings_by_film(ratings, found).write.parquet(f"{fresh_dir(spark, 'film-ratings')}/ratings.parquet")
    return films.film_ratings(found, ratings)


def export_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All typed tables written as delivered files; the rows' lines are returned."""
    tables = read_tables(spark, data_dir, *(name for name, _ in delivery.FILES.values()))
    return delivery.export_delivery(tables, fresh_dir(spark, "delivery"))


# DuckDB: ratings with what came before them.
RATING_TRAINING_FEATURES_SQL = """
WITH g AS (SELECT movie_id, list_distinct(list_filter(string_split(max(genres), '|'), lambda t: t <> '')) AS genres
           FROM movies GROUP BY movie_id),
     r AS (SELECT row_number() OVER () AS row, * FROM ratings),
     e AS (SELECT r.row, user_id, ts, rating, unnest(genres) AS genre FROM r JOIN g USING (movie_id)),
     b AS (SELECT row, count(*) OVER w AS n, sum(rating) OVER w AS total FROM e
           WINDOW w AS (PARTITION BY user_id, genre ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
     s AS (SELECT row, sum(n) AS n, sum(total) AS total FROM b GROUP BY row)
SELECT user_id, movie_id, rating, ts, count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_avg,
       CAST(coalesce(s.n, 0) AS BIGINT) AS user_genre_n, s.total / nullif(s.n, 0) AS user_genre_avg
FROM r LEFT JOIN s USING (row)
WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       m AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# DuckDB: the latest earlier rating of each tagged movie.
USER_TAG_SENTIMENT_SQL = """
WITH t AS (SELECT user_id, movie_id, ts, trim(regexp_replace(lower(nfc_normalize(tag)), '\\s+', ' ', 'g')) AS tag
           FROM user_tags),
     k AS (SELECT user_id, movie_id, ts, max(rating) AS rating FROM ratings GROUP BY ALL)
SELECT tag, count(*) AS n_applications, count(rating) AS n_rated, avg(rating) AS avg_rating
FROM t ASOF LEFT JOIN k ON t.user_id = k.user_id AND t.movie_id = k.movie_id AND t.ts >= k.ts
WHERE tag <> '' GROUP BY tag
"""

# DuckDB: the catalogue after a later delivery.
MERGE_CATALOGUE_DELIVERY_SQL = """
WITH f AS (SELECT list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                    lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                   THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
           FROM redelivery_lines WHERE file LIKE '%/movies.csv' AND regexp_matches(line, '\\S')),
     n AS (SELECT CAST(f[1] AS BIGINT) AS movie_id, max(nullif(array_to_string(f[2:len(f) - 1], ','), '')) AS title,
                  max(nullif(f[len(f)], '')) AS genres
           FROM f WHERE len(f) >= 3 AND regexp_matches(f[1], '^-?[0-9]+$') GROUP BY 1),
     o AS (SELECT movie_id, max(nullif(title, '')) AS title, max(nullif(genres, '')) AS genres FROM movies GROUP BY 1)
SELECT coalesce(n.movie_id, o.movie_id) AS movie_id,
       CASE WHEN n.movie_id IS NULL THEN o.title ELSE n.title END AS title,
       CASE WHEN n.movie_id IS NULL THEN o.genres ELSE n.genres END AS genres,
       CASE WHEN o.movie_id IS NULL THEN 'new' WHEN n.movie_id IS NULL THEN 'kept'
            WHEN o.title IS NOT DISTINCT FROM n.title AND o.genres IS NOT DISTINCT FROM n.genres THEN 'same'
            ELSE 'changed' END AS status
FROM o FULL JOIN n ON o.movie_id = n.movie_id
"""

# DuckDB: films under several ids.
MERGE_DUPLICATE_MOVIES_SQL = """
WITH t AS (SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(max(title))), '\\s+', ' ', 'g')) AS title
           FROM movies GROUP BY movie_id),
     f AS (SELECT movie_id, CASE WHEN regexp_matches(title, '\\([0-9]{4}\\)$') THEN title ELSE '#' || movie_id END AS film FROM t),
     i AS (SELECT movie_id, film, min(movie_id) OVER (PARTITION BY film) AS film_id, count(*) OVER (PARTITION BY film) AS n_ids FROM f),
     r AS (SELECT film_id, count(*) AS n, avg(rating) AS mean FROM ratings JOIN i USING (movie_id) GROUP BY film_id)
SELECT movie_id, film_id, n_ids, coalesce(n, 0) AS n_ratings, mean AS avg_rating FROM i LEFT JOIN r USING (film_id)
"""
