"""Report jobs over a folder of tables, each a function of (spark, data_dir).

Reports that are kept as tables (the de-duplicated catalogue, the movie profile,
the ratings validation) are written to a fresh folder under the shared root and
returned as read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import activity, catalogue, genome, profile, quality, sampling, usertags, windows
from cinemetric.session import fresh_dir
from cinemetric.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, mean, distinct movies, first and last rating time."""
    return activity.user_rating_stats(*_t(spark, data_dir, "ratings"))


def daily_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: ratings, distinct raters, distinct movies, mean rating."""
    return activity.daily_rating_activity(*_t(spark, data_dir, "ratings"))


def movie_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and star value: number of ratings."""
    return activity.movie_rating_histogram(*_t(spark, data_dir, "ratings"))


def genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre (as the genre job assigns them) and star value: ratings."""
    return activity.genre_rating_histogram(*_t(spark, data_dir, "movies", "ratings"))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies with at least fifty ratings."""
    return activity.top_rated_movies(*_t(spark, data_dir, "movies", "ratings"))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: ratings of the genre's movies and their mean."""
    return activity.user_genre_affinity(*_t(spark, data_dir, "movies", "ratings"))


def genre_ratings_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and UTC year of rating: ratings and mean."""
    return activity.genre_ratings_by_rating_year(*_t(spark, data_dir, "movies", "ratings"))


def genre_ratings_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genre roll-up split by release decade."""
    return activity.genre_ratings_by_decade(*_t(spark, data_dir, "movies", "ratings"))


def genre_decade_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by genre and decade, by genre, by decade and in total."""
    return activity.genre_decade_rollup(*_t(spark, data_dir, "movies", "ratings"))


def movie_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean title and release year of each catalogue movie."""
    return catalogue.movie_release_years(*_t(spark, data_dir, "movies"))


def dedupe_movies_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per movie id, written as a table."""
    return _written(catalogue.dedupe_movies(*_t(spark, data_dir, "movies")), "movies-dedup")


def genre_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per unordered pair of genres."""
    return catalogue.genre_pair_counts(*_t(spark, data_dir, "movies"))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every genre token spelling with its normalised form and use."""
    return quality.genre_vocabulary(*_t(spark, data_dir, "movies"))


def validate_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the ratings table, written as a report table."""
    report = quality.validate_ratings_table(*_t(spark, data_dir, "movies", "ratings"))
    return _written(report.coalesce(1), "ratings-report")


def duplicate_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows delivered more than once, with their copy count."""
    return quality.duplicate_rating_rows(*_t(spark, data_dir, "ratings"))


def orphan_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of movies missing from the catalogue, per movie id."""
    return quality.orphan_ratings_report(*_t(spark, data_dir, "movies", "ratings"))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies without any rating."""
    return quality.unrated_movies(*_t(spark, data_dir, "movies", "ratings"))


def external_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """External movie-database ids claimed by more than one movie."""
    return quality.external_id_conflicts(*_t(spark, data_dir, "links"))


def user_normalized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with its user's mean and the centred rating."""
    return windows.user_normalized_ratings(*_t(spark, data_dir, "ratings"))


def movie_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with the movie's running count and mean up to its time."""
    return windows.movie_running_average(*_t(spark, data_dir, "ratings"))


def movie_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and year: ratings, mean and the previous rated year's mean."""
    return windows.movie_yearly_trend(*_t(spark, data_dir, "ratings"))


def top_tags_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genome movie's ten most relevant tags."""
    return genome.top_tags_per_movie(*_t(spark, data_dir, "genome_tags", "genome_scores"))


def top_tags_by_total_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty tags with the greatest total relevance."""
    return genome.top_tags_by_total_relevance(*_t(spark, data_dir, "genome_tags",
                                                  "genome_scores"))


def tag_relevance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: valid scores, movies, mean, least and greatest relevance."""
    return genome.tag_relevance_profile(*_t(spark, data_dir, "genome_scores"))


def top_tags_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: the five tags most relevant on average to its movies."""
    return genome.top_tags_per_genre(*_t(spark, data_dir, "movies", "genome_scores"))


def user_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity of normalised free-text user tags."""
    return usertags.user_tag_counts(*_t(spark, data_dir, "user_tags"))


def movie_tag_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: the five user tags applied by the most distinct users."""
    return usertags.movie_tag_cloud(*_t(spark, data_dir, "user_tags"))


def user_tags_to_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tags matched to genome dictionary tags by normalised text."""
    return usertags.user_tags_to_genome(*_t(spark, data_dir, "user_tags", "genome_tags"))


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per catalogue movie, written as a table."""
    df = profile.movie_profile(*_t(spark, data_dir, "movies", "ratings", "links",
                                   "genome_scores"))
    return _written(df, "movie-profile")


def tag_coverage_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genome movie: scored tags, repeated and invalid cells, coverage."""
    return genome.tag_coverage_per_movie(*_t(spark, data_dir, "genome_tags", "genome_scores"))


def rating_scale_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of rating: ratings, share of half stars, mean rating."""
    return activity.rating_scale_drift(*_t(spark, data_dir, "ratings"))


def rating_value_histogram_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC year and star value: ratings and their share of the year."""
    return activity.rating_value_histogram_by_year(*_t(spark, data_dir, "ratings"))


def tag_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: how its relevance goes with the movies' mean ratings."""
    return genome.tag_rating_correlation(*_t(spark, data_dir, "genome_scores", "ratings", "genome_tags"))


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ratings with their fold; a test and a training table is written for each of five folds."""
    dealt = _written(sampling.cross_validation_folds(*_t(spark, data_dir, "ratings")), "folds")
    root = fresh_dir(spark, "cross-validation")
    for fold in range(1, 6):
        dealt.filter(F.col("fold") == fold).drop("fold").write.parquet(f"{root}/fold={fold}/test")
        dealt.filter(F.col("fold") != fold).drop("fold").write.parquet(f"{root}/fold={fold}/training")
    return dealt


def user_tag_genome_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised user tags that match no genome dictionary name."""
    return usertags.user_tag_genome_gap(*_t(spark, data_dir, "user_tags", "genome_tags"))


# Equivalent SQL (DuckDB, tables as views) for the reports above. _GSET is the
# cleaned genre reading: distinct non-empty tokens of the greatest list.
_CAT = ("cat AS (SELECT movie_id, max(title) AS title, max(genres) AS genres FROM movies"
        " GROUP BY movie_id)")
_GSET = "list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> ''))"
_DAY = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"
_VALID = "relevance IS NOT NULL AND NOT isnan(relevance) AND relevance >= 0"
_YEAR = ("CASE WHEN regexp_matches(trim(title), '\\(([0-9]{4})\\)$')"
         " THEN CAST(regexp_extract(trim(title), '\\(([0-9]{4})\\)$', 1) AS INTEGER) END")

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(DISTINCT movie_id) AS n_movies, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id
"""

DAILY_RATING_ACTIVITY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""

MOVIE_RATING_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS n FROM ratings GROUP BY movie_id, rating
"""

GENRE_RATING_HISTOGRAM_SQL = f"""
WITH {_CAT},
     j AS (SELECT r.rating, regexp_replace(coalesce(cat.genres, 'null'), '[|]+$', '') AS g
           FROM ratings r LEFT JOIN cat ON r.movie_id = cat.movie_id)
SELECT genre, rating, count(*) AS n
FROM (SELECT rating, unnest(string_split(g, '|')) AS genre FROM j WHERE g <> '')
GROUP BY genre, rating
"""

TOP_RATED_MOVIES_SQL = f"""
WITH {_CAT},
     s AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM ratings
           GROUP BY movie_id HAVING count(*) >= 50),
     r AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS rk
           FROM s)
SELECT CAST(rk AS INTEGER) AS rank, r.movie_id, cat.title, avg_rating, n_ratings
FROM r LEFT JOIN cat ON r.movie_id = cat.movie_id WHERE rk <= 10
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {_CAT},
     g AS (SELECT movie_id, unnest({_GSET}) AS genre FROM cat)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings r JOIN g ON r.movie_id = g.movie_id GROUP BY user_id, genre
"""

GENRE_RATINGS_BY_RATING_YEAR_SQL = f"""
WITH {_CAT},
     g AS (SELECT movie_id, unnest({_GSET}) AS genre FROM cat)
SELECT genre, CAST(year({_DAY}) AS INTEGER) AS year, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM ratings r JOIN g ON r.movie_id = g.movie_id GROUP BY 1, 2
"""

GENRE_RATINGS_BY_DECADE_SQL = f"""
WITH {_CAT},
     s AS (SELECT movie_id, avg(rating) AS m, count(*) AS c FROM ratings GROUP BY movie_id),
     j AS (SELECT s.m, s.c, CAST(floor({_YEAR} / 10) * 10 AS INTEGER) AS decade,
                  regexp_replace(coalesce(cat.genres, 'null'), '[|]+$', '') AS g
           FROM s JOIN cat ON s.movie_id = cat.movie_id)
SELECT genre, decade, avg(m) AS avg_rating, count(*) AS n_movies,
       CAST(sum(c) AS BIGINT) AS n_ratings
FROM (SELECT m, c, decade, unnest(string_split(g, '|')) AS genre FROM j WHERE g <> '')
GROUP BY genre, decade
"""

GENRE_DECADE_ROLLUP_SQL = f"""
WITH {_CAT},
     a AS (SELECT movie_id, CAST(floor({_YEAR} / 10) * 10 AS INTEGER) AS decade, {_GSET} AS gs
           FROM cat),
     r AS (SELECT r.rating, a.decade, a.gs FROM ratings r JOIN a ON r.movie_id = a.movie_id
           WHERE len(a.gs) > 0),
     e AS (SELECT rating, decade, unnest(gs) AS genre FROM r)
SELECT 'genre_decade' AS level, genre, decade, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM e GROUP BY genre, decade
UNION ALL
SELECT 'genre', genre, NULL, count(*), avg(rating) FROM e GROUP BY genre
UNION ALL
SELECT 'decade', NULL, decade, count(*), avg(rating) FROM r GROUP BY decade
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(rating) FROM r
"""

MOVIE_RELEASE_YEAR_SQL = f"""
WITH {_CAT}
SELECT movie_id,
       CASE WHEN {_YEAR} IS NOT NULL
            THEN trim(regexp_replace(trim(title), '\\(([0-9]{{4}})\\)$', ''))
            ELSE trim(title) END AS clean_title,
       {_YEAR} AS year
FROM cat
"""

DEDUPE_MOVIES_CATALOG_SQL = """
SELECT movie_id, max(title) AS title, max(genres) AS genres, count(*) AS n_rows
FROM movies GROUP BY movie_id
"""

GENRE_PAIR_COUNTS_SQL = f"""
WITH {_CAT},
     g AS (SELECT movie_id, unnest({_GSET}) AS genre FROM cat)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""

GENRE_VOCABULARY_SQL = """
WITH t AS (SELECT DISTINCT rowid AS rid, movie_id, unnest(string_split(genres, '|')) AS token
           FROM (SELECT row_number() OVER () AS rowid, * FROM movies WHERE genres IS NOT NULL))
SELECT token, lower(trim(token)) AS normalized, count(*) AS n_rows,
       count(DISTINCT movie_id) AS n_movies
FROM t GROUP BY token
"""

VALIDATE_RATINGS_TABLE_SQL = """
SELECT 'rows' AS check, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
FROM ratings
UNION ALL SELECT 'repeated_user_movie',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings)) FROM ratings
UNION ALL SELECT 'off_scale', count(*) FROM ratings
  WHERE rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings
  WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'unrated_movie', count(DISTINCT movie_id) FROM movies
  WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS n_copies FROM ratings
GROUP BY ALL HAVING count(*) >= 2
"""

ORPHAN_RATINGS_REPORT_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, max(title) AS title, max(genres) AS genres FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings) GROUP BY movie_id
"""

EXTERNAL_ID_CONFLICTS_SQL = """
SELECT tmdb_id, count(DISTINCT movie_id) AS n_movies, list_sort(list(DISTINCT movie_id)) AS movie_ids
FROM links WHERE tmdb_id IS NOT NULL GROUP BY tmdb_id HAVING count(DISTINCT movie_id) >= 2
"""

USER_NORMALIZED_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered
FROM ratings
"""

MOVIE_RUNNING_AVERAGE_SQL = """
SELECT user_id, movie_id, ts, rating,
       count(*) OVER w AS running_n, avg(rating) OVER w AS running_avg
FROM ratings
WINDOW w AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MOVIE_YEARLY_TREND_SQL = f"""
WITH y AS (SELECT movie_id, CAST(year({_DAY}) AS INTEGER) AS year, count(*) AS n_ratings,
                  avg(rating) AS avg_rating FROM ratings GROUP BY 1, 2)
SELECT *, lag(avg_rating) OVER (PARTITION BY movie_id ORDER BY year) AS prev_avg_rating FROM y
"""

TOP_TAGS_PER_MOVIE_SQL = f"""
WITH c AS (SELECT movie_id, tag_id, max(relevance) AS relevance FROM genome_scores
           WHERE {_VALID} GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY relevance DESC, tag_id)
                  AS rk FROM c),
     n AS (SELECT tag_id, min(tag) AS tag FROM genome_tags GROUP BY tag_id)
SELECT movie_id, CAST(rk AS INTEGER) AS rank, r.tag_id, n.tag, relevance
FROM r LEFT JOIN n ON r.tag_id = n.tag_id WHERE rk <= 10
"""

TOP_TAGS_BY_TOTAL_RELEVANCE_SQL = f"""
WITH t AS (SELECT tag_id, sum(relevance) AS total_relevance FROM genome_scores WHERE {_VALID}
           GROUP BY tag_id),
     r AS (SELECT *, row_number() OVER (ORDER BY total_relevance DESC, tag_id) AS rk FROM t),
     n AS (SELECT tag_id, string_agg(tag, chr(9) ORDER BY tag) AS tag FROM genome_tags
           GROUP BY tag_id)
SELECT CAST(rk AS INTEGER) AS rank, r.tag_id, n.tag, total_relevance
FROM r LEFT JOIN n ON r.tag_id = n.tag_id WHERE rk <= 20
"""

TAG_RELEVANCE_PROFILE_SQL = f"""
SELECT tag_id, count(*) FILTER (WHERE {_VALID}) AS n_scores,
       count(DISTINCT movie_id) FILTER (WHERE {_VALID}) AS n_movies,
       avg(relevance) FILTER (WHERE {_VALID}) AS mean_relevance,
       min(relevance) FILTER (WHERE {_VALID}) AS min_relevance,
       max(relevance) FILTER (WHERE {_VALID}) AS max_relevance,
       count(*) FILTER (WHERE NOT coalesce({_VALID}, false)) AS n_invalid
FROM genome_scores GROUP BY tag_id HAVING count(*) FILTER (WHERE {_VALID}) > 0
"""

TOP_TAGS_PER_GENRE_SQL = f"""
WITH {_CAT},
     g AS (SELECT movie_id, unnest({_GSET}) AS genre FROM cat),
     s AS (SELECT g.genre, v.tag_id, avg(v.relevance) AS mean_relevance,
                  count(DISTINCT v.movie_id) AS n_movies
           FROM genome_scores v JOIN g ON v.movie_id = g.movie_id
           WHERE {_VALID.replace('relevance', 'v.relevance')} GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_relevance DESC, tag_id)
                  AS rk FROM s)
SELECT genre, CAST(rk AS INTEGER) AS rank, tag_id, mean_relevance, n_movies FROM r WHERE rk <= 5
"""

MOVIE_PROFILE_SQL = f"""
WITH {_CAT},
     s AS (SELECT movie_id, count(*) AS n, avg(rating) AS a FROM ratings GROUP BY movie_id),
     l AS (SELECT movie_id, max(imdb_id) AS imdb_id, max(tmdb_id) AS tmdb_id FROM links
           GROUP BY movie_id),
     t AS (SELECT movie_id, arg_min(tag_id, (-relevance, tag_id)) AS top_tag_id
           FROM genome_scores WHERE {_VALID} GROUP BY movie_id)
SELECT cat.movie_id,
       CASE WHEN {_YEAR} IS NOT NULL
            THEN trim(regexp_replace(trim(title), '\\(([0-9]{{4}})\\)$', ''))
            ELSE trim(title) END AS title,
       {_YEAR} AS year, genres, coalesce(s.n, 0) AS n_ratings, s.a AS avg_rating,
       l.imdb_id, l.tmdb_id, t.top_tag_id
FROM cat LEFT JOIN s ON cat.movie_id = s.movie_id LEFT JOIN l ON cat.movie_id = l.movie_id
LEFT JOIN t ON cat.movie_id = t.movie_id
"""

TAG_COVERAGE_PER_MOVIE_SQL = f"""
WITH c AS (SELECT movie_id, tag_id, count(*) AS n,
                  max(CASE WHEN coalesce({_VALID}, false) THEN 1 ELSE 0 END) AS has_valid,
                  sum(CASE WHEN coalesce({_VALID}, false) THEN 0 ELSE 1 END) AS bad
           FROM genome_scores GROUP BY 1, 2)
SELECT movie_id, CAST(sum(has_valid) AS BIGINT) AS n_tags, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS n_repeated, CAST(sum(bad) AS BIGINT) AS n_invalid,
       sum(has_valid) / (SELECT count(DISTINCT tag_id) FROM genome_tags) AS coverage
FROM c GROUP BY movie_id
"""

RATING_SCALE_DRIFT_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS year, count(*) AS n_ratings,
       avg(CASE WHEN CAST(rating * 2 AS BIGINT) % 2 = 1 AND rating * 2 = floor(rating * 2)
                THEN 1 ELSE 0 END) AS half_star_share,
       avg(rating) AS avg_rating
FROM ratings GROUP BY 1
"""

RATING_VALUE_HISTOGRAM_BY_YEAR_SQL = """
SELECT CAST(year(make_timestamp(ts * 1000000)) AS INT) AS year, rating, count(*) AS n_ratings,
       count(*) / sum(count(*)) OVER (PARTITION BY year(make_timestamp(ts * 1000000))) AS share
FROM ratings GROUP BY year(make_timestamp(ts * 1000000)), rating
"""

TAG_RATING_CORRELATION_SQL = """
WITH x AS (SELECT movie_id, tag_id, avg(relevance) AS x FROM genome_scores
           WHERE relevance >= 0 AND NOT isnan(relevance) GROUP BY ALL),
     y AS (SELECT movie_id, avg(rating) AS y FROM ratings GROUP BY ALL),
     names AS (SELECT tag_id, string_agg(tag, chr(9) ORDER BY tag) AS tag FROM genome_tags GROUP BY ALL),
     found AS (SELECT tag_id, count(*) AS n_movies,
                      CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
               FROM x JOIN y USING (movie_id) GROUP BY ALL)
SELECT tag_id, tag, n_movies, correlation FROM found LEFT JOIN names USING (tag_id)
"""

CROSS_VALIDATION_FOLDS_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, movie_id FROM ratings),
     dealt AS (SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY
                 substr(md5('42:folds:' || user_id || ':' || movie_id), 1, 8), movie_id) AS k FROM pairs)
SELECT r.*, CAST(1 + (((k + r.user_id) % 5) + 5) % 5 AS INT) AS fold
FROM ratings r JOIN dealt d ON r.user_id = d.user_id AND r.movie_id = d.movie_id
"""
