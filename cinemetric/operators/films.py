"""Keeping one catalogue: films listed under several ids, and later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.text import normalize_tag
from cinemetric.session import materialize
from cinemetric.sources.ingest import classify_lines, typed_tables


def film_ids(movies: DataFrame) -> DataFrame:
    """movie_id, film_id, n_ids: the smallest and the number of ids with the same title and year.

    Titles are compared as normalised text that ends with a year in brackets. An id without such a title is a
    film of its own.
    """
    titles = movies.groupBy("movie_id").agg(F.max("title").alias("title"))
    name = normalize_tag("title")
    names = materialize(titles.select("movie_id", name.alias("name")).withColumn(
        "name", F.when(F.col("name").rlike(r"\([0-9]{4}\)$"), F.col("name"))), "film-names")
    films = names.filter("name IS NOT NULL").groupBy("name").agg(F.min("movie_id").alias("film_id"), F.count(F.lit(1)).alias("n_ids"))
    return names.join(films, "name", "left").select(
        "movie_id", F.coalesce("film_id", "movie_id").alias("film_id"), F.coalesce("n_ids", F.lit(1)).cast("long").alias("n_ids"))


def ratings_by_film(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """``ratings`` with film_id in place of movie_id; ids outside the catalogue stay."""
    found = ratings.join(films.select("movie_id", "film_id"), "movie_id", "left")
    columns = [F.coalesce("film_id", "movie_id").alias("film_id") if c == "movie_id" else F.col(c) for c in ratings.columns]
    return found.select(columns)


def film_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """``films`` with n_ratings and avg_rating over all ids of the film.

    Ratings are summed for each movie before they meet the catalogue.
    """
    sums = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    totals = films.join(sums, "movie_id").groupBy("film_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return films.join(totals, "film_id", "left").select(
        "movie_id", "film_id", "n_ids", F.coalesce("n", F.lit(0)).alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating"))


def catalogue_rows(movies: DataFrame) -> DataFrame:
    """movie_id, title, genres: one row for each id with its greatest texts; empty text counts as none."""
    text = lambda c: F.max(F.nullif(F.col(c), F.lit(""))).alias(c)
    return movies.groupBy("movie_id").agg(text("title"), text("genres"))


def delivered_movies(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected lines) of the movies files among delivered lines."""
    classified = classify_lines(lines.filter(F.col("file").endswith("/movies.csv")))
    return typed_tables(classified)["movies"], classified.filter("status = 'rejected'").select("file", "line_no", "line")


def merge_catalogue(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """movie_id, title, genres, status: the stored catalogue with the delivered rows in place of its own.

    status is new, changed, same or kept (not delivered). Merging a delivery into the result again changes nothing.
    """
    old, new = (catalogue_rows(side).withColumn("here", F.lit(True)) for side in (stored, delivered))
    both = old.alias("old").join(new.alias("new"), "movie_id", "full")
    same = F.col("old.title").eqNullSafe(F.col("new.title")) & F.col("old.genres").eqNullSafe(F.col("new.genres"))
    pick = lambda c: F.when(F.col("new.here"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
    status = F.when(F.col("old.here").isNull(), "new").when(F.col("new.here").isNull(), "kept").when(same, "same").otherwise("changed")
    return both.select("movie_id", pick("title"), pick("genres"), status.alias("status"))
