"""One wide row per catalogue movie: title, year, genres, rating statistics,
external ids and the most relevant genome tag.

Every input is first reduced to one row per movie id, so the joins meet at most
one row per id on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.catalogue import movie_attributes
from cinemetric.operators.genome import movie_top_tag


def movie_profile(movies: DataFrame, ratings: DataFrame, links: DataFrame,
                  genome_scores: DataFrame) -> DataFrame:
    """movie_id, title, year, genres, n_ratings, avg_rating, imdb_id, tmdb_id,
    top_tag_id; unrated movies have 0 ratings and a NULL mean."""
    attrs = movie_attributes(movies)
    stats = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                            F.avg("rating").alias("avg_rating"))
    ids = links.groupBy("movie_id").agg(F.max("imdb_id").alias("imdb_id"),
                                        F.max("tmdb_id").alias("tmdb_id"))
    joined = attrs.join(stats, "movie_id", "left").join(ids, "movie_id", "left") \
        .join(movie_top_tag(genome_scores), "movie_id", "left")
    return joined.select("movie_id", F.col("clean_title").alias("title"), "year", "genres",
                         F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                         "avg_rating", "imdb_id", "tmdb_id", "top_tag_id")
