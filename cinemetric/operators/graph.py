"""Graph jobs over the user-movie rating graph.

* Connected components by min-label propagation on the bipartite graph: movies
  send labels to their users, users to their movies, until no label changes;
  each movie also jumps to its label's label, so long chains shrink fast.
  Each round is two joins and two aggregations over the distinct edges plus
  one join of the per-movie label table with itself.
* PageRank on the weighted co-rating graph without materialising it. With R
  the binary user x movie matrix, the co-rating weights are C = R^T R minus its
  diagonal (n, each movie's distinct raters), so C y = R^T (R y) - n * y: two
  sparse products per round, linear in the number of edges. No pair of movies
  is ever formed.

Label and rank tables are written to the shared folder every round and read
back, which cuts both the lineage and the optimizer's size estimates (these
would otherwise compound round after round); the edge table is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import discard, materialize


def distinct_edges(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id: distinct rating pairs, written once and read back."""
    return materialize(ratings.select("user_id", "movie_id").distinct(), "edges")


def user_movie_components(ratings: DataFrame) -> DataFrame:
    """movie_id, component_id, n_movies, n_users: each rated movie's connected
    component, labelled by its smallest movie id."""
    edges = distinct_edges(ratings)
    labels = edges.select("movie_id").distinct().select("movie_id",
                                                        F.col("movie_id").alias("label"))
    labels = materialize(labels, "labels")
    written = [labels]
    while True:
        # Written before it is joined, so that adaptive execution can split a hot user's edges.
        users = materialize(edges.join(labels, "movie_id").groupBy("user_id").agg(F.min("label").alias("label")), "user-labels")
        moved = edges.join(users, "user_id").groupBy("movie_id").agg(F.min("label").alias("new"))
        step = labels.join(moved, "movie_id", "left") \
            .select("movie_id", F.least("label", F.coalesce("new", "label")).alias("label"),
                    (F.coalesce("new", "label") < F.col("label")).alias("changed"))
        # Pointer jumping: a movie also takes its label's own label, which
        # halves long label chains each round (labels are movie ids).
        hop = step.select(F.col("movie_id").alias("target"), F.col("label").alias("hop"))
        step = step.join(hop, step["label"] == hop["target"], "left").select(
            "movie_id", F.least("label", F.coalesce("hop", "label")).alias("label"), "changed")
        step = materialize(step, "labels")
        discard(users, *written)
        written, labels = [step], step.select("movie_id", "label")
        if step.filter("changed").limit(1).count() == 0:
            break
    users = edges.join(labels, "movie_id").groupBy("user_id").agg(F.min("label").alias("label"))
    n_users = users.groupBy("label").agg(F.count(F.lit(1)).alias("n_users"))
    n_movies = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_movies"))
    return labels.join(n_movies, "label").join(n_users, "label") \
        .select("movie_id", F.col("label").alias("component_id"), "n_movies", "n_users")


def _user_sums(edges: DataFrame, y: DataFrame) -> DataFrame:
    """user_id, s: (R y), written so that adaptive execution can split a hot user's edges in the next join."""
    return materialize(edges.join(y, "movie_id").groupBy("user_id").agg(F.sum("y").alias("s")), "user-sums")


def _corating_product(edges: DataFrame, y: DataFrame, per_user: DataFrame, n_raters: DataFrame) -> DataFrame:
    """movie_id, cy: (C y) for y given per movie (missing entries are 0), from its sums per user."""
    back = edges.join(per_user, "user_id").groupBy("movie_id").agg(F.sum("s").alias("t"))
    # Merged, as a broadcast in each round would send every movie through the driver for a join of small tables.
    return back.join(n_raters.hint("merge"), "movie_id").join(y.hint("merge"), "movie_id", "left") \
        .select("movie_id", (F.col("t") - F.col("n") * F.coalesce("y", F.lit(0.0))).alias("cy"))


def movie_corating_pagerank(ratings: DataFrame, damping: float = 0.85,
                            rel_error: float = 1e-4) -> DataFrame:
    """movie_id, score: PageRank of each rated movie in the co-rating graph, the
    weight of A-B being the number of distinct users who rated both.

    Movies without edges spread their score evenly over all movies. The L1
    distance to the fixed point is at most d / (1 - d) times the last round's
    L1 change, and every score is at least (1 - d) / N, so rounds stop when the
    change guarantees ``rel_error`` relative accuracy for every score, or when
    rounding keeps it from getting smaller. No ratings give an empty result.
    """
    edges = distinct_edges(ratings)
    degree = materialize(edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg")), "degrees")
    movies = materialize(edges.join(degree, "user_id").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("deg") - 1).alias("w")), "movie-weights")
    sizes = movies.agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")).first()
    n_movies, total_w = sizes["n"], float(sizes["w"] or 0)
    n_raters = movies.select("movie_id", "n")
    if not n_movies:
        return movies.select("movie_id", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n_movies
    # Start near the fixed point: without teleport an undirected walk settles in
    # proportion to the weighted degree W.
    start = F.lit(base) + (F.lit(damping) * F.col("w") / F.lit(total_w) if total_w > 0
                           else F.lit(damping / n_movies))
    rank = movies.select("movie_id", "w", start.alias("r"))
    dangling = rank.agg(F.sum(F.when(F.col("w") == 0, F.col("r")))).first()[0] or 0.0
    tol = rel_error * base * (1.0 - damping) / damping
    written: list[DataFrame] = []
    delta = float("inf")
    while True:
        y = rank.filter(F.col("w") > 0).select("movie_id", (F.col("r") / F.col("w")).alias("y"))
        per_user = _user_sums(edges, y)
        cy = _corating_product(edges, y, per_user, n_raters)
        new = rank.join(cy.hint("merge"), "movie_id", "left").select(
            "movie_id", "w", F.col("r").alias("old"),
            (F.lit(base) + F.lit(damping) * (F.coalesce("cy", F.lit(0.0))
                                             + F.lit(dangling / n_movies))).alias("r"))
        new = materialize(new, "ranks")
        discard(per_user, *written)
        written = [new]
        summary = new.agg(F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                          F.sum(F.when(F.col("w") == 0, F.col("r"))).alias("dangling")).first()
        rank = new.select("movie_id", "w", "r")
        dangling = summary["dangling"] or 0.0
        # Each round shrinks the change by ``damping`` at least, until only rounding is left.
        last, delta = delta, summary["delta"]
        if delta < tol or delta >= last:
            break
    total = rank.agg(F.sum("r")).first()[0]
    return rank.select("movie_id", (F.col("r") / F.lit(total)).alias("score"))
