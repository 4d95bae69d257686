"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import discard, materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """node, smallest: the smallest node reachable from every node of ``links`` (a, b).

    Each round a node takes the smallest label among its neighbours and then the
    label of that label, which halves long chains. Rounds go on until no label
    changes. Labels are written to the shared folder each round, so a lost
    executor costs one round at most.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "both-ways")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("smallest")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("smallest").alias("near"))
        step = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("smallest").alias("old"), F.least("smallest", "near").alias("new"))
        step = materialize(step, "labels")
        jump = step.select(F.col("node").alias("via"), F.col("new").alias("jumped"))
        after = materialize(step.join(jump, step["new"] == jump["via"]).select(
            "node", F.col("jumped").alias("smallest"), (F.col("jumped") < F.col("old")).alias("changed")), "labels")
        changed = after.filter("changed").limit(1).count()
        discard(labels, step)
        labels = after
        if not changed:
            discard(both)
            return labels.select("node", "smallest")
