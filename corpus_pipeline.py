"""From raw documents to shards of training data.

Each stage takes the documents that the one before it kept and writes its result, so a
lost executor never costs more than one stage. All stages but the last return the columns of
the documents table.

    toxicity         toxic documents go
    near-duplicates  one document of each group of near copies stays
    benchmark        documents that hold a benchmark item go
    mixing           sources are taken in proportion to target weights
    sharding         rows are laid out in shards of near-equal bytes
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm import decontamination, mixing, sharding, simhash, toxicity
from cinemetric.session import materialize
from cinemetric.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.7. Each row is judged by its text alone; NULL counts as empty."""
    labels = read_table(spark, folder, "labels").filter(~toxicity.held_out())
    return toxicity.fit(docs, labels).score(docs).filter("score < 0.7").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or one without id if the group has no other.

    Rows are told apart by numbers of their own, so repeated rows and ids are fine.
    """
    rows = materialize(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    groups = simhash.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=4, distance=4)
    named = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    return rows.join(named.groupBy("component_id").agg(first).select("first.row"), "row", "left_semi").select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items. Each row is judged by its text alone; NULL holds none."""
    retriever = decontamination.build(docs, read_table(spark, folder, "benchmark"))
    return decontamination.without_leaks(docs, retriever)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Stretches of documents, each as often as the mixture takes it. Texts without words are never taken."""
    return mixing.mixed_documents(docs)


def lay_out_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row with its shard and its place there, whatever its columns hold."""
    return sharding.shard(docs, shards=40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", lay_out_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
