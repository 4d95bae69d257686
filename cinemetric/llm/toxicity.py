"""Toxicity scores from gradient-boosted trees over dense text features.

The lexicon is learned first: words, and four-letter word beginnings, that are far more
frequent in toxic documents than in others. Features are densities, so texts of
any length compare: lexicon words, lexicon beginnings, words that only match once their
disguise is undone (``1d10t``, ``i.d.i.o.t``), second-person words near a lexicon word,
capitals, exclamation marks and other punctuation. Boosted trees turn them into a
margin, and isotonic regression turns the margin into a calibrated probability. Lexicon,
trees and calibration are fitted on separate rows.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

FEATURES = ["lexicon", "beginnings", "disguised", "addressed", "capitals", "exclamations", "punctuation"]
#: Second-person words of the languages at hand.
SECOND_PERSON = frozenset("you your yours yourself ur u du dich dir dein deine deiner ihr euch "
                          "tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split())
#: Signs that stand in for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": "", ".": "", "-": "", "_": ""})
WORD = re.compile(r"\w+")
#: Signs around a word that do not disguise it.
AROUND = ".,;:!?\"'()[]*-_"
BEGINNING = 4


def features(text: str | None, lexicon: frozenset[str], beginnings: frozenset[str]) -> tuple[float, ...]:
    """The dense features of one text, each a share of its words or characters."""
    text = text or ""
    lower = text.lower()
    words = WORD.findall(lower)
    hits = [k for k, word in enumerate(words) if word in lexicon]
    started = sum(word[:BEGINNING] in beginnings for word in words)
    signed = [word.strip(AROUND) for word in lower.split() if not word.isalpha()]
    disguised = sum(not word.isalpha() and word.translate(DISGUISES) in lexicon for word in signed)
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, k - 4):k + 5]) for k in hits)
    n, chars = max(1, len(words)), max(1, len(text))
    capitals = len(text) - len(re.sub("[A-ZÀ-ÖØ-Þ]+", "", text))
    marks = text.count("!")
    other = sum(map(text.count, "#*$%&|<>?"))
    return (len(hits) / n, started / n, disguised / n, addressed / n, capitals / chars, marks / chars, other / chars)


def learn_lexicon(rows: DataFrame, least: int = 3, ratio: float = 8.0) -> tuple[frozenset, frozenset]:
    """Words and word beginnings whose share of toxic rows is ``ratio`` times that of others.

    ``rows`` has text and toxic. Terms need ``least`` toxic rows, so the labelled rows bound their number.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    beginnings = F.transform(F.filter(words, lambda w: F.length(w) > BEGINNING), lambda w: F.concat(F.substring(w, 1, BEGINNING), F.lit("~")))
    n = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    found = rows.select("toxic", F.explode(F.array_union(words, beginnings)).alias("term")).groupBy("term").agg(
        toxic.alias("toxic"), clean.alias("clean")) \
        .filter((F.col("toxic") >= least)
                & (F.col("toxic") * max(1, n.get(0, 0)) > ratio * (F.col("clean") + 0.5) * max(1, n.get(1, 0)))) \
        .select("term").collect()
    terms_found = [r["term"] for r in found]
    return (frozenset(t for t in terms_found if t[-1] != "~"), frozenset(t[:-1] for t in terms_found if t[-1] == "~"))


def with_features(docs: DataFrame, lexicon: frozenset[str], beginnings: frozenset[str]) -> DataFrame:
    """``docs`` with one double column for each feature of its text."""
    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text, lexicon, beginnings) for text in texts])

    # Marked as non-deterministic so that a later filter does not compute it twice.
    return docs.withColumn("_features", dense.asNondeterministic()("text")).select(
        *[F.col(f"`{c}`") for c in docs.columns], *[F.col("_features")[k].alias(name) for k, name in enumerate(FEATURES)])


class ToxicityModel:
    """Learned lexicon, boosted trees and calibration; ``share`` is used if rows of only
    one class were there to learn from."""

    def __init__(self, lexicon: frozenset[str], beginnings: frozenset[str], trees=None, calibration=None,
                 share: float = 0.0):
        self.lexicon, self.beginnings = lexicon, beginnings
        self.trees, self.calibration, self.share = trees, calibration, share

    def margin(self, rows: DataFrame) -> DataFrame:
        assembled = VectorAssembler(inputCols=FEATURES, outputCol="_dense").transform(rows)
        return self.trees.transform(assembled).withColumn("margin", vector_to_array("rawPrediction")[1])

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with a score from 0 to 1 for its text; such a column is replaced."""
        columns = [c for c in docs.columns if c != "score"]
        packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), "text")
        if self.trees is None:
            scored = packed.withColumn("score", F.lit(float(self.share)))
        else:
            rows = with_features(packed, self.lexicon, self.beginnings)
            scored = self.calibration.transform(self.margin(rows)) \
                .withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")))
        return scored.select("_row.*", "score")


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> ToxicityModel:
    """Learn from up to ``most_rows`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id and toxic (0 or 1); rows with NULL in either are left out. Half of
    the rows serve the lexicon, a third the trees and the rest the calibration.
    """
    picked = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int")) \
        .orderBy(F.xxhash64("doc_id"), "toxic").limit(most_rows)
    # At most most_rows pairs of numbers, so this side always fits.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id") \
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(6)))
    rows = materialize(rows, "toxicity-rows")
    lexicon, beginnings = learn_lexicon(rows.filter("part < 3"))
    dense = materialize(with_features(rows.filter("part >= 3"), lexicon, beginnings).drop("text"), "toxicity-features").coalesce(4).cache()
    trees_rows, check_rows = dense.filter("part < 5"), dense.filter("part = 5")
    counts = {(r["last"], r["toxic"]) for r in dense.select((F.col("part") == 5).alias("last"), "toxic").distinct().collect()}
    if len(counts) < 4:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        model = ToxicityModel(lexicon, beginnings, share=share)
    else:
        model = ToxicityModel(lexicon, beginnings)
        trees = GBTClassifier(featuresCol="_dense", labelCol="toxic", predictionCol="_class", maxIter=12, maxDepth=3, stepSize=0.3, seed=7)
        model.trees = trees.fit(VectorAssembler(inputCols=FEATURES, outputCol="_dense").transform(trees_rows))
        model.calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(
            model.margin(check_rows).withColumn("toxic", F.col("toxic").cast("double")))
    dense.unpersist()
    discard(rows)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from learning: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score, predicted for every document; a score of 0.7 or more is toxic."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = fit(docs, labels.filter(~held_out())).score(docs.select("doc_id", "text"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
