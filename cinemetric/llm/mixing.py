"""Mixtures of sources with target weights, drawn from fixed-length blocks of words.

The words of each source form one long sequence that is cut into blocks. Every output
shard draws how many blocks it takes from each source. The blocks drawn from a source are
numbered across shards, and a pseudorandom permutation of the source's block numbers
says which block each number stands for; a new permutation begins when all blocks are
used. So no block is drawn again before every other block of its source was, and a rerun
draws the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

#: Words that one task places in a row within a source.
GROUP_WORDS = 1_000_000


@dataclass(frozen=True)
class Share:
    """A source's number in code-point order, its words, and the words the mix should take."""
    number: int
    source: str | None
    size: int
    target: float

    def block(self, most: int, least_blocks: int = 100) -> int:
        """Words of each of its blocks: ``most``, or fewer if that would give under ``least_blocks``."""
        return max(1, min(most, self.size // least_blocks))


def word_count(text: str = "text") -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shares(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> list[Share]:
    """Split the total size by repeating weights, no source getting over ``most`` times
    its own; what is left over goes to the other sources by weight."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    target: dict[str | None, float] = {}
    while len(target) < len(names):
        rest = [name for name in names if name not in target]
        unit = (sum(sizes.values()) - sum(target.values())) / sum(weight[name] for name in rest)
        full = {name: most * sizes[name] for name in rest if unit * weight[name] > most * sizes[name]}
        target |= full or {name: unit * weight[name] for name in rest}
    return [Share(k, name, sizes[name], target[name]) for k, name in enumerate(names)]


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0 .. ``count`` - 1 puts each index.

    A Feistel network permutes the next even power of two; values that fall
    outside the range are permuted again until they are inside.
    """
    half = np.array([max(1, -(-int(n - 1).bit_length() // 2)) for n in np.unique(count)], np.uint64)
    half = half[np.searchsorted(np.unique(count), count)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, key, count = index.astype(np.uint64), key.astype(np.uint64), count.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn << 40)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = todo[value[todo] >= count[todo]]
    return value.astype(np.int64)


def shard_counts(draws: np.ndarray, shard_blocks: int, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each output shard, a multinomial draw of blocks per source that uses up
    ``draws`` exactly."""
    rng, left, shard = np.random.default_rng(seed), draws.copy(), 0
    while left.sum():
        n = min(shard_blocks, int(left.sum()))
        counts = left.copy() if n == left.sum() else np.zeros_like(left)
        while missing := n - int(counts.sum()):
            rest = left - counts
            counts = np.minimum(counts + rng.multinomial(missing, rest / rest.sum()), left)
        yield shard, counts
        left, shard = left - counts, shard + 1


def placed(docs: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """doc_id, body, source, size, offset: where each text begins in its source's words."""
    sized = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("body"), "source",
                        word_count().alias("size")).distinct()
    sized = materialize(sized, "sized")
    totals = sized.groupBy("source").agg(F.ceil(F.sum("size") / group_words).alias("n"))
    grouped = sized.join(totals, sized["source"].eqNullSafe(totals["source"])).select(
        sized["*"], F.pmod(F.xxhash64("doc_id", "body"), F.greatest("n", F.lit(1))).alias("part"))
    # Each part is summed on its own; parts are then lined up by their sums.
    before = F.sum("size").over(Window.partitionBy("source", "part").orderBy(F.xxhash64("body", "doc_id"), "doc_id")
                                .rowsBetween(Window.unboundedPreceding, -1))
    sums = grouped.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("part").alias("p"),
        F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("part")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    inside = grouped.withColumn("inside", F.coalesce(before, F.lit(0)))
    lined = inside.join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    out = materialize(lined.select("doc_id", "body", "source", "size", (F.col("ahead") + F.col("inside")).alias("offset")),
                      "placed")
    discard(sized)
    return out


def drawn_blocks(spark: SparkSession, plan: list[Share], block_words: int, shard_blocks: int, most: int,
                 seed: int) -> DataFrame:
    """shard, slot, number, block: which block of which source each output slot holds."""
    blocks = np.array([-(-s.size // s.block(block_words)) for s in plan], np.int64)
    draws = np.array([min(round(s.target * b / s.size), most * b) if s.size else 0
                      for s, b in zip(plan, blocks.tolist())], np.int64)
    used, rows = np.zeros_like(draws), []
    for shard, counts in shard_counts(draws, shard_blocks, seed):
        slot = 0
        for number in np.flatnonzero(counts).tolist():
            n = int(counts[number])
            rows.append((shard, slot, number, int(used[number]), n, int(blocks[number])))
            slot += n
        used += counts

    @F.pandas_udf("long")
    def block_of(draw: pd.Series, blocks: pd.Series, number: pd.Series) -> pd.Series:
        turn, index = np.divmod(draw.to_numpy(), blocks.to_numpy())
        key = (number.to_numpy() * 1_000_003 + turn) * 1_000_003 + seed
        return pd.Series(permuted(index, blocks.to_numpy(), key))

    runs = spark.createDataFrame(rows, "shard long, slot long, number long, draw long, n long, blocks long")
    each = runs.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    return each.select("shard", (F.col("slot") + F.col("k")).alias("slot"), "number",
                       block_of(F.col("draw") + F.col("k"), "blocks", "number").alias("block"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block_words: int = 128,
        shard_blocks: int = 1 << 17, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mixture of ``docs`` (doc_id, text, source) with all sources' words as its size.

    Sources weigh ``weights`` in turn, in code-point order, NULL last; none gives over
    ``most`` times its words. Returns two tables:

    * documents: doc_id, body, size, source_size, target, taken, and pieces, the word
      ranges taken from the text with how often each is taken;
    * slots: shard, slot, number (of the source), block.

    Texts without words are never taken. Rows that repeat an id, text and source count
    once. An empty table gives empty results. One row per source passes the driver.

    Blocks have ``block_words`` words. A source too small for a hundred of them has shorter ones, so that whole
    blocks still meet its target.
    """
    spark = docs.sparkSession
    words = placed(docs)
    sizes = {r["source"]: r["size"] for r in words.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    plan = shares(sizes, weights, most)
    slots = drawn_blocks(spark, plan, block_words, shard_blocks, most, seed)
    table = spark.createDataFrame([(s.number, s.source, s.size, float(s.target), s.block(block_words)) for s in plan],
                                  "number long, name string, source_size long, target double, step long")
    words = words.join(table, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    first, last = F.col("offset"), F.col("offset") + F.col("size")
    cut = words.filter("size > 0").select(
        "doc_id", "body", "number", "offset", "size", "step",
        F.explode(F.sequence(F.floor(first / F.col("step")), F.floor((last - 1) / F.col("step")))).alias("block"))
    pieces = cut.select(
        "number", "block", "doc_id", "body",
        F.greatest(F.lit(0), F.col("block") * F.col("step") - first).alias("start"),
        F.least(F.col("size"), (F.col("block") + 1) * F.col("step") - first).alias("stop"))
    times = slots.groupBy("number", "block").agg(F.count(F.lit(1)).alias("times"))
    taken = pieces.join(times, ["number", "block"]).groupBy(
        F.col("doc_id").alias("_id"), F.col("body").alias("_body"), F.col("number").alias("_number")).agg(
        F.sum((F.col("stop") - F.col("start")) * F.col("times")).alias("taken"),
        F.collect_list(F.struct("start", "stop", "times")).alias("pieces"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("body") == F.col("_body")) & (F.col("number") == F.col("_number"))
    out = words.join(taken, same, "left").select(
        "doc_id", "body", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), "pieces")
    return out, slots


def stretches(text: str, pieces: list) -> list[str]:
    """The taken word ranges of a text, neighbouring ranges of one turn in one string."""
    spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    out = []
    pieces = sorted((p["start"], p["stop"], p["times"]) for p in pieces)
    for turn in range(1, max(p[2] for p in pieces) + 1):
        begin = end = None
        for start, stop, times in pieces:
            if times < turn:
                continue
            if end != start:
                if end is not None:
                    out.append(text[spans[begin][0]:spans[end - 1][1]])
                begin = start
            end = stop
        out.append(text[spans[begin][0]:spans[end - 1][1]])
    return out


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mixture takes them: one row for each stretch of a text that is taken,
    as often as it is taken, with the document's other columns and its own ``n_chars``."""
    taken, _ = mix(docs, **options)
    taken = taken.filter("taken > 0").select(F.col("doc_id").alias("_id"), F.col("body").alias("_body"),
                                             F.col("source").alias("_source"), "pieces")
    cut = F.udf(stretches, "array<string>")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("body"))
    joined = whole.join(taken, F.col("doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("body") == F.col("_body"))
                        & F.col("doc.source").eqNullSafe(F.col("_source")))
    new = {"text": F.col("stretch")} | ({"n_chars": F.length("stretch").cast("long")} if "n_chars" in docs.columns else {})
    return joined.select("doc", F.explode(cut("doc.text", "pieces")).alias("stretch")).select(
        *(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    documents, _ = mix(read_table(spark, folder, "documents"))
    return documents.select("doc_id", "size", "source_size", "target", "taken")
