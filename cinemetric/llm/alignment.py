"""How the tokens of two tokenizers overlap, with corpus-wide counts of overlapping id pairs.

A first pass encodes every text with both tokenizers, aligns the tokens by their bytes and finds
the distinct pairs of ids that overlap. A minimal perfect hash function gives each pair its own number below the
number of pairs, so that counts need no keys: tasks fill dense vectors of counts, which are
summed in a tree. The pairs stand beside the counts, so that a number is only used for the pair it
belongs to. A second pass aligns the documents again and looks their pairs up.

Pairs are handled in slices of bounded size, so what is broadcast does not grow with the corpus. Their
number is bounded by the two vocabularies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm import tokens
from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

#: Pairs whose hash function one task builds, and pairs of a slice.
SHARD_PAIRS, SLICE_PAIRS = 1 << 16, 1 << 21
#: Tokens that are aligned at once, and pairs that a task counts before it passes them on.
CHUNK, HELD_PAIRS = 1 << 18, 1 << 20


def sizes_of(byte_level: bytes, pieces: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every id of both vocabularies."""
    return tuple(np.array([len(token) for token in spelt], np.int64)
                 for spelt in (tokens.byte_level(byte_level).spelt, tokens.pieces(pieces)[1]))


def width_of(size: np.ndarray | list) -> np.dtype:
    """The smallest integers that hold the ids of a vocabulary."""
    return np.min_scalar_type(len(size) - 1)


def encoded(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """doc_id, row (a number of its own), a, b: each text's ids by both tokenizers, as binary.

    The byte-level tokenizer reads the text with a space ahead, as the other adds one itself. NULL and empty
    texts, and those that the ids do not spell exactly, have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, (second, spelt) = tokens.byte_level(shared.value[0]), tokens.pieces(shared.value[1])
        for batch in batches:
            a, b = [], []
            for text in batch.pop("text"):
                ids = second.encode(text)
                if text and b"".join(map(spelt.__getitem__, ids)) == b" " + text.encode():
                    a.append(first.ids(" " + text).astype(width_of(first.spelt)).tobytes())
                    b.append(np.array(ids, width_of(spelt)).tobytes())
                else:
                    a.append(b"")
                    b.append(b"")
            yield batch.assign(a=a, b=b)

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(run, "doc_id long, row long, a binary, b binary")


@dataclass(frozen=True)
class Alignment:
    """Aligned tokens of some documents, one after the other.

    ``pairs`` holds each overlap's ids as one number. ``ends`` has a row for every document: where its tokens of
    both tokenizers, its overlaps and its groups end.
    """
    a: np.ndarray
    b: np.ndarray
    pairs: np.ndarray
    ends: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray

    @classmethod
    def of(cls, a: list[bytes], b: list[bytes], sizes: tuple[np.ndarray, np.ndarray]) -> Alignment:
        """Two overlapping tokens share one stretch of bytes between neighbouring token ends of either side,
        so such stretches are the overlaps."""
        ids = [np.frombuffer(b"".join(side), width_of(size)) for size, side in zip(sizes, (a, b))]
        ends = [np.cumsum(size[side]) for size, side in zip(sizes, ids)]
        marks = np.zeros((2, 1 + max((int(end[-1]) for end in ends if len(end)), default=0)), bool)
        marks[0, ends[0]] = marks[1, ends[1]] = True
        stretches = np.flatnonzero(marks.any(axis=0))
        closes = marks[:, stretches]
        at = np.cumsum(closes, axis=1) - closes
        groups = closes.all(axis=0)
        last = [np.cumsum([len(text) // side.itemsize for text in texts]) for side, texts in zip(ids, (a, b))]
        links = np.searchsorted(stretches, np.append(0, ends[0])[last[0]], side="right")
        closed = np.append(0, np.cumsum(groups))
        common = [marks[1 - k, end] for k, end in enumerate(ends)]
        return cls(*ids, ids[0][at[0]].astype(np.int64) * len(sizes[1]) + ids[1][at[1]],
                   np.stack([*last, links, closed[links]], axis=1), *common)

    def written(self) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2``, in decimal ids."""
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        stops = [np.flatnonzero(side) + 1 for side in (self.a_groups, self.b_groups)]
        group = [np.cumsum(side) - side for side in (self.a_groups, self.b_groups)]
        codes[np.arange(len(self.a)) + np.append(0, stops[1])[group[0]]] = self.a.astype(np.int64) * 3 + self.a_groups
        codes[np.arange(len(self.b)) + stops[0][group[1]]] = self.b.astype(np.int64) * 3 + 2 * self.b_groups
        parts = decimals(1 + int(codes.max(initial=0)) // 3)[codes].tolist()
        bounds = np.append(0, self.ends[:, 0] + self.ends[:, 1])
        return ["".join(parts[start:stop])[:-1] for start, stop in zip(bounds, bounds[1:])]


@lru_cache(maxsize=4)
def decimals(n: int) -> np.ndarray:
    """Numbers below ``n``, each followed by a comma, a bar and a semicolon."""
    return np.array([f"{k}{sign}" for k in range(n) for sign in ",|;"] + [None], object)[:-1]


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches cut into runs of rows of bounded size; a longer document stands alone."""
    for batch in batches:
        size = batch["b"].map(len).cumsum() // CHUNK
        for _, part in batch.groupby(size, sort=False):
            yield part


def summed(pairs: np.ndarray, times: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs, with ``more`` occurrences added."""
    new, count = np.unique(more, return_counts=True)
    every, counts = np.concatenate([pairs, new]), np.concatenate([times, count])
    order = np.argsort(every, kind="stable")
    every, counts = every[order], counts[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[:len(every)])
    return every[first], np.add.reduceat(counts, first) if len(first) else counts


def scattered(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of every key, another one for each level."""
    out = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def hash_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bits by level, as 64-bit words. A key's own bit is the first level's at which no other key left has its place."""
    levels = []
    while len(keys):
        words = np.zeros(-(-2 * len(keys) // 64), np.uint64)
        place = scattered(keys, len(levels)) % np.uint64(64 * len(words))
        values, first, times = np.unique(place, return_index=True, return_counts=True)
        alone = values[times == 1]
        np.bitwise_or.at(words, (alone >> np.uint64(6)).astype(np.int64), np.uint64(1) << (alone & np.uint64(63)))
        keys = np.delete(keys, first[times == 1])
        levels.append(words)
    return levels


class PairIndex:
    """A minimal perfect hash function over the pairs of some shards.

    A pair belongs to shard ``pair % shards``. Its number is the count of bits set before its own.
    """

    def __init__(self, shards: int, functions: dict[int, list[np.ndarray]]):
        self.shards = shards
        depth = max((len(levels) for levels in functions.values()), default=0)
        self.starts, self.bits, at = np.zeros((depth, shards), np.int64), np.zeros((depth, shards), np.uint64), 0
        for shard, levels in functions.items():
            for level, words in enumerate(levels):
                self.starts[level, shard], self.bits[level, shard] = at, 64 * len(words)
                at += len(words)
        self.words = np.concatenate([np.zeros(0, np.uint64), *(w for levels in functions.values() for w in levels)])
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before, self.size = np.cumsum(ones) - ones, int(ones.sum())

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's number. Pairs that the function was not made for get any number or -1."""
        out, todo, shard = np.full(len(pairs), -1, np.int64), np.arange(len(pairs)), pairs % self.shards
        for level, (starts, bits) in enumerate(zip(self.starts, self.bits)):
            todo = todo[bits[shard[todo]] > 0]
            where = shard[todo]
            place = scattered(pairs[todo], level) % bits[where]
            word, bit = starts[where] + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            found = self.words[word] >> bit
            own = (found & np.uint64(1)).astype(bool)
            low = self.words[word[own]] & ((np.uint64(1) << bit[own]) - np.uint64(1))
            out[todo[own]] = self.before[word[own]] + np.bitwise_count(low)
            todo = todo[~own]
        return out


def pair_indexes(pairs: DataFrame, shards: int) -> Iterator[PairIndex]:
    """Hash functions over the distinct ``pairs`` (pair), for one slice of shards after the other."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        levels = hash_levels(rows["pair"].to_numpy())
        return pd.DataFrame({"shard": int(rows["pair"].iloc[0] % shards), "level": range(len(levels)),
                             "words": [words.tobytes() for words in levels]})

    built = materialize(pairs.select("pair").distinct().groupBy(F.col("pair") % shards)
                        .applyInPandas(build, "shard long, level int, words binary"), "pair-hashes")
    each = max(1, SLICE_PAIRS // SHARD_PAIRS)
    for start in range(0, shards, each):
        functions: dict[int, list[np.ndarray]] = {}
        for r in sorted(built.filter(F.col("shard").between(start, start + each - 1)).collect()):
            functions.setdefault(r["shard"], []).append(np.frombuffer(r["words"], np.uint64))
        if functions:
            yield PairIndex(shards, functions)
    discard(built)


def summed_counts(pairs: DataFrame, index: PairIndex, leaf_rows: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of ``index`` and its total count, both by number, from partial counts (pair, n)."""
    context = pairs.sparkSession.sparkContext
    shared = context.broadcast(index)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = np.zeros((2, shared.value.size), np.int64)
        for batch in batches:
            keys = batch["pair"].to_numpy()
            number = shared.value.numbers(keys)
            vectors[0, number] = keys
            np.add.at(vectors[1], number, batch["n"].to_numpy())
        yield pd.DataFrame({"vectors": [vectors.tobytes()]})

    own = [int(shard) for shard in np.flatnonzero(index.bits[0])]
    mine = pairs.filter((F.col("pair") % index.shards).between(own[0], own[-1]))
    leaves = mine.coalesce(-(-mine.count() // leaf_rows)).mapInPandas(fill, "vectors binary")

    def add(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.stack([np.maximum(one[0], other[0]), one[1] + other[1]])

    out = leaves.rdd.map(lambda r: np.frombuffer(r["vectors"], np.int64).reshape(2, -1)).treeReduce(add, 3)
    shared.unpersist()
    return out[0], out[1]


def align(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """One row for every row of ``docs`` (doc_id, text): how its tokens by both tokenizers overlap.

    n_a and n_b are its tokens, n_groups the shortest runs of both that end together, n_links the pairs of
    tokens that share bytes. Over its links, count_sum adds up how many links of the whole corpus join the
    same two ids, and n_best counts those than which none is more frequent for the second id. ``groups`` is the
    SHA-256 of the groups as written by ``Alignment.written``. Texts without ids have zeros and empty groups.
    Repeated rows count each; other columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    sizes = sizes_of(byte_level, pieces)
    width = len(sizes[1])
    texts = materialize(encoded(docs, byte_level, pieces), "encoded")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for chunk in chunks(batches):
            pairs, times = summed(pairs, times, Alignment.of(chunk["a"], chunk["b"], sizes).pairs)
            if len(pairs) > HELD_PAIRS:
                yield pd.DataFrame({"pair": pairs, "n": times})
                pairs, times = pairs[:0], times[:0]
        yield pd.DataFrame({"pair": pairs, "n": times})

    pairs = materialize(texts.select("a", "b").mapInPandas(count, "pair long, n long"), "pairs")
    shards = pairs.count() // SHARD_PAIRS | 1
    most, slices = np.zeros(width, np.int64), []
    for index in pair_indexes(pairs, shards):
        keys, counts = summed_counts(pairs, index)
        np.maximum.at(most, keys % width, counts)
        slices.append(spark.sparkContext.broadcast((index, keys, counts)))
    discard(pairs)

    def look_up(shared, main: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index, keys, counts = shared.value if shared else (None, None, None)
            for chunk in chunks(batches):
                aligned = Alignment.of(chunk["a"], chunk["b"], sizes)
                sums = np.zeros((2, len(aligned.pairs) + 1), np.int64)
                if index:
                    number = index.numbers(aligned.pairs)
                    count = np.where((number >= 0) & (keys[number] == aligned.pairs), counts[number], 0)
                    np.cumsum(count, out=sums[0, 1:])
                    np.cumsum(count == most[aligned.pairs % width], out=sums[1, 1:])
                ends = np.vstack([np.zeros((1, 4), np.int64), aligned.ends])
                out = pd.DataFrame(np.diff(ends, axis=0) * main, columns=["n_a", "n_b", "n_links", "n_groups"])
                out["count_sum"], out["n_best"] = np.diff(sums[:, ends[:, 2]], axis=1)
                out["groups"] = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in aligned.written()] \
                    if main else ""
                yield out.assign(doc_id=chunk["doc_id"].array, row=chunk["row"].array)
        return texts.mapInPandas(run, "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, "
                                      "n_best long, count_sum long, groups string")

    found = look_up(slices[0] if slices else None, True)
    for shared in slices[1:]:
        found = found.union(look_up(shared, False))
    sums = [F.sum(name).alias(name) for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums, F.max("groups").alias("groups")).drop("row")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a SentencePiece vocabulary overlap in every document."""
    aligned = align(read_table(spark, folder, "documents"), tokens.vocabulary_file("byte_bpe_50k.json"),
                    tokens.vocabulary_file("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("groups", "groups_sha256")
