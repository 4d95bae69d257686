"""Documents packed into few training sequences of fixed length, by linear grouping.

Only the number of documents of each length matters to a packing, and there are no more
lengths than tokens in a sequence, so the packing itself is planned once for all documents of a length:

1. Large lengths are split into groups of equal cardinality and rounded up to the longest of
   their group, which leaves few sizes.
2. A linear program over whole fillings of a sequence, built up column by column, says how often each
   filling of rounded sizes is used.
3. Actual documents take the places of their group. What they are shorter stays free.
4. Small documents, and the few large ones left by rounding the program down, go where the least
   space is left that holds them.

The plan lists runs of equal sequences, so its size depends on the sequence length and not on
the data. Documents are then numbered within their length and look up their place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm import tokens
from cinemetric.session import materialize
from cinemetric.sources.tables import read_table


def best_filling(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the total price is greatest and all fit."""
    filling, free, layers = np.zeros(len(sizes), np.int64), np.arange(capacity + 1), [np.zeros(capacity + 1)]
    # The worth of any space if filled with up to one, two, ... documents; in the end only the whole space matters.
    for _ in range(capacity // int(sizes.min()) - 1):
        room = free[:, None] - sizes
        layers.append(np.maximum(layers[-1], np.where(room >= 0, layers[-1][room] + prices, 0).max(axis=1)))
    for worth in reversed(layers):
        room = capacity - sizes
        total = np.where(room >= 0, worth[room] + prices, 0)
        best = int(total.argmax())
        if total[best] > worth[capacity] + 1e-12:
            filling[best] += 1
            capacity -= int(sizes[best])
    return filling


def fillings(sizes: np.ndarray, counts: np.ndarray, capacity: int, most_steps: int = 5000) -> list[tuple[np.ndarray, int]]:
    """Fillings and how often each is used in whole, by column generation.

    ``most_steps`` bounds the work on improvements; any stage of it is a valid packing.
    """
    columns = np.diag(capacity // sizes).astype(float)
    for step in range(most_steps):
        if step % 50 == 0:
            inverse = np.linalg.inv(columns)
            used = inverse @ counts
        prices = inverse.sum(axis=0)
        new = best_filling(sizes, np.maximum(prices, 0), capacity)
        if new @ prices <= 1 + 1e-4:
            break
        change = inverse @ new
        steps = np.full(len(sizes), np.inf)
        np.divide(np.maximum(used, 0), change, out=steps, where=change > 1e-9)
        out = int(steps.argmin())
        columns[:, out] = new
        used -= steps[out] * change
        used[out] = steps[out]
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    used = np.floor(np.maximum(np.linalg.solve(columns, counts), 0) + 1e-6).astype(np.int64)
    return [(columns[:, k].round().astype(np.int64), int(n)) for k, n in enumerate(used) if n]


@dataclass
class Plan:
    """Runs of equal sequences. Each run places documents of one length: from number ``rank`` on, ``each``
    in every sequence from ``sequence`` on, the first of them at ``offset``."""
    capacity: int
    sequences: int = 0
    placed: dict[int, int] = field(default_factory=dict)
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    open: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def put(self, length: int, count: int, each: int, sequence: int, offset: int) -> None:
        rank = self.placed.get(length, 0)
        self.runs.append((length, rank, each, sequence, offset))
        self.placed[length] = rank + count

    def add(self, lengths: list[int], n: int) -> None:
        """``n`` new sequences, each holding documents of these lengths."""
        offset = 0
        for length in lengths:
            self.put(length, n, 1, self.sequences, offset)
            offset += length
        self.open.setdefault(self.capacity - offset, []).append((self.sequences, n))
        self.sequences += n

    def best_fit(self, length: int, count: int) -> None:
        """Place documents where the least space is left that holds one; open sequences if there is none."""
        while count:
            free = next((f for f in range(length, self.capacity + 1) if self.open.get(f)), self.capacity)
            each = free // length
            if self.open.get(free):
                first, n = self.open[free].pop()
            else:
                first, n = self.sequences, -(-count // each)
                self.sequences += n
            full = min(n, count // each)
            for start, size, inside in ((first, full, each), (first + full, min(1, n - full), count - full * each)):
                if size and 0 < inside <= each:
                    self.put(length, size * inside, inside, start, self.capacity - free)
                    self.open.setdefault(free - inside * length, []).append((start, size))
                    count, first, n = count - size * inside, first + size, n - size
            if n:
                self.open[free].append((first, n))


def plan_packing(lengths: dict[int, int], capacity: int, groups: int = 256, small: float = 1 / 4) -> Plan:
    """A packing of so many documents of each length (1 to ``capacity``) into few sequences."""
    plan, left = Plan(capacity), {length: n for length, n in lengths.items() if n}
    for length in [length for length in left if length > capacity * (1 - small)]:
        plan.add([length], left.pop(length))
    large = sorted((length for length in left if length > capacity * small), reverse=True)
    if large:
        counts = np.array([left[length] for length in large])
        group = np.arange(len(large)) if len(large) <= groups else (np.cumsum(counts) - counts) * groups // counts.sum()
        members = [[length for length, g in zip(large, group) if g == k] for k in np.unique(group)]
        sizes, demand = np.array([m[0] for m in members]), np.array([sum(left[x] for x in m) for m in members])
        for filling, n in fillings(sizes, demand, capacity):
            slots = [members[g] for g in np.flatnonzero(filling) for _ in range(filling[g])]
            while n:
                # As many equal sequences as the longest documents left in each slot's group allow.
                heads = [next(x for x in slot if left[x]) for slot in slots]
                same = min([n, *(left[x] // heads.count(x) for x in set(heads))])
                if not same:
                    # One document of a length is left for several slots.
                    same, heads = 1, []
                    for slot in slots:
                        heads.append(next(x for x in slot if left[x] > heads.count(x)))
                plan.add(heads, same)
                for x in heads:
                    left[x] -= same
                n -= same
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def token_pieces(docs: DataFrame, vocabulary: bytes, end_id: int = 2, capacity: int = 1024,
                 with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32 and, if asked for, ids, of every row of ``docs``.

    A text's ids end with ``end_id``. Texts of more than ``capacity`` ids are cut into pieces of that
    length, the first of which may be shorter. NULL texts are empty: one piece with only the end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokens.byte_level(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.ids(text or "", special=True), end_id).astype("<u4")
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for piece, stop in enumerate(stops):
                    part = ids[start:stop]
                    rows.append((doc_id, piece, start, stop - start, crc32(part), part if with_ids else None))
                    start = stop
            columns = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})[columns[:5 + with_ids]]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids)


def numbered(pieces: DataFrame, lengths: dict[int, int]) -> DataFrame:
    """``pieces`` as length, rank and row (all columns); ``rank`` numbers the pieces of each length from 0 without gaps.

    Each length is numbered in about as many parts as a part has rows, so none is sorted as a whole.
    """
    parts = pieces.sparkSession.createDataFrame([(length, int(n ** 0.5)) for length, n in lengths.items()],
                                                "length long, parts long")
    key = F.struct("doc_id", "start", "ids_crc32").alias("key")
    dealt = pieces.select("length", key, F.struct(*pieces.columns).alias("row")).join(F.broadcast(parts), "length") \
        .withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    ahead = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("key")) - 1
    return dealt.withColumn("inside", inside).join(ahead, ["length", "part"]).select(
        "length", (F.col("ahead") + F.col("inside")).alias("rank"), "row")


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset: each piece's sequence and the position of its first token there.

    Pieces need doc_id, start, length (1 to ``capacity``) and ids_crc32; other columns stay, but for any of the
    new names. Pieces follow one another in a sequence without gaps. Repeated rows are packed each; an empty table
    gives an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    lengths = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_packing(lengths, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    # All lengths' numbers, one after the other, make one line on which a run is found by its start.
    base = np.zeros(capacity + 1, np.int64)
    base[1:] = np.cumsum([lengths.get(k, 0) for k in range(capacity)])
    starts = base[runs[:, 0]] + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted(starts, base[length] + rank, side="right") - 1
        turn, inside = np.divmod(rank - runs[run, 1], runs[run, 2])
        return pd.DataFrame({"sequence_id": runs[run, 3] + turn, "offset": runs[run, 4] + inside * length})

    return numbered(pieces, lengths).withColumn("place", place("length", "rank")).select(
        "row.*", "place.sequence_id", "place.offset")


def token_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, ids, doc_ids: the token ids of every sequence, and whose they are, in order.

    Needs the ids of ``token_pieces``.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    vocabulary = tokens.vocabulary_file("byte_bpe_50k.json")
    pieces = materialize(token_pieces(read_table(spark, folder, "documents"), vocabulary), "pieces")
    return pack(pieces)
