"""Near-duplicate documents by SimHash, searched with a Gray-order hierarchical index.

Each document gets a 64-bit fingerprint: a bit is 1 if it is set in over half of
the XXH64 values of the document's word shingles. Documents whose fingerprints
differ in few bits are linked, and linked documents form groups.

Equal fingerprints collapse to one row before anything is compared. To find the
links among the rest, the 64 bits are cut into ``distance + 2`` blocks. Two
fingerprints within the distance agree on at least two whole blocks, so each
fingerprint is filed once under every pair of blocks, and only fingerprints
filed under equal bits can be linked. Within the files, fingerprints are sorted by
Gray rank, which puts codes that share many bits next to each other. Runs of
neighbours become nodes that keep the bits all of them share; runs of nodes
become upper nodes in the same way. A search descends this tree with pairs of
nodes: the differences on shared bits only add up on the way down, so a pair
that exceeds the distance is dropped with everything below it.

A file that spans several batches of the sorted table is cut into pieces of at
most one batch, and pairs of pieces are compared as rows of their own, so that no task
has to hold a whole file however many fingerprints share its bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.components import smallest_reachable
from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

FANOUT = 8
PAIRS_AT_ONCE = 1 << 14
HASHES_AT_ONCE = 1 << 16
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text: 0 without words; fewer words than a shingle make one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends[:-1]]
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    spans = zip(starts, ends[size - 1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], 42) for a, b in spans), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for at in range(0, total, HASHES_AT_ONCE):
        octets = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id, fingerprint: the SimHash of every document as a signed 64-bit integer."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")) \
        .mapInPandas(run, docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in reflected Gray order, as a signed integer that sorts alike."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def block_masks(distance: int) -> list[int]:
    """Bit masks of every pair of blocks out of ``distance + 2`` blocks of near-equal width."""
    n = distance + 2
    cuts = [64 * k // n for k in range(n + 1)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


class GrayTree:
    """Hierarchical index over codes sorted by Gray rank, in one or more separate groups.

    Level 0 holds the codes. A node of a higher level covers up to ``FANOUT``
    neighbours of the level below and keeps their common bits as a mask
    (``shared``) and a pattern (``ones``). The top level has one node per group.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray):
        self.ones, self.shared = [codes], [np.full(len(codes), ALL_BITS)]
        self.children: list[np.ndarray] = []
        self.leaves = [np.arange(len(codes) + 1)]
        self.root = np.arange(len(codes))
        ones = any_one = codes
        while len(ones) > len(starts):
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ones))))
            first = np.flatnonzero((np.arange(len(ones)) - starts[group]) % FANOUT == 0)
            self.children.append(np.append(first, len(ones)))
            self.leaves.append(self.leaves[-1][self.children[-1]])
            ones = np.bitwise_and.reduceat(ones, first)
            any_one = np.bitwise_or.reduceat(any_one, first)
            starts = np.searchsorted(first, starts)
            self.ones.append(ones)
            self.shared.append(~(ones ^ any_one))

    def link(self, distance: int, pairs: tuple[np.ndarray, np.ndarray]) -> None:
        """Unite all codes within the distance below the given pairs of top nodes."""
        stack = [(len(self.ones) - 1, *pairs)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            a, b = self._apart(level, a, b)
            if level == 0:
                self._unite(a, b)
            elif len(a):
                stack.append((level - 1, *self._below(level - 1, a, b, distance)))

    def _apart(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop the pairs of nodes whose codes are all united already."""
        first = self.leaves[level][:-1]
        low, high = np.minimum.reduceat(self.root, first), np.maximum.reduceat(self.root, first)
        open_pair = (low[a] != high[b]) | (low[b] != high[a])
        return a[open_pair], b[open_pair]

    def _below(self, level: int, a: np.ndarray, b: np.ndarray,
               distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of children that differ in at most ``distance`` of their shared bits."""
        bounds = self.children[level]
        n_a, n_b = bounds[a + 1] - bounds[a], bounds[b + 1] - bounds[b]
        total = n_a * n_b
        pair = np.repeat(np.arange(len(a)), total)
        nth = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
        left, right = bounds[a][pair] + nth // n_b[pair], bounds[b][pair] + nth % n_b[pair]
        # A node paired with itself meets each pair of its children once.
        once = (a != b)[pair] | ((left < right) if level == 0 else (left <= right))
        left, right = left[once], right[once]
        ones, shared = self.ones[level], self.shared[level]
        apart = np.bitwise_count((ones[left] ^ ones[right]) & shared[left] & shared[right])
        return left[apart <= distance], right[apart <= distance]

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            differ = low != high
            if not differ.any():
                return
            a, b = a[differ], b[differ]
            np.minimum.at(root, high[differ], low[differ])
            while (root[root] != root).any():
                root[:] = root[root]


def _linked(codes: np.ndarray, tree: GrayTree) -> dict[str, np.ndarray]:
    """a, b: every united code with the one that stands for its set."""
    moved = np.flatnonzero(tree.root != np.arange(len(codes)))
    return {"a": codes[moved].view(np.int64), "b": codes[tree.root[moved]].view(np.int64)}


#: Columns of the first pass: links found (a, b), or a piece of a file that may go on elsewhere.
LINK_ROWS = {"a": "long", "b": "long", "file": "int", "bits": "long", "piece": "long", "ones": "long",
             "shared": "long", "members": "array<long>"}
ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "array<long>": pa.list_(pa.int64())}


def _rows(columns: dict[str, str], **values) -> pa.RecordBatch:
    """A batch with the given columns; those without values are NULL."""
    n = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(values[name], ARROW_TYPES[kind]) if name in values else pa.nulls(n, ARROW_TYPES[kind])
         for name, kind in columns.items()], names=list(columns))


def near_links(codes: DataFrame, distance: int = 4) -> DataFrame:
    """a, b: links that join all distinct ``fingerprint`` values of ``codes`` within
    the distance into the same sets as the complete list of close pairs would."""
    masks = np.array(block_masks(distance), np.uint64)
    signed = F.array(*[F.lit(int(m)) for m in masks.view(np.int64)])
    filed = codes.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("file"))
    order = [F.col("file"), F.col("fingerprint").bitwiseAND(F.get(signed, F.col("file"))),
             gray_rank(F.col("fingerprint"))]
    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = filed.repartitionByRange(parts, *order).sortWithinPartitions(*order)

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, file = (batch.column(name).to_numpy() for name in ("fingerprint", "file"))
            values = values.view(np.uint64)
            bits = values & masks[file]
            starts = np.append(0, np.flatnonzero((bits[1:] != bits[:-1]) | (file[1:] != file[:-1])) + 1)
            tree, top = GrayTree(values, starts), np.arange(len(starts))
            tree.link(distance, (top, top))
            yield _rows(LINK_ROWS, **_linked(values, tree))
            # Neighbouring batches may hold more of the first and the last file.
            ends = np.append(starts, len(values))
            edge = sorted({0, len(starts) - 1})
            members = [values[ends[k]:ends[k + 1]] for k in edge]
            ones = np.array([np.bitwise_and.reduce(m) for m in members], np.uint64)
            some = np.array([np.bitwise_or.reduce(m) for m in members], np.uint64)
            names = [xxhash.xxh3_64_intdigest(m.tobytes(), k) >> 1 for m, k in zip(members, file[starts[edge]].tolist())]
            yield _rows(LINK_ROWS, file=file[starts[edge]], bits=bits[starts[edge]].view(np.int64), piece=names,
                        ones=ones.view(np.int64), shared=(~(ones ^ some)).view(np.int64),
                        members=[m.view(np.int64) for m in members])

    found = materialize(filed.mapInArrow(within, ", ".join(f"{n} {t}" for n, t in LINK_ROWS.items())), "simhash-links")
    pieces = found.filter("piece is not null")
    left, right = (pieces.select("file", "bits", *[F.col(c).alias(f"{c}_{side}") for c in ("piece", "ones", "shared")])
                   for side in ("l", "r"))
    pairs = left.join(right, ["file", "bits"]).filter(
        (F.col("piece_l") < F.col("piece_r")) &
        (F.bit_count(F.col("ones_l").bitwiseXOR(F.col("ones_r")).bitwiseAND(F.col("shared_l"))
                     .bitwiseAND(F.col("shared_r"))) <= distance)).select("piece_l", "piece_r")
    for side in ("l", "r"):
        pairs = pairs.join(pieces.select(F.col("piece").alias(f"piece_{side}"),
                                         F.col("members").alias(f"members_{side}")), f"piece_{side}")

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, other in zip(batch["members_l"], batch["members_r"]):
                codes = np.concatenate([one, other]).view(np.uint64)
                tree = GrayTree(codes, np.array([0, len(one)]))
                tree.link(distance, (np.array([0]), np.array([1])))
                yield pd.DataFrame(_linked(codes, tree))

    crossing = pairs.select("members_l", "members_r").mapInPandas(across, "a long, b long")
    return found.filter("a is not null").select("a", "b").union(crossing).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint, component_id for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the
    smallest ``doc_id`` reachable over links of at most ``distance`` bits. Texts
    without words have fingerprint 0 and are linked like any other. Rows without a
    ``doc_id`` are grouped too, but never name a group unless it has no other row.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    codes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "codes")
    links = materialize(near_links(codes, distance), "links")
    sets = smallest_reachable(links)
    member = codes.join(sets, codes["fingerprint"] == sets["node"], "left") \
        .select("fingerprint", "doc_id", F.coalesce("smallest", "fingerprint").alias("set"))
    names = member.groupBy("set").agg(F.min("doc_id").alias("component_id"))
    named = materialize(member.join(names, "set").select("fingerprint", "component_id"), "groups")
    discard(codes, links)
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=4, distance=4)
