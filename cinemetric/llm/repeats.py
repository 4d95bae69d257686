"""Exact search for passages that repeat across a corpus, moving only text that may repeat.

A passage is a window of fixed width over the units of a text (words or bytes).
Every window has a key: the smallest hash among the short grams inside it, its
minimiser. Equal windows have equal keys, and neighbouring windows mostly share
theirs, so a text has few keys.

1. ``shared_keys`` counts keys over the corpus. Only windows whose key occurs in two
   different texts (or twice in one text, where that matters) can repeat.
2. ``travelling_runs`` sends each run of such windows as one packed string to the
   group of its key.
3. Each group compares its windows exactly. A group with very many runs is split by
   document; what a split group cannot decide alone is settled by
   ``settle_split_groups`` over one digest per distinct window and part.

Of several equal texts only the one with the smallest ``doc_id`` takes part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import materialize

#: Odd 64-bit multipliers, one for each doubling of the gram length, and one to finish.
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def gram_hashes(units: np.ndarray, doublings: int) -> np.ndarray:
    """A 64-bit hash of every run of ``2 ** doublings`` units (uint64)."""
    hashes, size = units, 1
    for k in range(doublings):
        hashes = hashes[:-size] * MULTIPLIERS[k] + hashes[size:]
        size *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MULTIPLIERS[-1]
    return hashes ^ (hashes >> np.uint64(29))


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def window_keys(units: np.ndarray, width: int, doublings: int) -> np.ndarray:
    """The key of every window of ``width`` units, as non-negative even int64 values."""
    grams = gram_hashes(units, doublings)
    return (sliding(np.minimum, grams, width - 2 ** doublings + 1) & np.uint64(0x7FFFFFFFFFFFFFFE)).view(np.int64)


def distinct_keys(units: np.ndarray, width: int, doublings: int, within: bool) -> np.ndarray:
    """The distinct keys of a text; with ``within``, a key that several places of the
    text give is odd instead of even."""
    if len(units) < width:
        return np.empty(0, np.int64)
    if not within:
        return np.unique(window_keys(units, width, doublings))
    grams, span = gram_hashes(units, doublings), width - 2 ** doublings + 1
    least = sliding(np.minimum, grams, span)
    around = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    chosen = grams[sliding(np.maximum, around, span) == grams]
    keys, places = np.unique(chosen & np.uint64(0x7FFFFFFFFFFFFFFE), return_counts=True)
    return (keys | (places > 1).astype(np.uint64)).view(np.int64)


def sketch(docs: DataFrame, units: Callable[[bytes], tuple[np.ndarray, bytes]], width: int,
           doublings: int, within: bool) -> DataFrame:
    """doc_id, body, low, high, keys for every text with at least one window.

    ``units`` gives the units of a text as uint64 and the bytes that stand for its
    whole content. ``body`` is a hash of the stored text that tells rows with a
    repeated ``doc_id`` apart; ``low`` and ``high`` are a 128-bit digest of the content.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, body, text in zip(batch["doc_id"], batch["body"], batch["text"]):
                values, content = units(text)
                if len(values) >= width:
                    low, high = np.frombuffer(xxhash.xxh3_128_digest(content), np.int64)
                    out.append((doc_id, body, low, high, distinct_keys(values, width, doublings, within)))
            yield pd.DataFrame(out, columns=["doc_id", "body", "low", "high", "keys"])

    return identified(docs).mapInPandas(
        run, "doc_id long, body long, low long, high long, keys array<long>")


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, body, text of the rows with a ``doc_id``, texts as bytes."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.filter("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("body"), text.alias("text"))


def first_copies(sketches: DataFrame) -> DataFrame:
    """doc_id, body: of each content, the row with the smallest ``doc_id``."""
    return sketches.groupBy("low", "high").agg(F.min(F.struct("doc_id", "body")).alias("first")).select("first.*")


def shared_keys(sketches: DataFrame, firsts: DataFrame) -> DataFrame:
    """doc_id, body, wanted: for first copies with windows that may repeat, their keys
    with the number of documents that have each."""
    every = sketches.select("doc_id", "body", "low", F.explode("keys").alias("key"))
    even = F.col("key").bitwiseAND(F.lit(-2))
    # Written first: adaptive execution can split a hot key only between plain inputs.
    shared = materialize(every.groupBy(even.alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.min("low").alias("a"), F.max("low").alias("b"),
        F.max(F.col("key").bitwiseAND(F.lit(1))).alias("again"))
        .filter("a <> b or again = 1").select("key", "n"), "shared-keys")
    return every.select("doc_id", "body", even.alias("key")).join(shared, "key") \
        .groupBy("doc_id", "body").agg(F.collect_list(F.struct("key", "n")).alias("wanted")) \
        .join(firsts, ["doc_id", "body"], "left_semi")


def runs_of_equal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of every run of equal neighbours."""
    new = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return np.append(0, new), np.append(new - 1, len(keys) - 1)


def part_of(doc_id: int, rows: int, part_rows: int) -> int:
    """The part of its group a document belongs to, or -1 for groups left whole."""
    parts = -(-rows // part_rows)
    return xxhash.xxh32_intdigest(int(doc_id).to_bytes(8, "little", signed=True)) % parts if parts > 1 else -1


def travelling_runs(docs: DataFrame, wanted: DataFrame, keys_and_cutter: Callable, width: int,
                    part_rows: int) -> DataFrame:
    """key, part, doc_id, body, start, piece: runs of windows with one wanted key.

    ``keys_and_cutter`` gives the window keys of a text and a function that cuts the
    units from one position up to another out of it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, body, text, pairs in zip(batch["doc_id"], batch["body"], batch["text"], batch["wanted"]):
                rows = {pair["key"]: pair["n"] for pair in pairs}
                keys, cut = keys_and_cutter(text)
                for first, last in zip(*(x.tolist() for x in runs_of_equal(keys))):
                    key = int(keys[first])
                    if key in rows:
                        out.append((key, part_of(doc_id, rows[key], part_rows), doc_id, body, first,
                                    cut(first, last + width)))
            yield pd.DataFrame(out, columns=["key", "part", "doc_id", "body", "start", "piece"])

    return identified(docs).join(wanted, ["doc_id", "body"]).mapInPandas(
        run, "key long, part int, doc_id long, body long, start int, piece binary")


def in_groups(runs: DataFrame) -> DataFrame:
    """All runs of a group's part together and in document order."""
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartition(parts, "key", "part").sortWithinPartitions("key", "part", "doc_id", "body", "start")


#: Covered units [start, stop) of a document; with a digest, the cover holds only if
#: an earlier document has the window too.
COVERS = "doc_id long, body long, start int, stop int, low long, high long"


def covers(doc_ids: np.ndarray, bodies: np.ndarray, starts: np.ndarray, width: int) -> pd.DataFrame:
    """One row for each stretch covered by windows at the given places (in order)."""
    if not len(starts):
        return pd.DataFrame(columns=["doc_id", "body", "start", "stop", "low", "high"])
    new = np.flatnonzero((doc_ids[1:] != doc_ids[:-1]) | (bodies[1:] != bodies[:-1])
                         | (starts[1:] > starts[:-1] + width) | (starts[1:] < starts[:-1])) + 1
    first, last = np.append(0, new), np.append(new - 1, len(starts) - 1)
    return pd.DataFrame({"doc_id": doc_ids[first], "body": bodies[first], "start": starts[first],
                         "stop": starts[last] + width, "low": None, "high": None})


def undecided(doc_ids: np.ndarray, bodies: np.ndarray, starts: np.ndarray, width: int,
              windows: list[bytes]) -> pd.DataFrame:
    """One row for each window that only the other parts of its group can decide."""
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, windows)), np.int64).reshape(-1, 2)
    return pd.DataFrame({"doc_id": doc_ids, "body": bodies, "start": starts, "stop": starts + width,
                         "low": digests[:, 0], "high": digests[:, 1]})


def settle_split_groups(found: DataFrame) -> DataFrame:
    """doc_id, body, covers: all units of a document that earlier documents cover.

    Each part of a split group has at most one document per undecided window, so the
    rows of one digest are as many as the parts of its group."""
    open_rows = found.filter("low is not null")
    earliest = open_rows.groupBy("low", "high").agg(F.min("doc_id").alias("earliest"))
    later = open_rows.join(earliest, ["low", "high"]).filter("doc_id > earliest")
    return found.filter("low is null").select("doc_id", "body", "start", "stop") \
        .union(later.select("doc_id", "body", "start", "stop")) \
        .groupBy("doc_id", "body").agg(F.collect_list(F.struct("start", "stop")).alias("covers"))


def with_covers(docs: DataFrame, sketches: DataFrame, firsts: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of ``docs`` as doc_id, text (bytes), covers, copy.

    ``copy`` marks texts with a window whose whole content an earlier document has.
    Rows without a ``doc_id`` have no covers and are never copies.
    """
    known = firsts.join(settle_split_groups(found), ["doc_id", "body"], "left").withColumn("first", F.lit(True))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("body"), text.alias("text")) \
        .join(known, ["doc_id", "body"], "left") \
        .select("doc_id", "text", "covers", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("copy"))


def covered(n: int, spans: list | None) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each maximal covered run of ``n`` units, overlapping covers joined."""
    if spans is None or not len(spans):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, [span["start"] for span in spans], 1)
    np.add.at(change, [span["stop"] for span in spans], -1)
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]
