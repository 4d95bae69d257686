"""Shards of near-equal size, by histogram sort.

Rows are ordered by a 64-bit key. Instead of sorting first and cutting later, the exact
number of bytes below candidate boundaries is counted across all partitions. Each
boundary is narrowed between its two nearest candidates until it meets the tolerance, and
only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
#: Candidates tried in a round between the two that enclose a boundary.
PROBES = 15
#: Keys of equal texts lie between two neighbouring multiples of this.
GROUP = 1 << 24


class Boundary(NamedTuple):
    """A key with the exact bytes and rows whose keys are below it."""
    key: int
    size: int
    rows: int


def text_order() -> Column:
    """A pseudorandom key that keeps equal texts together but can still cut between them."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(-GROUP)) \
        .bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(GROUP - 1)))


def below(keys: DataFrame, probes: list[int]) -> list[Boundary]:
    """Exact bytes and rows of ``keys`` (key, size) below every probe (in order)."""
    cuts = np.array(probes, np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, rows = np.zeros(len(cuts) + 1, np.int64), np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            cell = np.searchsorted(cuts, batch["key"].to_numpy(), side="right")
            np.add.at(size, cell, batch["size"].to_numpy())
            np.add.at(rows, cell, 1)
        used = np.flatnonzero(rows)
        yield pd.DataFrame({"cell": used, "size": size[used], "rows": rows[used]})

    cells = keys.select("key", "size").mapInPandas(count, "cell long, size long, rows long") \
        .groupBy("cell").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect()
    size, rows = np.zeros(len(cuts) + 1, np.int64), np.zeros(len(cuts) + 1, np.int64)
    for cell in cells:
        size[cell["cell"]], rows[cell["cell"]] = cell["size"], cell["rows"]
    return [Boundary(*x) for x in zip(probes, np.cumsum(size)[:-1].tolist(), np.cumsum(rows)[:-1].tolist())]


def between(low: int, high: int, n: int) -> set[int]:
    """Up to ``n`` evenly spaced keys strictly between two keys."""
    return {low + (high - low) * k // (n + 1) for k in range(1, n + 1)} - {low, high}


def boundaries(keys: DataFrame, parts: int, tolerance: float) -> list[Boundary]:
    """The lower boundary of each of ``parts`` parts with near-equal bytes.

    Rounds go on until each boundary is within ``tolerance`` of a part's size of its
    place, or lies next to a single key that no boundary can cut.
    """
    total = keys.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).first()
    size = total["size"] or 0
    known = {LOWEST: Boundary(LOWEST, 0, 0), HIGHEST: Boundary(HIGHEST, size, total["rows"])}
    goals = [size * k / parts for k in range(1, parts)]
    probes = between(LOWEST, HIGHEST, parts * (PROBES + 1)) if size else set()
    while probes:
        known |= {found.key: found for found in below(keys, sorted(probes))}
        order = sorted(known.values())
        sizes, probes = [b.size for b in order], set()
        for goal in goals:
            at = int(np.searchsorted(sizes, goal))
            low, high = order[max(at - 1, 0)], order[at]
            if min(goal - low.size, high.size - goal) > tolerance * size / parts:
                probes |= between(low.key, high.key, PROBES)
    order = sorted(known.values())
    sizes = np.array([b.size for b in order])
    return [known[LOWEST], *(order[int(np.argmin(np.abs(sizes - goal)))] for goal in goals)]


def around_groups(keys: DataFrame, cuts: list[Boundary], slack: float) -> list[Boundary]:
    """``cuts`` moved to the nearest edge of the group of equal texts that they cut, where that moves up to ``slack`` bytes."""
    edges = {edge for cut in cuts[1:] for edge in (cut.key & -GROUP, (cut.key & -GROUP) + GROUP) if edge <= HIGHEST}
    exact = {found.key: found for found in below(keys, sorted(edges))} if edges else {}
    out = cuts[:1]
    for cut in cuts[1:]:
        sides = [exact[edge] for edge in (cut.key & -GROUP, (cut.key & -GROUP) + GROUP) if edge in exact]
        near = min(sides, key=lambda side: abs(side.size - cut.size), default=cut)
        out.append(near if abs(near.size - cut.size) <= slack and near.key >= out[-1].key else cut)
    return out


def shard(docs: DataFrame, shards: int = 40, tolerance: float = 0.005, part_bytes: int = 128 << 20,
          group_slack: float = 0.02) -> DataFrame:
    """``docs`` with size, shard and slot, all shards having near-equal bytes.

    ``size`` is the text's UTF-8 length plus 16; NULL texts count 16. ``slot`` numbers
    the rows of a shard from 0 without gaps. A shard is made of parts of about
    ``part_bytes``, each sorted by one task. Equal texts sit side by side; a group of
    them is only cut where keeping it whole would change a shard by more than ``group_slack`` of its size. Columns of
    these names in ``docs`` are replaced; all others stay. Missing or
    repeated ids and an empty table are fine; rows that agree in id and text
    are never cut apart.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    keys = materialize(docs.select(text_order().alias("key"), size.alias("size")), "shard-keys")
    per_shard = (keys.agg(F.sum("size")).first()[0] or 0) / shards
    parts_each = max(1, -(-int(per_shard) // part_bytes))
    starts = boundaries(keys, shards * parts_each, tolerance)
    starts = around_groups(keys, starts, group_slack * per_shard)
    discard(keys)
    cuts = np.array([b.key for b in starts[1:]], np.int64)

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right").astype(np.int32))

    first_rows = np.array([b.rows for b in starts], np.int64)
    offsets = first_rows - np.repeat(first_rows[::parts_each], parts_each)

    @F.pandas_udf("long")
    def offset_of(part: pd.Series) -> pd.Series:
        return pd.Series(offsets[part.to_numpy()])

    kept = [c for c in docs.columns if c not in ("size", "slot", "shard")]
    rows = docs.select(F.struct(*kept).alias("doc"), size.alias("size"), text_order().alias("key")).withColumn("part", part_of("key"))
    slot = F.row_number().over(Window.partitionBy("part").orderBy("key", "doc.doc_id")) - 1 + offset_of("part")
    return rows.withColumn("slot", slot).select("doc.*", "size", "slot", F.floor(F.col("part") / parts_each).cast("int").alias("shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shards_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 40 shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    keys = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard(keys, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
