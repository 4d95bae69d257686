"""Removal of repeated byte strings, by a logarithmic family of suffix arrays.

Only stretches that may repeat travel, each to the group of its minimiser, in
document order. A group reads them in batches. Every new batch gets a suffix
array, which is merge-scanned against the levels that hold the earlier text of the
group; strings of the full match length found there, or earlier in the batch, mark
repeats. The batch then becomes a level of its own, and levels of about equal size
merge, so a group of any length keeps few levels and moves each suffix a
logarithmic number of times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cinemetric.llm import repeats
from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

#: Minimisers are hashes of 2 ** 5 = 32 bytes.
GRAM_DOUBLINGS = 5
#: Bytes of a group's text that get a suffix array at once.
BATCH_BYTES = 1 << 19


def byte_units(text: bytes) -> tuple[np.ndarray, bytes]:
    """The bytes of a text as numbers above 0, and the text itself."""
    return np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), text


class SuffixFamily:
    """Suffix arrays of the text read so far, in levels of geometrically growing size.

    A suffix counts by its first ``length`` bytes, and a level keeps the first
    of equal suffixes only. Suffixes shorter than that cannot hold a match.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def prefixes(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        view = np.lib.stride_tricks.sliding_window_view(text, self.length)
        return np.ascontiguousarray(view[suffixes]).view(f"S{self.length}").ravel()

    def array(self, text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order of their text, and which of them have an equal one before them."""
        prefixes = self.prefixes(text, suffixes)
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes[order]
        return order, np.append(False, prefixes[1:] == prefixes[:-1])

    def scan(self, text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Which suffixes (sorted) begin like one that the levels hold."""
        known = np.zeros(len(suffixes), bool)
        prefixes = self.prefixes(text, suffixes)
        for level in self.levels:
            there = self.prefixes(*level)
            at = np.minimum(np.searchsorted(there, prefixes), len(there) - 1)
            known |= there[at] == prefixes
        return known

    def add(self, text: np.ndarray, suffixes: np.ndarray) -> None:
        """Keep sorted distinct suffixes that no level holds yet."""
        if not len(suffixes):
            return
        self.levels.append((text, suffixes))
        while len(self.levels) > 1 and len(self.levels[-2][1]) <= 2 * len(self.levels[-1][1]):
            (text_b, b), (text_a, a) = self.levels.pop(), self.levels.pop()
            at = np.searchsorted(self.prefixes(text_a, a), self.prefixes(text_b, b))
            merged = np.insert(a, at, b + len(text_a))
            self.levels.append((np.concatenate([text_a, text_b]), merged))


def _match(batch: pd.DataFrame, family: SuffixFamily) -> tuple[list[pd.DataFrame], SuffixFamily]:
    """Covers in one batch of sorted runs; the family of the batch's last group."""
    length = family.length
    first_key, first_part = batch["key"].iloc[0], batch["part"].iloc[0]
    last_key, last_part = batch["key"].iloc[-1], batch["part"].iloc[-1]
    # Parts of one group may share a batch, and equal strings go by document order.
    batch = batch.sort_values(["doc_id", "body", "start"], kind="stable")
    pieces, sizes = batch["piece"], batch["piece"].str.len().to_numpy()
    text = np.frombuffer(b"".join(pieces), np.uint8)
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(batch)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = (np.cumsum(sizes) - sizes)[row] + offset
    key, part = batch["key"].to_numpy(), batch["part"].to_numpy()
    order, repeated = family.array(text, suffixes)
    firsts = order[~repeated]
    # The family holds earlier documents of the batch's first part only; another part may have still earlier ones.
    old = ((key == first_key) & (part == first_part))[row[firsts]]
    old[old] = family.scan(text, suffixes[firsts[old]])
    later = np.concatenate([order[repeated], firsts[old]])
    later.sort()
    doc_ids, bodies, starts = (batch[name].to_numpy() for name in ("doc_id", "body", "start"))
    place = lambda at: (doc_ids[row[at]], bodies[row[at]], starts[row[at]] + offset[at])
    out = [repeats.covers(*place(later), length)]
    fresh = firsts[~old]
    open_rows = fresh[part[row[fresh]] >= 0]
    if len(open_rows):
        windows = [text[at:at + length].tobytes() for at in suffixes[open_rows].tolist()]
        out.append(repeats.undecided(*place(open_rows), length, windows))
    last = (key == last_key) & (part == last_part)
    if not last.all():
        family = SuffixFamily(length)
    family.add(text, suffixes[fresh[last[row[fresh]]]])
    return out, family


def repeated_strings(runs: DataFrame, length: int, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Covers of strings that start earlier too, from runs sorted by group."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        family, group = SuffixFamily(length), None
        for batch in batches:
            if batch.empty:
                continue
            cuts = np.cumsum(batch["piece"].str.len().to_numpy()) // batch_bytes
            for _, some in batch.groupby(cuts, sort=True):
                if group != (some["key"].iloc[0], some["part"].iloc[0]):
                    family = SuffixFamily(length)
                out, family = _match(some, family)
                group = (some["key"].iloc[-1], some["part"].iloc[-1])
                yield from out

    return repeats.in_groups(runs).mapInPandas(run, repeats.COVERS)


def remove_repeated_strings(docs: DataFrame, length: int = 100, part_rows: int = 4096,
                            batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept for every row of ``docs``.

    Texts are taken as UTF-8 bytes. A byte is removed if a string of ``length``
    bytes covers it that also starts earlier: in a document with a smaller ``doc_id``,
    or further ahead in the same one. Strings may overlap, never cross
    documents, and are judged on the input. ``n_spans`` counts the removed runs and
    ``kept`` holds the other bytes, which may cut a character in two. NULL texts are
    empty; rows without a ``doc_id`` lose nothing and cause no removal; rows that repeat a
    ``doc_id`` with the same text are one document. Other columns are ignored.
    """
    def keyed(text: bytes):
        keys = repeats.window_keys(byte_units(text)[0], length, GRAM_DOUBLINGS)
        return keys, lambda first, stop: text[first:stop]

    sketches = materialize(repeats.sketch(docs, byte_units, length, GRAM_DOUBLINGS, within=True), "byte-keys")
    firsts = materialize(repeats.first_copies(sketches), "first-copies")
    wanted = repeats.shared_keys(sketches, firsts)
    runs = repeats.travelling_runs(docs, wanted, keyed, length, part_rows)
    found = materialize(repeated_strings(runs, length, batch_bytes), "repeated-strings")
    discard(sketches)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, covers, copy in zip(batch["doc_id"], batch["text"], batch["covers"], batch["copy"]):
                n = len(text)
                if copy and n >= length:
                    begins, ends = np.array([0]), np.array([n])
                else:
                    begins, ends = repeats.covered(n, covers)
                kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*begins, n])) if len(begins) else text
                out.append((doc_id, n, n - len(kept), len(begins), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]) \
                .astype({"doc_id": "Int64"})

    return repeats.with_covers(docs, sketches, firsts, found).mapInPandas(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier."""
    return remove_repeated_strings(read_table(spark, folder, "documents"), length=100).drop("kept")
