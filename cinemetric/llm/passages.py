"""Removal of repeated passages of 50 words, by super-k-mer partitioning.

Consecutive windows that share a minimiser travel as one packed string to the
group of that minimiser, where sorting brings equal windows together. A word is removed if
a window covers it whose words also start in a document with a smaller ``doc_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cinemetric.llm import repeats
from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

#: Minimisers are hashes of 2 ** 3 = 8 words.
GRAM_DOUBLINGS = 3


def word_units(text: bytes) -> tuple[np.ndarray, bytes]:
    """A hash of every word, and the words joined by single spaces."""
    words = text.split()
    return np.fromiter(map(crc32, words), np.uint64, len(words)), b" ".join(words)


def _windows(piece: bytes, width: int) -> list[bytes]:
    """All runs of ``width`` words of a piece of space-joined words."""
    ends = list(accumulate(len(word) + 1 for word in piece.split(b" ")))
    return [piece[a:b - 1] for a, b in zip([0, *ends], ends[width - 1:])]


def _compare(group: pd.DataFrame, width: int) -> Iterator[pd.DataFrame]:
    """Sort all windows of whole groups and report those that an earlier document has."""
    places = [(window, doc_id, row, offset)
              for row, (doc_id, piece) in enumerate(zip(group["doc_id"].tolist(), group["piece"]))
              for offset, window in enumerate(_windows(piece, width))]
    places.sort()
    later, first = [], []
    split = (group["part"] >= 0).tolist()
    for _, equal in groupby(places, itemgetter(0)):
        window, earliest, row, _ = start = next(equal)
        for place in (start, *equal):
            if place[1] > earliest:
                later.append(place[2:])
            elif split[row]:
                first.append(place)
    doc_ids, bodies, starts = (group[name].to_numpy() for name in ("doc_id", "body", "start"))
    later.sort()
    rows, offsets = np.array(later, np.int64).reshape(-1, 2).T
    yield repeats.covers(doc_ids[rows], bodies[rows], starts[rows] + offsets, width)
    if first:
        rows, offsets = np.array([place[2:] for place in first]).T
        yield repeats.undecided(doc_ids[rows], bodies[rows], starts[rows] + offsets, width,
                                [place[0] for place in first])


def repeated_windows(runs: DataFrame, width: int) -> DataFrame:
    """Covers of windows that an earlier document has, from runs sorted by group."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rest.empty:
                continue
            # The last group may go on in the next batch.
            key, part = rest["key"].to_numpy(), rest["part"].to_numpy()
            whole = int(np.argmax((key == key[-1]) & (part == part[-1])))
            if whole:
                yield from _compare(rest[:whole], width)
                rest = rest[whole:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield from _compare(rest, width)

    return repeats.in_groups(runs).mapInPandas(run, repeats.COVERS)


def remove_repeated_passages(docs: DataFrame, width: int = 50, part_rows: int = 4096) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256, kept for every row of ``docs``.

    ``kept`` holds the words that stay, joined by single spaces, and
    ``kept_sha256`` its SHA-256 in lower-case hexadecimal. Windows are judged on the input,
    not on what is left. NULL texts have no words; texts shorter than a window stay as they
    are; rows without a ``doc_id`` lose nothing and cause no removal. Rows that repeat
    a ``doc_id`` with the same text are one document. Other columns are ignored.
    ``part_rows`` is the number of packed strings above which a group is split.
    """
    def keyed(text: bytes):
        words = text.split()
        keys = repeats.window_keys(np.fromiter(map(crc32, words), np.uint64, len(words)), width, GRAM_DOUBLINGS)
        return keys, lambda first, stop: b" ".join(words[first:stop])

    sketches = materialize(repeats.sketch(docs, word_units, width, GRAM_DOUBLINGS, within=False), "word-keys")
    firsts = materialize(repeats.first_copies(sketches), "first-copies")
    wanted = repeats.shared_keys(sketches, firsts)
    runs = repeats.travelling_runs(docs, wanted, keyed, width, part_rows)
    found = materialize(repeated_windows(runs, width), "repeated-passages")
    discard(sketches)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, covers, copy in zip(batch["doc_id"], batch["text"], batch["covers"], batch["copy"]):
                words = text.split()
                n = len(words)
                if copy and n >= width:
                    words = []
                elif covers is not None:
                    begins, ends = repeats.covered(n, covers)
                    for begin, end in zip(begins[::-1], ends[::-1]):
                        del words[begin:end]
                kept = b" ".join(words)
                out.append((doc_id, n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"]) \
                .astype({"doc_id": "Int64"})

    return repeats.with_covers(docs, sketches, firsts, found).mapInPandas(
        keep, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words seen in earlier ones."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), width=50).drop("kept")
