"""Benchmark passages in documents, found by latent semantic retrieval.

Texts are compared in windows of ``WINDOW`` words as TF-IDF vectors, with document frequencies
from the whole corpus. A randomised singular value decomposition of the benchmark's passages,
computed over them in parallel, gives a small space that keeps what tells them apart. The more
passages there are, the more of each lies outside that space; a random projection keeps that
rest, with an error that does not depend on their number. Every window of every document is folded
into both and compared with all benchmark passages by cosine. The rarest short run of words of each
item is also looked up as it is, so that no unchanged copy depends on an estimate. A close
window is only a candidate: a benchmark item counts as leaked if a long enough common
subsequence of words connects it with the text there, and its answer, the end of the
item, is there too. So paraphrases with changed words are found and chance likeness is not.

The benchmark is a fixed list of questions that fits into one task; documents never move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.sources.tables import read_table

#: Word hashes; each stands for one or a few words.
TERMS = 1 << 16
STEP, WINDOW = 16, 48
#: Words of an item that are looked up as they are; all of a shorter item.
RUN = 5
#: ASCII signs count as spaces.
SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words, cut at spaces and signs."""
    return (text or "").lower().encode("utf-8", "replace").translate(SPACED).split()


def terms_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.uint16)


def fresh(terms: np.ndarray) -> np.ndarray:
    """Which words did not occur among the ``WINDOW`` - 1 words before them.

    A window counts only those, so that repeating a word does not make it look like a topic.
    """
    order = np.argsort(terms, kind="stable")
    again = (terms[order[1:]] == terms[order[:-1]]) & (np.diff(order) < WINDOW)
    out = np.ones(len(terms), bool)
    out[order[1:][again]] = False
    return out


@dataclass(frozen=True)
class Joined:
    """Texts one after the other, so that many short ones cost few calls.

    Each text starts at a step and is followed by at least ``WINDOW`` empty words, so no window or
    comparison with earlier words reaches another one.
    """
    words: list[bytes]
    terms: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: list[list[bytes]]) -> Joined:
        words, starts, stops = [], [], []
        for text in texts:
            starts.append(len(words))
            words += text
            stops.append(len(words))
            words += [b""] * (WINDOW + -len(text) % STEP)
        return cls(words, terms_of(words), np.array(starts, np.int64), np.array(stops, np.int64))

    def text_at(self, place: np.ndarray | int) -> np.ndarray:
        """The number of the text that holds a place."""
        return np.searchsorted(self.starts, place, side="right") - 1

    def real(self) -> np.ndarray:
        """Which places hold a word."""
        edges = np.zeros(len(self.terms) + 1, np.int8)
        np.add.at(edges, self.starts, 1)
        np.add.at(edges, self.stops, -1)
        return np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def joined(texts: Iterable[str | None], most: int = 1 << 15) -> Iterator[Joined]:
    """All texts in order, joined until there are ``most`` words; longer texts stand alone, whole."""
    held, size = [], 0
    for text in texts:
        held.append(words_of(text))
        size += len(held[-1]) + WINDOW
        if size >= most:
            yield Joined.of(held)
            held, size = [], 0
    if held:
        yield Joined.of(held)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term hash, over all documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, seen = 0, np.zeros(TERMS, np.int64)
        for batch in batches:
            for texts in joined(batch["text"]):
                places = np.flatnonzero(texts.real())
                terms, owner = texts.terms[places], texts.text_at(places)
                order = np.argsort(terms, kind="stable")
                terms, owner = terms[order], owner[order]
                first = np.append(True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1]))[:len(terms)]
                seen += np.bincount(terms[first], minlength=TERMS)
            n += len(batch)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"term": np.append(used, -1), "n": np.append(seen[used], n)})

    counts = {r["term"]: r["n"] for r in docs.select("text").mapInPandas(run, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total, seen = counts.pop(-1, 0), np.zeros(TERMS)
    seen[np.fromiter(counts, np.int64, len(counts))] = list(counts.values())
    return np.log((total + 2) / (seen + 1)).astype(np.float32)


def passages_of(words: list[bytes]) -> list[np.ndarray]:
    """The terms of each piece of ``WINDOW`` words of an item, each term once.

    A short rest is too common a phrase to search for on its own.
    """
    terms = terms_of(words)
    return [np.unique(terms[start:start + WINDOW]) for start in range(0, len(terms), WINDOW)
            if start == 0 or len(terms) - start >= STEP]


def latent_space(benchmark: DataFrame, weights: np.ndarray, size: int, rounds: int = 2, seed: int = 3) -> np.ndarray:
    """An orthonormal basis (terms x ``size``) of the leading right singular vectors of the
    TF-IDF matrix of all benchmark passages, by subspace iteration from random vectors."""
    basis = np.random.default_rng(seed).standard_normal((TERMS, size), np.float32)
    context = benchmark.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(basis)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            product: dict[int, np.ndarray] = {}
            for batch in batches:
                for text in batch["text"]:
                    for terms in passages_of(words_of(text)):
                        row = weights[terms] / max(1e-9, np.linalg.norm(weights[terms]))
                        for term, part in zip(terms.tolist(), np.outer(row, row @ shared.value[terms])):
                            product[term] = product.get(term, 0) + part
            yield pd.DataFrame({"term": list(product), "row": [row.astype(np.float32).tobytes() for row in product.values()]})

        # At most one row for each term and task.
        product = np.zeros((TERMS, size), np.float32)
        for r in benchmark.select("text").mapInPandas(run, "term int, row binary").collect():
            product[r["term"]] += np.frombuffer(r["row"], np.float32)
        used = np.flatnonzero(product.any(axis=1))
        basis = np.zeros((TERMS, size), np.float32)
        if len(used):
            left, values, _ = np.linalg.svd(product[used], full_matrices=False)
            left[:, values < 1e-5 * values[0]] = 0
            basis[used, :left.shape[1]] = left
        shared.unpersist()
    return basis


def with_rest(basis: np.ndarray, size: int, seed: int = 4) -> np.ndarray:
    """``basis`` with ``size`` more columns, a random projection of what lies outside its space.

    Products of folded vectors then estimate those of the whole vectors.
    """
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (len(basis), size))
    return np.hstack([basis, (signs - basis @ (basis.T @ signs)) / np.float32(size ** 0.5)])


def run_hashes(terms: np.ndarray, size: int) -> np.ndarray:
    """A 16-bit hash of every run of ``size`` words."""
    count = max(0, len(terms) - size + 1)
    out = np.zeros(count, np.uint16)
    for k in range(size):
        out = out * np.uint16(40503) + terms[k:k + count]
    return out


def rare_runs(items: list[list[bytes]], weights: np.ndarray) -> dict[int, tuple[np.ndarray, dict[tuple, list[int]]]]:
    """By length, the rarest run of each item with its items, and which hashes such runs have."""
    runs: dict[int, tuple[np.ndarray, dict[tuple, list[int]]]] = {}
    for k, words in enumerate(items):
        size, terms = min(RUN, len(words)), terms_of(words)
        at = int(np.convolve(weights[terms], np.ones(size), "valid").argmax())
        hashes, owners = runs.setdefault(size, (np.zeros(1 << 16, bool), {}))
        hashes[run_hashes(terms[at:at + size], size)] = True
        owners.setdefault(tuple(words[at:at + size]), []).append(k)
    return runs


def common_subsequence(item: list[bytes], words: list[bytes]) -> int:
    """Length of the longest common subsequence of two word lists, by bit vectors."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    full = free = (1 << len(item)) - 1
    for word in words:
        match = free & places.get(word, 0)
        free = ((free + match) | (free - match)) & full
    return len(item) - free.bit_count()


@dataclass(frozen=True)
class Retriever:
    """Benchmark items with their passages' latent vectors, ready to search texts."""
    ids: list[int]
    items: list[list[bytes]]
    owner: np.ndarray
    vectors: np.ndarray
    row: np.ndarray
    table: np.ndarray
    weights: np.ndarray
    runs: dict[int, tuple[np.ndarray, dict[tuple, list[int]]]]
    least_cosine: float
    least_common: float

    def windows(self, texts: Joined) -> np.ndarray:
        """Latent vector of the window at each step, over its whole TF-IDF length."""
        terms = texts.terms
        new = fresh(terms) & texts.real()
        weight = self.weights[terms] * new
        steps = len(terms) // STEP
        sums = np.zeros((steps + WINDOW // STEP, self.table.shape[1] + 1), np.float32)
        sums[:steps, -1] = (weight ** 2).reshape(steps, STEP).sum(axis=1)
        # Only words that the benchmark has move a window in the latent space.
        row = self.row[terms]
        known = np.flatnonzero(new & (row >= 0))
        if len(known):
            step = known // STEP
            first = np.flatnonzero(np.append(True, step[1:] != step[:-1]))
            sums[step[first], :-1] = np.add.reduceat(self.table[row[known]], first, axis=0)
        window = sum(sums[k:k + steps] for k in range(WINDOW // STEP))
        return window[:, :-1] / np.sqrt(np.maximum(window[:, -1:], 1e-9))

    def candidates(self, texts: Joined) -> dict[tuple[int, int], set[tuple[float, int]]]:
        """By text and benchmark item, the cosine and start of close windows and of windows with the item's rarest run."""
        cosine, near = self.windows(texts) @ self.vectors.T, {}
        window, passage = np.nonzero(cosine >= self.least_cosine)
        for text, k, score, step in zip(texts.text_at(window * STEP).tolist(), self.owner[passage].tolist(),
                                        cosine[window, passage].tolist(), window.tolist()):
            near.setdefault((text, k), set()).add((score, step * STEP))
        for size, (hashes, owners) in self.runs.items():
            for at in np.flatnonzero(hashes[run_hashes(texts.terms, size)]).tolist():
                for k in owners.get(tuple(texts.words[at:at + size]), ()):
                    score = float(cosine[at // STEP, self.owner == k].max())
                    near.setdefault((int(texts.text_at(at)), k), set()).add((score, at // STEP * STEP))
        return near

    def leaks(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, float, float]]]:
        """For each text, item id, cosine and common share of every benchmark item in it."""
        for part in joined(texts):
            found: list[list] = [[] for _ in part.starts]
            for (text, k), places in (self.candidates(part) if len(self.vectors) else {}).items():
                item, first, last = self.items[k], int(part.starts[text]), int(part.stops[text])
                answer = item[-max(1, len(item) // 5):]
                for score, start in sorted(places, reverse=True):
                    there = part.words[max(first, start - len(item)):min(last, start + WINDOW + len(item))]
                    common = common_subsequence(item, there) / len(item)
                    if common >= self.least_common and 2 * common_subsequence(answer, there) >= len(answer):
                        found[text].append((self.ids[k], score, common))
                        break
            yield from found


def build(docs: DataFrame, benchmark: DataFrame, size: int = 64, rest: int = 64, least_cosine: float = 0.25,
          least_common: float = 0.7, common: float = 0.08) -> Retriever:
    """Prepare the search for ``benchmark`` (item_id, text) in ``docs`` (text).

    Term weights come from all documents. Words that more than a share of ``common`` of them hold say little
    about a topic and have no weight in the search; the final comparison counts them like any other. Items without
    words or id are left out.
    """
    rows = [(r["item_id"], words_of(r["text"])) for r in benchmark.select("item_id", "text").collect()]
    rows = [(i, words) for i, words in rows if i is not None and words]
    weights = term_weights(docs)
    weights[weights < -np.log(common)] = 0
    passages = [(k, terms) for k, (_, words) in enumerate(rows) for terms in passages_of(words)]
    used = np.unique(np.concatenate([np.empty(0, np.int64), *(terms for _, terms in passages)])).astype(np.int64)
    used = used[weights[used] > 0]
    row = np.full(TERMS, -1, np.int32)
    row[used] = np.arange(len(used))
    table = with_rest(latent_space(benchmark, weights, size)[used], rest) * weights[used, None]
    vectors = [table[row[terms[weights[terms] > 0]]].sum(axis=0) / max(1e-9, float(np.linalg.norm(weights[terms])))
               for _, terms in passages]
    items = [words for _, words in rows]
    return Retriever([i for i, _ in rows], items, np.array([k for k, _ in passages], np.int64),
                     np.array(vectors, np.float32).reshape(-1, size + rest), row, table, weights,
                     rare_runs(items, weights), least_cosine, least_common)


def find_leaks(docs: DataFrame, retriever: Retriever) -> DataFrame:
    """doc_id, item_id, cosine, common: each benchmark item found in each document.

    NULL and empty texts hold none. Repeated rows are reported each. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(retriever)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(doc_id, *leak) for doc_id, leaks in zip(batch["doc_id"], shared.value.leaks(batch["text"]))
                                for leak in leaks],
                               columns=["doc_id", "item_id", "cosine", "common"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, item_id long, cosine double, common double")


def without_leaks(docs: DataFrame, retriever: Retriever) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    shared = docs.sparkSession.sparkContext.broadcast(retriever)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not leaks for leaks in shared.value.leaks(texts)], dtype=bool)

    return docs.filter(clean("text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in any document."""
    docs = read_table(spark, folder, "documents")
    return find_leaks(docs, build(docs, read_table(spark, folder, "benchmark")))
