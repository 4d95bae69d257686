"""Whitening of embedding vectors, by incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the vectors it has seen
around their mean. A centred vector changes the scatter by a matrix of rank one, whose new eigenvalues are the
roots of a secular equation; directions that the vector does not touch, and equal
eigenvalues, are deflated first. The tasks' spectra are then joined in a tree, again by rank-one
updates, one for each eigenvector and one for the distance of the means.

The result is refined by Rayleigh-Ritz steps over all vectors until whitened vectors have the
identity as covariance. Sums are exact integers, so a centred vector has no rounding error but its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.session import discard, materialize
from cinemetric.sources.tables import read_table

#: Spectra that one task joins.
FAN_IN = 16


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) = 0 for rising poles and positive weights.

    One root lies above each pole and below the next. Each is returned as its nearest pole's number and its
    distance from there, which keeps the digits of roots close to a pole.
    """
    width = np.diff(poles, append=poles[-1] + weights.sum())
    middle = poles + width / 2
    falls = 1 + (weights / (poles - middle[:, None])).sum(axis=1) < 0
    near = np.arange(len(poles)) + falls
    near[-1] = len(poles) - 1
    gaps = poles - poles[near][:, None]
    low, high = np.where(falls, -width / 2, 0.0), np.where(falls, 0.0, width / 2)
    if falls[-1]:
        low[-1], high[-1] = width[-1] / 2, width[-1]
    for _ in range(60):
        at = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            below = 1 + (weights / (gaps - at[:, None])).sum(axis=1) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    return near, (low + high) / 2


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``change`` times its transpose."""
    part, values, vectors = vectors.T @ change, values.copy(), vectors.copy()
    scale = max(values[-1], float(part @ part))
    if not scale:
        return values, vectors
    # Deflation: of nearly equal eigenvalues, a rotation gives the last one the whole share.
    for k in range(len(values) - 1):
        if values[k + 1] - values[k] <= 1e-15 * scale and part[k]:
            size = np.hypot(part[k], part[k + 1])
            c, s = part[k + 1] / size, part[k] / size
            vectors[:, [k, k + 1]] = vectors[:, [k, k + 1]] @ np.array([[c, s], [-s, c]])
            part[k], part[k + 1] = 0, size
    live = np.flatnonzero(np.abs(part) > 1e-15 * scale ** 0.5)
    if len(live):
        poles, share = values[live], part[live]
        near, distance = secular_roots(poles, share ** 2)
        # Shares that fit the found roots exactly make the new eigenvectors orthogonal.
        apart = (poles[near][:, None] - poles) + distance[:, None]
        gaps = poles[:, None] - poles
        np.fill_diagonal(gaps, 1)
        ratios = apart / np.where(np.eye(len(live), dtype=bool), 1, gaps.T)
        fitted = np.sqrt(np.abs(ratios.prod(axis=0))) * np.sign(share)
        turned = fitted[:, None] / -apart.T
        turned /= np.linalg.norm(turned, axis=0)
        vectors[:, live] = vectors[:, live] @ turned
        values[live] = poles[near] + distance
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sum of vectors, with the eigendecomposition of their scatter around the mean."""
    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def shift(self, n: int, total: np.ndarray) -> np.ndarray:
        """The rank-one change that joining ``n`` vectors of another mean brings, beside their own scatter."""
        if not self.n:
            return np.zeros(len(total))
        return (self.total / self.n - total / n) * (self.n * n / (self.n + n)) ** 0.5

    def join(self, n: int, total: np.ndarray, changes: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter is the sum of ``changes`` (rows), each times its transpose."""
        for change in (*changes, self.shift(n, total)):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.total = self.n + n, self.total + total

    def add(self, rows: np.ndarray) -> None:
        """Add integer vectors. A batch is first rotated into at most as many centred rows as it has dimensions."""
        total = rows.sum(axis=0)
        self.join(len(rows), total, np.linalg.qr(rows - total / len(rows), mode="r"))

    def row(self) -> tuple:
        return self.n, self.total.tolist(), self.values.tolist(), self.vectors.ravel().tolist()


SPECTRUM = "n long, total array<long>, values array<double>, vectors array<double>"


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def joined_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``vectors`` (x: array of ``size`` longs)."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            if batch.num_rows:
                spectrum.add(matrix(batch.column("x")))
        if spectrum.n:
            yield pa.RecordBatch.from_pylist([dict(zip(("n", "total", "values", "vectors"), spectrum.row()))])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        spectrum = Spectrum.empty(size)
        for n, total, values, flat in zip(rows["n"], rows["total"], rows["values"], rows["vectors"]):
            changes = np.asarray(flat).reshape(size, size) * np.sqrt(np.maximum(values, 0))
            spectrum.join(n, np.asarray(total, np.int64), changes.T)
        return pd.DataFrame([spectrum.row()], columns=["n", "total", "values", "vectors"])

    level = materialize(vectors.select("x").mapInArrow(start, SPECTRUM), "spectra")
    while (parts := level.count()) > 1:
        groups = -(-parts // FAN_IN)
        order = F.pmod(F.xxhash64("n", "total", "values"), F.lit(groups))
        above = materialize(level.groupBy(order).applyInPandas(join, SPECTRUM), "spectra")
        discard(level)
        level = above
    found = level.first()
    discard(level)
    if not found:
        return Spectrum.empty(size)
    return Spectrum(found["n"], np.array(found["total"]), np.array(found["values"]), np.array(found["vectors"]).reshape(size, size))


def covariance(vectors: DataFrame, n: int, total: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all ``vectors`` (x), centred and then projected on the columns of ``basis``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            if batch.num_rows:
                part = (matrix(batch.column("x")) - total / n) @ basis
                scatter += part.T @ part
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(scatter)), "part": list(scatter / n)})

    rows = vectors.select("x").mapInArrow(run, "row long, part array<double>")
    cells = rows.select("row", F.posexplode("part").alias("column", "value")).groupBy("row", "column").agg(F.sum("value").alias("value"))
    out = np.zeros((basis.shape[1], basis.shape[1]))
    for cell in cells.collect():
        out[cell["row"], cell["column"]] = cell["value"]
    return out


@dataclass(frozen=True)
class Whitener:
    """Number and sum of the fitted vectors, and their components by falling variance.

    Components without variance are left out. ``error`` is the largest entry by which the covariance of
    whitened vectors differs from the identity.
    """
    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    error: float


def fit(vectors: DataFrame, components: int = 32, tolerance: float = 1e-9, most_rounds: int = 5) -> Whitener:
    """Learn to whiten ``vectors`` (x: array of longs, all of one length, none NULL)."""
    first = vectors.select(F.size("x").alias("size")).first()
    size = first["size"] if first else 0
    spectrum = joined_spectrum(vectors, size)
    n, total, basis = spectrum.n, spectrum.total, spectrum.vectors[:, ::-1]
    if not n:
        return Whitener(0, total, np.zeros(0), np.zeros((size, 0)), np.zeros(0), 0.0)
    for _ in range(most_rounds):
        inner = covariance(vectors, n, total, basis)
        values = np.diag(inner)
        kept = np.flatnonzero(values > 1e-12 * max(values.max(), 1e-300))[:components]
        scale = np.sqrt(values[kept])
        error = np.abs(inner[np.ix_(kept, kept)] / np.outer(scale, scale) - np.eye(len(kept))).max(initial=0.0)
        outside = np.abs(inner - np.diag(values)).max(initial=0.0) / max(values.max(initial=0.0), 1e-300)
        if max(error, outside) <= tolerance and (np.diff(values) <= 0).all():
            break
        rotation = np.linalg.eigh(inner)[1][:, ::-1]
        basis = np.linalg.qr(basis @ rotation)[0]
    return Whitener(n, total, values[kept], basis[:, kept], values[kept] / max(values.sum(), 1e-300), float(error))


def whiten(vectors: DataFrame, whitener: Whitener) -> DataFrame:
    """``vectors`` (vec_id, x) as vec_id, deviation, whitened (one entry per component).

    ``deviation`` is the exact sum of squares of n * x - sum over all dimensions; NULL if it exceeds 64 bits.
    """
    n, total = whitener.n, whitener.total
    basis = whitener.vectors / np.sqrt(whitener.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = n * matrix(batch.column("x")) - total
            whitened = (apart / n) @ basis
            offsets = np.arange(len(apart) + 1, dtype=np.int32) * basis.shape[1]
            large = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array((apart ** 2).sum(axis=1), mask=large),
                 pa.ListArray.from_arrays(offsets, whitened.ravel())], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite entries."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the 32 leading components, on a grid of 1/64."""
    rows = read_table(spark, folder, "embeddings").filter(usable("embedding"))
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = rows.select(F.col("vec_id").cast("long"), grid.alias("x"))
    whitener = fit(vectors, components=32)
    explained = F.array(*map(F.lit, whitener.explained.tolist())).cast("array<double>")
    return whiten(vectors, whitener).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitener.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(explained, F.col("at")).alias("explained"),
        F.lit(whitener.error).alias("identity_error"))
