"""Whitening of embeddings: uncorrelated components of unit variance, by falling variance.

The covariance is summed on the executors from centred vectors.  Its eigenvectors are first
found in single precision and then corrected by the iteration of Ogita and Aishima, which
needs matrix products only, in extended precision: each step squares the error.  Eigenvalues too
close for the error at hand form a cluster, whose vectors are turned among themselves by the
eigenvectors of the small matrix they span; once the error is smaller, the next step
parts them.

Components are whole numbers, so sums, means and deviations are exact.  The covariance of the
whitened vectors is measured from those vectors in a pass of its own.

NULL vectors and vectors with NULL or non-finite numbers have no row in the result, nor
have vectors of another length than most (ties: the longer).  Directions without variance can't be
whitened and are left out, so equal vectors alone give an empty result, as does an empty table.
Repeated rows count and return as often as they occur.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.vectors import is_finite, matrix, whole_numbers
from loomwork.sources.tables import read_table

SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 32
# Whole numbers up to this are exact as doubles.
LARGEST = 2**52
MAX_STEPS = 20


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One step: eigenvalues, corrected vectors, and the gap below which eigenvalues couldn't be told apart before it."""
    skew = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    turned = vectors.T @ matrix @ vectors
    turned = (turned + turned.T) / 2  # else rounding would undo orthogonality where gaps are small
    values = np.diag(turned) / (1 - np.diag(skew))
    close = 2 * (np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(skew))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (turned + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
    return values, vectors + vectors @ change, float(close)


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Positions of eigenvalues that form chains of gaps up to ``close``."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > close) + 1
    return [c for c in np.split(order, cuts) if len(c) > 1]


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from large to small, and its unit eigenvectors as columns."""
    size = np.abs(matrix).max() or 1.0
    exact = (matrix / size).astype(np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    enough = len(matrix) * np.finfo(np.float64).eps * np.linalg.norm(exact)
    for _ in range(MAX_STEPS):
        values, vectors, close = _corrected(exact, vectors)
        if close <= enough:
            break
        for cluster in _clusters(values, close):
            mine = vectors[:, cluster]
            middle = values[cluster].mean()
            small = mine.T @ (exact @ mine - middle * mine)
            spread = np.abs(small).max() or 1
            vectors[:, cluster] = mine @ np.linalg.eigh((small / spread).astype(np.float64))[1].astype(np.longdouble)
    values = np.diag(vectors.T @ exact @ vectors)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(np.float64), vectors[:, order].astype(np.float64)


@dataclass(frozen=True)
class Centre:
    """Number of vectors and the exact sum of each component."""

    count: int
    sums: tuple[int, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean: first its whole part, exactly, then the rest."""
        whole = np.array([s // self.count for s in self.sums], dtype=np.int64)
        return (x - whole) - np.array([s % self.count / self.count for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Exact sum over the components of (count * x - sum) squared."""
        whole = np.array([s // self.count for s in self.sums], dtype=np.int64)
        rest = [s % self.count for s in self.sums]
        near = x - whole
        largest = self.count * (int(np.abs(near).max(initial=0)) + 1)
        kind = np.int64 if largest**2 * len(rest) < 2**63 else object
        return [Decimal(int(d)) for d in ((near.astype(kind) * self.count - np.array(rest, dtype=kind)) ** 2).sum(axis=1)]


def _integers(batch: pa.RecordBatch, width: int, scale: int, shift: int) -> np.ndarray:
    return whole_numbers(matrix(batch["x"], width), scale, LARGEST) + shift


def _centre(rows: DataFrame, scale: int, shift: int) -> Centre:
    """The centre of the vectors of the commonest length."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["x"].value_lengths().to_numpy()
            for width in np.unique(sizes).tolist():
                mine = batch.filter(pa.array(sizes == width))
                x = _integers(mine, width, scale, shift)
                totals[width] = totals.get(width, 0) + np.r_[len(x), x.sum(axis=0)]
        for width, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(width + 1, width)), pa.array(np.arange(width + 1)), pa.array(total)], ["width", "place", "total"])

    parts = rows.select("x").mapInArrow(sums, "width long, place long, total long")
    # One row per length and component, however many vectors there are.
    found = parts.groupBy("width", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    totals = {(r["width"], r["place"]): int(r["total"]) for r in found.collect()}
    if not totals:
        return Centre(0, ())
    count, width = max((n, width) for (width, place), n in totals.items() if place == 0)
    return Centre(count, tuple(totals[width, i + 1] for i in range(width)))


def _products(rows: DataFrame, centre: Centre, scale: int, shift: int, turn: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of what ``turn`` makes of them."""
    width = len(centre.sums)
    size = width if turn is None else turn.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = centre.centred(_integers(batch, width, scale, shift))
            x = x if turn is None else x @ turn
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.reshape(-1))], ["cell", "total"])

    cells = rows.select("x").mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    found = np.zeros(size * size)
    found[cells["cell"]] = cells["total"] / centre.count
    return found.reshape(size, size)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE,
           shift: int = SHIFT) -> DataFrame:
    """Per vector and component (from 1): ``key``, the number of vectors n, the vector's exact squared deviation from the mean
    times n squared, its whitened value, the component's share of the variance, and the largest difference between the
    whitened vectors' covariance and the identity."""
    rows = vectors.where(is_finite(F.col(vector)) & (F.size(vector) > 0)).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("x"))
    centre = _centre(rows, scale, shift)
    width = len(centre.sums)
    rows = rows.where(F.size("x") == width)
    covariance = _products(rows, centre, scale, shift) if width else np.zeros((0, 0))
    values, directions = eigen(covariance) if width else (np.zeros(0), covariance)
    # What rounding alone can give isn't variance.
    used = int((values > max(values.max(initial=0), 0) * width * 1e-14).sum())
    used = min(components, used)
    turn = directions[:, :used] / np.sqrt(values[:used])
    error = float(np.abs(_products(rows, centre, scale, shift, turn) - np.eye(used)).max()) if used else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch, width, scale, shift)
            found = (centre.centred(x) @ turn).reshape(-1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * used), pa.array(found))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(centre.deviations(x), pa.decimal128(38, 0)), lists], ["key", "deviation", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    found = (rows if used else rows.limit(0)).mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    shares = F.array(*[F.lit(float(v)) for v in values[:used] / (np.trace(covariance) or 1)]).cast("array<double>")
    return found.select("key", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(centre.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(error).alias("identity_error"))


def run_whiten(spark: SparkSession, base: str) -> DataFrame:
    """Whiten all embeddings; a deviation that a long can't hold is NULL."""
    return whiten(read_table(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
