"""Whitening of embeddings by an incremental eigendecomposition.

A spectrum holds the number and sum of some vectors and the eigenpairs of their scatter.
Tasks start with an empty one and take their vectors in block by block: a centred block
is reduced to at most one row for each dimension, and each such row, as well as the
shift of the mean, is a rank-one update of the eigenpairs, whose new values solve a
secular equation.  The spectra of different tasks merge in the same way, a few at a time.
A Rayleigh-Ritz step over all vectors then removes what rounding has left: it measures
the covariance in the basis found and turns the basis to its axes.

Vectors never leave the tasks; the process that starts the job gets one matrix as wide
as a vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spectra that one task merges.
MERGED = 16
_STEPS = 60


def _secular_roots(d: np.ndarray, z: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + weight * sum(z**2 / (d - x)), d ascending without ties, and all differences d - root.

    Each root lies between two poles.  It is sought as a distance from the nearer one, by
    steps that solve a rational function with these two poles, or halve the bracket.
    """
    part = weight * z * z
    upper = np.append(d[1:], d[-1] + 2 * part.sum())  # nothing pulls at the last of these
    middle = (upper - d) / 2
    left = 1 + (part[:, None] / (d[:, None] - (d + middle))).sum(0) >= 0
    left[-1] = True
    origin = np.where(left, d, upper)
    pole = d[:, None] - origin
    other = np.where(left, upper, d) - origin
    own = np.where(left, part, np.append(part[1:], 0))
    low, high = np.where(left, 0, -middle), np.where(left, middle, 0)
    high[-1] = other[-1]
    x = (low + high) / 2
    for _ in range(_STEPS):
        away = pole - x
        term = part[:, None] / away
        value = 1 + term.sum(0)
        if (np.abs(value) <= 1e-15 * len(d) * (1 + np.abs(term).sum(0))).all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # All but the nearer pole's own term is taken for a constant and a term of the other pole.
        far = other - x
        rest = far * far * np.maximum((term / away).sum(0) - own / (x * x), 0)
        level = value + own / x - rest / far
        p = level * other + own + rest
        root = np.sqrt(np.maximum(p * p - 4 * level * own * other, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = np.where(p < 0, (p - root) / (2 * level), 2 * own * other / (p + root))
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        if (new == x).all():
            break
        x = new
    return origin + x, pole - x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs, values ascending, after ``row.T @ row`` is added to their matrix."""
    z = row @ vectors
    weight = float(z @ z)
    if weight == 0:
        return values, vectors
    z = z / math.sqrt(weight)
    small = 8 * np.finfo(float).eps * max(values[-1], weight)
    vectors = vectors.copy()
    # Deflation: of equal values all but one are turned away from the row; what it does not touch stays.
    cuts = np.flatnonzero(np.diff(values) > small) + 1
    for a, b in zip([0, *cuts], [*cuts, len(values)], strict=True):
        if b - a > 1:
            mirror = z[a:b].copy()
            length = math.sqrt(mirror @ mirror)
            if length:
                end = math.copysign(length, mirror[-1])
                mirror[-1] += end
                vectors[:, a:b] -= np.outer(vectors[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
                z[a:b] = 0
                z[b - 1] = -end
    moved = np.flatnonzero(weight * np.abs(z) > small)
    if not len(moved):
        return values, vectors
    d = values[moved]
    roots, away = _secular_roots(d, z[moved], weight)
    # The row for which these roots are exact keeps the new vectors orthogonal.
    gaps = d - d[:, None]
    np.fill_diagonal(gaps, weight)
    exact = np.sqrt(np.abs(np.prod(-away / gaps, axis=1)))
    turn = np.copysign(exact, z[moved])[:, None] / away
    vectors[:, moved] = vectors[:, moved] @ (turn / np.sqrt((turn * turn).sum(0)))
    values = values.copy()
    values[moved] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and sum of vectors, and the eigenpairs of their scatter around the mean."""

    count: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, count: int, total: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``count`` vectors with that sum; ``rows.T @ rows`` is their scatter."""
        if self.count and count:
            shift = total / count - self.total / self.count
            rows = np.vstack((rows, shift * math.sqrt(self.count * count / (self.count + count))))
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.count, self.total = self.count + count, self.total + total

    def add_block(self, block: np.ndarray) -> None:
        centred = block - block.sum(0) / len(block)
        self.add(len(block), block.sum(0), np.linalg.qr(centred, "r") if len(block) > block.shape[1] else centred)

    def record(self, place: int) -> pa.RecordBatch:
        rows = (self.vectors * np.sqrt(np.maximum(self.values, 0))).T
        columns = [[place], [self.count], [self.total], [rows.ravel()]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES, strict=True)], _NAMES)


_NAMES = ["place", "count", "total", "scatter"]
_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
_RECORD = "place long, count long, total array<long>, scatter array<double>"


def _block(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def fixed_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int, offset: int) -> tuple[DataFrame, int]:
    """(id, vector) with components floor(scale * x) + offset, and the width.

    Vectors that are null, or hold a null or non-finite component, are left out;
    shorter vectors count as padded with zeros.
    """

    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)

    vector = F.col(vector_column)
    rows = table.filter(vector.isNotNull() & ~F.exists(vector, odd)).select(F.col(id_column).alias("id"), vector.alias("raw"))
    width = rows.agg(F.max(F.size("raw"))).first()[0] or 0

    def whole(i: Column) -> Column:
        return F.floor(F.coalesce(F.get("raw", i).cast("double"), F.lit(0.0)) * scale) + offset

    places = F.sequence(F.lit(0), F.lit(max(width, 1) - 1))
    return rows.select("id", F.transform(places, whole).alias("vector")), width


def spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all vectors, from those of the tasks."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for batch in batches:
            if len(batch):
                own.add_block(_block(batch["vector"], width))
        yield own.record(TaskContext.get().partitionId())

    def merged(table: pa.Table) -> pa.Table:
        own = Spectrum.empty(width)
        for r in table.sort_by("place").to_pylist():
            if r["count"]:
                own.add(r["count"], np.array(r["total"]), np.array(r["scatter"]).reshape(width, width))
        return pa.Table.from_batches([own.record(table["place"][0].as_py() // MERGED)])

    found = vectors.select("vector").mapInArrow(of_task, _RECORD)
    left = vectors.rdd.getNumPartitions()
    while left > 1:
        found = found.groupBy(F.floor(F.col("place") / MERGED).alias("next")).applyInArrow(merged, _RECORD)
        left = -(-left // MERGED)
    last = found.first()
    if last is None:
        return Spectrum.empty(width)
    whole = Spectrum.empty(width)
    whole.add(last["count"], np.array(last["total"]), np.array(last["scatter"]).reshape(width, width))
    return whole


def covariance_in(vectors: DataFrame, whole: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors in a basis, summed over tasks."""
    count, total, width = whole.count, whole.total, len(basis)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width))
        for batch in batches:
            seen = (count * _block(batch["vector"], width) - total) / count @ basis
            products += seen.T @ seen
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width**2)), pa.array(products.ravel())], ["place", "product"])

    sums = vectors.select("vector").mapInArrow(of_task, "place long, product double").groupBy("place").agg(F.sum("product"))
    out = np.zeros(width**2)
    for place, product in sums.collect():  # as many rows as the matrix has entries
        out[place] = product / count
    return out.reshape(width, width)


def _deviations(apart: np.ndarray) -> pa.Array:
    """Exact sums of squares; null beyond 64 bits."""
    if apart.size and float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62:
        return pa.array((apart * apart).sum(1))
    exact = [int(x) for x in (apart.astype(object) ** 2).sum(1)]
    return pa.array([x if x < 2**63 else None for x in exact], pa.int64())


def whitened(vectors: DataFrame, width: int, components: int = 32) -> DataFrame:
    """Every vector on the leading components, scaled to unit variance.

    ``vectors`` has (id, vector), whole numbers and equal widths; ids may be null or
    repeat.  Returns id, component (1 for the largest variance), n, deviation (squared
    distance of n * vector from the sum of all, null beyond 64 bits), whitened, explained
    (share of the variance) and identity_error (largest difference between the covariance
    of the result and the identity).  Equal variances may take either order.  Components
    without variance have no whitened value, and no vectors give no rows.
    """
    schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    whole = spectrum(vectors, width) if width else Spectrum.empty(0)
    if not whole.count:
        return vectors.sparkSession.createDataFrame([], schema)
    basis = np.linalg.qr(whole.vectors)[0]
    variance, turn = np.linalg.eigh(covariance_in(vectors, whole, basis))
    variance, basis = variance[::-1], (basis @ turn)[:, ::-1]
    rest = covariance_in(vectors, whole, basis)
    kept = min(components, width)
    varied = variance[:kept] > max(variance[0], 0) * width * np.finfo(float).eps
    scale = np.sqrt(np.where(varied, variance[:kept], 1))
    off = np.abs(rest[:kept, :kept] / np.outer(scale, scale) - np.eye(kept))[np.ix_(varied, varied)]
    error = float(off.max(initial=0))
    trace = float(np.trace(rest))
    explained = np.where(varied, variance[:kept], 0) / trace if trace > 0 else np.zeros(kept)
    axes = basis[:, :kept] / scale
    count, total = whole.count, whole.total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = count * _block(batch["vector"], width) - total
            values = (apart / count @ axes).ravel()
            n = len(apart)
            which = pa.array(np.repeat(np.arange(n), kept))
            columns = [
                batch["id"].take(which),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), n)),
                pa.array(np.full(n * kept, count)),
                _deviations(apart).take(which),
                pa.array(values, mask=~np.tile(varied, n)),
                pa.array(np.tile(explained, n)),
                pa.array(np.full(n * kept, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("id").cast("long").alias("id"), "vector").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 32) -> DataFrame:
    """Whitened embeddings in fixed point: 64 steps to a unit, counted from 1,000,000 so that none is negative."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors, width = fixed_vectors(table, "vec_id", "embedding", scale=64, offset=1_000_000)
    return whitened(vectors, width, components).withColumnRenamed("id", "vec_id")
