"""Whitening of embeddings: coordinates without correlation, each of variance one.

The covariance is never formed, since that would square rounding errors.  Every
task reduces its centred rows, block by block, to a triangle (QR), triangles are
reduced in groups until one is left, and its singular values and right singular
vectors are the whitening's scales and directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.singular import right_singular
from quayside.llm.storage import saved

#: Rows that a task reduces at a time, and triangles that are reduced together.
ROWS = 4096
FAN = 16
#: Shares of the greatest singular value below which another one is rounding noise.
NOISE = 1e-12

_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, "
           "explained double, identity_error double")


def scaled(vector: Column) -> Column:
    """Entries in steps of 1/64 as whole numbers, so that sums over them are exact."""
    return F.transform(vector, lambda c: F.floor(64 * c.cast("double")) + 1_000_000)


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return vector.isNotNull() & finite & (F.size(vector) > 0)


def _matrix(batch: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


@dataclass
class Whitening:
    """Mean, directions and scales fitted on ``n`` different vectors.

    ``sums`` are those of the vectors per dimension, ``directions`` has a unit
    vector in each column, ``variances`` the variance along each, and ``total``
    the variance over all dimensions.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of variance one; NaN along directions without variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return centred(x, self.n, self.sums) @ self.directions / scale


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean, rounded once."""
    return (n * x - sums) / n


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their sum per dimension, added up on the way."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.append(_matrix(batch).sum(axis=0), batch.num_rows)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "total"])

    sums = vectors.select("x").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    *sums, n = [row.total for row in sorted(sums.collect())]
    return n, np.array(sums, np.int64)


def _reduced(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    triangle = None
    for block in blocks:
        triangle = np.linalg.qr(block if triangle is None else np.vstack([triangle, block]), mode="r")
    return triangle


def _triangle(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangle R of a QR factorisation of all centred vectors."""
    schema = "part long, triangle array<double>"

    def row(part: int, triangle: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if triangle is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int64()), pa.array([triangle.ravel()], pa.list_(pa.float64()))], ["part", "triangle"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (centred(_matrix(batch.slice(at, ROWS)), n, sums)
                  for batch in batches for at in range(0, batch.num_rows, ROWS))
        yield from row(TaskContext.get().partitionId(), _reduced(blocks))

    def further(table: pa.Table) -> pa.Table:
        blocks = (_matrix(batch, "triangle").reshape(-1, len(sums)) for batch in table.to_batches() if batch.num_rows)
        return pa.Table.from_batches(row(table.column("part")[0].as_py() // FAN, _reduced(blocks)))

    found = saved(vectors.select("x").mapInArrow(first, schema), "triangles")
    while found.count() > FAN:
        found = saved(found.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(further, schema), "triangles")
    rows = [np.reshape(triangle, (-1, len(sums))) for _, triangle in sorted(found.collect())]
    triangle = np.linalg.qr(np.vstack(rows), mode="r")
    return np.vstack([triangle, np.zeros((len(sums) - len(triangle), len(sums)))])


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Fit on a table of different vectors ``x`` of whole numbers; it may not be empty."""
    n, sums = _sums(vectors)
    squares, directions = right_singular(_triangle(vectors, n, sums), components)
    squares = np.where(squares > NOISE ** 2 * squares[0], squares, 0.0)
    return Whitening(n, sums, directions, squares[:components] / n, float(squares.sum() / n))


def identity_error(vectors: DataFrame, fit: Whitening) -> float | None:
    """Greatest difference between the whitened vectors' covariance and the identity."""
    kept = int((fit.variances > 0).sum())

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((kept + 1, kept))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                w = fit.coordinates(_matrix(batch.slice(at, ROWS)))[:, :kept]
                total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    if not kept:
        return None
    sums = vectors.select("x").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    table = np.array([row.total for row in sorted(sums.collect())]).reshape(kept + 1, kept) / fit.n
    covariance = table[:-1] - np.outer(table[-1], table[-1])
    return float(np.abs(covariance - np.eye(kept)).max())


def whitened(rows: DataFrame, components: int = 16) -> DataFrame:
    """Each embedding's first ``components`` whitened coordinates, one to a row.

    ``rows`` has ``vec_id`` and ``embedding``; other columns are ignored.  Rows whose
    vector is null or empty, or holds a null or an entry that is not finite, are left
    out, and so are vectors of another length than most have (of equally common
    lengths the greatest counts).  Equal vectors count once in the fit, so copies do
    not pull it towards themselves, but every row gets its coordinates.  ``deviation``
    is exact, and null where it is beyond 64 bits.  Where all vectors agree along a
    direction, ``whitened`` is null.  Vectors shorter than ``components`` give as many
    rows as they have entries.
    """
    exact = saved(rows.where(_usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding")).alias("x")), "vectors")
    lengths = exact.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return rows.sparkSession.createDataFrame([], _RESULT)
    exact = exact.where(F.size("x") == lengths.length)
    different = saved(exact.select("x").distinct(), "different")
    fit = fit_whitening(different, components)
    error = identity_error(different, fit)
    count = len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                x = _matrix(batch)
                gaps = fit.n * x - fit.sums
                fits = (gaps.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                spread = pa.array((gaps * gaps).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(len(x)), count)
                size = len(each)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(size, fit.n)), spread.take(pa.array(each)),
                     pa.array(fit.coordinates(x).ravel(), from_pandas=True),
                     pa.array(np.tile(fit.variances / (fit.total or 1.0), len(x))), pa.array([error] * size, pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return exact.mapInArrow(project, _RESULT)
