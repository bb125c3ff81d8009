"""Whitening of embeddings with components found by contour integration.

Vectors are counted on a grid of whole numbers, so their sums, and with them the centre, are exact.
Spark adds up the covariance, which has as many entries as pairs of dimensions, however many vectors
there are.  Its leading components are then found interval by interval (FEAST; Polizzi,
"Density-matrix-based algorithm for solving eigenvalue problems", 2009):

1. The inertia of the shifted matrix counts the eigenvalues above any number.  Halving by such
   counts finds gaps in the spectrum, and between them intervals of few eigenvalues each.
2. A circle around an interval is integrated by quadrature: solving the complex shifted systems
   for a block of vectors leaves only their part in the interval's eigenvectors.
3. Rayleigh-Ritz extracts the components from that part; steps 2 and 3 are repeated until the
   residuals are as small as rounding allows.
4. The number found in each interval has to be that of its count, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.tables import written

SCALE, SHIFT = 64, 1_000_000  # of the grid
POINTS = 8  # of the quadrature on half a circle
GROUP = 8  # eigenvalues in an interval at most, unless they are equal

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Components(NamedTuple):
    n: int
    sums: np.ndarray  # of each dimension, as Python integers
    values: np.ndarray  # variances, falling
    vectors: np.ndarray  # a column for each component
    trace: float


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonals of a matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            p = a[k + 1 :, k + 1 :] @ v * (2 / size)
            p -= v * (p @ v / size)
            a[k + 1 :, k + 1 :] -= np.outer(v, p) + np.outer(p, v)
            a[k + 1, k] -= v[0] * (2 / size) * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonals: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """Eigenvalues above each of ``shifts``: the positive pivots of the shifted matrices."""
    main, side = diagonals
    least = np.finfo(float).tiny / np.finfo(float).eps
    pivot, above = np.ones(len(shifts)), np.zeros(len(shifts), np.int64)
    for d, s in zip(main.tolist(), [0.0, *(side**2).tolist()]):
        pivot = d - shifts - s / pivot
        pivot[np.abs(pivot) < least] = -least
        above += pivot > 0
    return above


def intervals(diagonals: tuple[np.ndarray, np.ndarray], low: float, high: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues within) that hold the ``wanted`` largest eigenvalues above ``low``.

    They end in the widest gaps at hand, as integrals tell eigenvalues apart by their distance from the circle.
    """
    rank = np.arange(1, count_above(diagonals, np.array([low]))[0] + 1)
    below, above = np.full(len(rank), low), np.full(len(rank), high)
    for _ in range(50):
        middle = (below + above) / 2
        higher = count_above(diagonals, middle) >= rank
        below, above = np.where(higher, middle, below), np.where(higher, above, middle)
    gaps = above - np.append(above[1:], 0.0)
    out, start, top = [], 0, high + gaps[:1].sum()
    while start < min(wanted, len(rank)):
        end = start + 1 + int(np.argmax(gaps[start : start + GROUP]))
        while gaps[end - 1] < 1e-9 * high and end < len(rank):
            end += 1
        room = min(gaps[end - 1], top - above[start]) / 2
        bounds = above[end - 1] - room, above[start] + room
        counted = count_above(diagonals, np.array(bounds))
        out.append((*bounds, int(counted[0] - counted[1])))
        start, top = end, above[end - 1]
    return out


def in_interval(matrix: np.ndarray, low: float, high: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues between ``low`` and ``high``, rising, and their vectors."""
    size, norm = len(matrix), np.abs(matrix).sum(axis=1).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    block = np.random.default_rng(size).standard_normal((size, min(size, 2 * n + 4)))
    solvers = [(weight * radius * turn / 2, np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix)) for weight, turn in zip(weights, turns)]
    best, error, enough = None, np.inf, 1e-11 * norm
    for _ in range(30):
        part = sum((factor * (solver @ block)).real for factor, solver in solvers)
        # Directions outside the interval fade to rounding noise; the second pass keeps the basis orthogonal.
        basis = np.linalg.qr(np.linalg.qr(part)[0])[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        # That noise can look like eigenvalues in the interval, but only true ones come with small residuals.
        apart = np.abs(matrix @ block - block * values).max(axis=0)
        inside = np.flatnonzero((values > low) & (values < high))
        inside = np.sort(inside[np.argsort(apart[inside], kind="stable")[:n]])
        if len(inside) == n:
            residual = apart[inside].max()
            if residual >= error / 2 and error <= enough:
                break
            if residual < error:
                best, error = (values[inside], block[:, inside]), residual
    if error > enough:
        raise ArithmeticError(f"{n} eigenvalues lie between {low} and {high}, but not all were found")
    return best


def leading(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their vectors; those that are zero but for rounding are left out."""
    high = np.abs(covariance).sum(axis=1).max(initial=0.0) * (1 + 1e-12)
    found = [in_interval(covariance, *i) for i in intervals(_tridiagonal(covariance), high * 1e-12, high, wanted)] if high else []
    values = np.concatenate([np.zeros(0)] + [v for v, _ in found])
    vectors = np.concatenate([np.zeros((len(covariance), 0))] + [v for _, v in found], axis=1)
    # Vectors of close eigenvalues in neighbouring intervals are made orthogonal once more.
    basis = np.linalg.qr(vectors[:, np.argsort(-values, kind="stable")])[0]
    values, turned = np.linalg.eigh(basis.T @ covariance @ basis)
    return values[::-1][:wanted], (basis @ turned)[:, ::-1][:, :wanted]


def on_grid(vector: str) -> Column:
    """Whole numbers for the entries of a vector; null if one is null or not finite."""
    entries = F.col(vector).cast("array<double>")
    odd = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~odd, F.transform(entries, lambda c: F.floor(c * SCALE).cast("long") + SHIFT))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch.column("x")).to_numpy().reshape(batch.num_rows, -1)


def _summed(points: DataFrame, values, width: int) -> np.ndarray:
    """The sum over all tasks of ``values(rows)``, an array of ``width`` columns with as many rows for every batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = values(_rows(batch.slice(at, 4096)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["i", "row"])

    rows = points.select("x").mapInArrow(run, "i int, row array<double>")
    each = [F.sum(F.get("row", F.lit(j))).alias(str(j)) for j in range(width)]
    return np.array([list(r)[1:] for r in rows.groupBy("i").agg(*each).orderBy("i").collect()])


def fit(points: DataFrame, components: int) -> Components | None:
    """Centre and leading components of ``points`` (``x``, whole numbers); None without points."""
    width = points.select(F.size("x").alias("size")).first()
    if width is None:
        return None
    width = width["size"]
    n, *sums = points.agg(F.count("*"), *(F.sum(F.get("x", F.lit(j)).cast("decimal(38,0)")) for j in range(width))).first()
    sums = np.array([int(s) for s in sums], dtype=object)
    centre = (sums / n).astype(float)

    def products(x: np.ndarray) -> np.ndarray:
        return (x - centre).T @ (x - centre)

    covariance = _summed(points, products, width) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = leading(covariance, min(components, width))
    return Components(n, sums, values, vectors, float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int = 32, vector: str = "embedding") -> DataFrame:
    """Project vectors on their leading components, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and the array column ``vector``; others are ignored, whatever their names.
    Returns a row for each vector and component: ``n`` vectors in all, ``deviation`` (the squared distance from the
    centre times n squared, exact), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened vectors is from the identity, at most).

    Vectors that are null, empty, or hold a null or an entry that is not finite take no part; nor do those of
    another length than most (of equally many, the longest).  Components without variance are left
    out, so equal vectors alone give no rows.  Repeated rows count each.
    """
    points = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), on_grid(vector).alias("x")).where("size(x) > 0")
    points = written(points, "points")
    usual = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    points = points.where(F.size("x") == (usual["size"] if usual else 0))
    model = fit(points, components)
    if model is None or not len(model.values):
        return points.sparkSession.createDataFrame([], SCHEMA)
    n, sums, share = model.n, model.sums, model.values / model.trace
    centre, scaled, width = (sums / n).astype(float), model.vectors / np.sqrt(model.values), len(model.values)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre) @ scaled
        return np.concatenate([y.T @ y, y.sum(axis=0, keepdims=True)])

    *second, first = _summed(points, products, width) / n
    error = float(np.abs(np.array(second) - np.outer(first, first) - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                x = _rows(part)
                # Python integers where 64 bits may not hold the products.
                wide = int(np.abs(x - SHIFT).max()) * n * 2 >= 1 << 28
                apart = (x.astype(object) if wide else x) * n - (sums if wide else sums.astype(np.int64))
                each = lambda values: pa.array(np.repeat(values, width))
                all_ = lambda values: pa.array(np.tile(values, part.num_rows))
                columns = [
                    each(part.column("vec_id").to_numpy(zero_copy_only=False)) if not part.column("vec_id").null_count else pa.array(np.repeat(np.array(part.column("vec_id").to_pylist(), object), width).tolist(), pa.int64()),
                    all_(np.arange(1, width + 1, dtype=np.int32)),
                    each(np.full(part.num_rows, n)),
                    each((apart * apart).sum(axis=1).astype(np.int64)),
                    pa.array(((x - centre) @ scaled).ravel()),
                    all_(share),
                    each(np.full(part.num_rows, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in SCHEMA.split(", ")])

    return points.mapInArrow(run, SCHEMA)
