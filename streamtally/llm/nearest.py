"""Nearest neighbours by cosine, found with randomly rotated one-bit codes.

A unit vector is rotated by a fixed random rotation and reduced to the signs of its
components, packed eight to a byte, and one correction scalar: the inner product
of the rotated vector and its code.  The inner product of query and code divided by that
scalar is an unbiased estimate of the cosine, with an error bound that follows from
the scalar (Gao and Long, "RaBitQ", 2024).  A vector is compared exactly, in double
precision, when its upper bound reaches the k-th best lower bound.

Queries meet all vectors in blocks: each task holds one block of queries and one block
of vectors, whatever the size of either table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8192  # vectors, and queries, that meet in one task
MARGIN = 4.0  # half-width of the error bound in standard deviations

CODE_SCHEMA = "vec_id long, dims int, code binary, scalar float, vector binary"


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A random rotation that depends on the number of dimensions alone."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(dims)).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors and their correction scalars."""
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = batch.column("vec_id"), batch.column("embedding")
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy()
        for dims in np.unique(lengths[lengths > 0]).tolist():
            rows = pa.array(lengths == dims)
            values = pc.list_flatten(vectors.filter(rows)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
            good = np.isfinite(values).all(axis=1)
            good[good] = np.abs(values[good]).max(axis=1) > 0
            values = values[good]
            scaled = values / np.abs(values).max(axis=1, keepdims=True)
            code, scalar = encode(scaled / np.linalg.norm(scaled, axis=1, keepdims=True))
            each = lambda a: pa.array([r.tobytes() for r in a], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [ids.filter(rows).filter(pa.array(good)).cast(pa.int64()), pa.array(np.full(len(values), dims), pa.int32()), each(code), pa.array(scalar, pa.float32()), each(values)],
                names=["vec_id", "dims", "code", "scalar", "vector"],
            )


def index(vectors: DataFrame) -> DataFrame:
    """Codes of every vector of ``vec_id``, ``embedding``.

    Vectors that are null, empty, zero, or hold a null or non-finite component are left out.
    """
    return vectors.select("vec_id", "embedding").where("vec_id is not null").mapInArrow(_codes, CODE_SCHEMA)


def _matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def _search(k: int):
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(points) and len(queries):
            ids, query_ids = points["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            vectors, asked = _matrix(points["vector"], np.float64), _matrix(queries["vector"], np.float64)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            dims, scalar = vectors.shape[1], points["scalar"].to_numpy().astype(np.float32)
            signs = np.unpackbits(_matrix(points["code"], np.uint8), axis=1, count=dims).astype(np.float32) * 2 - 1
            error = (MARGIN * np.sqrt(np.clip(1 - scalar**2, 0, None) / max(dims - 1, 1)) / scalar + 1e-5).astype(np.float32)
            for i in range(0, len(asked), 256):
                part = asked[i : i + 256]
                norm = np.sqrt((part * part).sum(axis=1))
                turned = ((part / norm[:, None]) @ rotation(dims) / np.sqrt(dims)).astype(np.float32)
                guess = turned @ signs.T / scalar
                own = query_ids[i : i + 256, None] == ids[None, :]
                low = np.where(own, -np.inf, guess - error)
                bar = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(part), -np.inf)
                for j, near in enumerate((guess + error >= bar[:, None]) & ~own):
                    at = np.flatnonzero(near)
                    score = (vectors[at] * part[j]).sum(axis=1) / (norms[at] * norm[j])
                    best = np.lexsort((ids[at], -score))[:k]
                    found.append((np.full(len(best), query_ids[i + j]), ids[at][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest(points: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine for each query, both given as :func:`index` makes them.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine of the original vectors).
    Ties go to the smaller ``vec_id``; a vector with the query's own id is no candidate.  Vectors are
    compared with those of the same number of dimensions.  Empty tables give an empty result.
    """
    blocks, parts = (max(1, -(-t.count() // BLOCK)) for t in (points, queries))
    spread = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = points.withColumn("block", spread("vec_id", blocks)).withColumn("part", every(parts))
    right = queries.select("vec_id", "dims", "vector").withColumn("part", spread("vec_id", parts)).withColumn("block", every(blocks))
    key = ("dims", "block", "part")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
