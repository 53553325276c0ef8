"""Whitening of embeddings: uncorrelated components of unit variance.

Components are turned into whole numbers first, so that sums are exact. The
covariance is taken over distinct vectors, each counted once, and factored in
two steps that keep small eigenvalues accurate:

1. a Cholesky factorisation that takes the largest remaining variance next and
   stops where only rounding is left, which gives a triangular factor of full rank;
2. Jacobi rotations of that factor's columns until all are at right angles.
   Squared column lengths are the eigenvalues, columns of length one the components.

Only sums over all vectors (one number per pair of dimensions) leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclake.llm.support import read_table, written

SCALE = 256
BATCH_ROWS = 4096
# Tasks that add up the other tasks' sums, and so the number of sums sent to the driver.
ADDERS = 32
_EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What to subtract from a vector and where to project it.

    ``sums`` are exact totals over the ``n`` distinct vectors, ``components``
    has a column per component, by falling ``eigenvalues``; ``variance`` is the
    sum of all eigenvalues.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared length of ``n * vector - sums``: exact, or null where 64 bits cannot hold it."""
        rough = ((self.n * vectors.astype(np.float64) - np.array(self.sums, np.float64)) ** 2).sum(axis=1)
        # Arithmetic modulo 2**64 is exact for results that fit.
        sums = np.array([s % 2**64 for s in self.sums], np.uint64)
        apart = vectors.view(np.uint64) * np.uint64(self.n) - sums
        exact = (apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64)
        return pa.array(exact, mask=rough >= 2.0**63 * (1 - 1e-9))


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a covariance matrix, and as many columns as its rank.

    Rows are in the matrix's own order; taken in pivot order, they form a triangle.
    """
    size = len(matrix)
    left, order, factor = matrix.diagonal().copy(), np.arange(size), np.zeros((size, size))
    rounding = size * _EPSILON * left.max(initial=0)
    rank = 0
    while rank < size:
        k, pivot = rank, rank + int(left[rank:].argmax())
        if left[pivot] <= rounding:
            break
        for rows in (left, order, factor):
            rows[[k, pivot]] = rows[[pivot, k]]
        factor[k, k] = np.sqrt(left[k])
        factor[k + 1:, k] = (matrix[order[k + 1:], order[k]] - factor[k + 1:, :k] @ factor[k, :k]) / factor[k, k]
        left[k + 1:] -= factor[k + 1:, k] ** 2
        rank += 1
    return factor[np.argsort(order), :rank]


def rotated_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are at right angles.

    Pairs are dealt as in a tournament: each step rotates disjoint pairs, and
    after a round every column has met every other.
    """
    columns = factor.T.copy()
    table = np.arange(len(columns))
    if len(table) % 2:
        table = np.append(table, -1)
    moved = len(table) > 1
    while moved:
        moved = False
        for _ in range(len(table) - 1):
            a, b = table[:len(table) // 2], table[len(table) // 2:][::-1]
            a, b = a[(a >= 0) & (b >= 0)], b[(a >= 0) & (b >= 0)]
            aa, bb = (columns[a] ** 2).sum(axis=1), (columns[b] ** 2).sum(axis=1)
            ab = (columns[a] * columns[b]).sum(axis=1)
            skew = np.abs(ab) > max(10, factor.shape[0]) * _EPSILON * np.sqrt(aa * bb)
            if skew.any():
                moved = True
                a, b, half = a[skew], b[skew], (bb[skew] - aa[skew]) / (2 * ab[skew])
                tangent = np.copysign(1, half) / (np.abs(half) + np.hypot(1, half))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[a], columns[b] = (cosine[:, None] * columns[a] - sine[:, None] * columns[b],
                                          sine[:, None] * columns[a] + cosine[:, None] * columns[b])
            table = np.concatenate([table[:1], table[-1:], table[1:-1]])
    return columns.T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding, falling, and their unit vectors as columns.

    Of the two signs, the one that makes a vector's largest entry positive.
    """
    columns = rotated_columns(triangular_factor(covariance))
    lengths = np.sqrt((columns ** 2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    columns = columns[:, order] / lengths[order]
    if columns.size:
        columns *= np.sign(columns[np.abs(columns).argmax(axis=0), np.arange(columns.shape[1])])
    return lengths[order] ** 2, columns


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``: the embedding times ``scale``, rounded down.

    Rows whose vector is null, empty or holds a null or a number that is not
    finite are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where((F.size("embedding") > 0) & finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))).alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            yield part, part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _total(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """Sum of ``partial`` over all vectors (``x``), flattened."""
    def added(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(dtype).tobytes()], pa.binary())], ["total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(partial(x) for _, x in _matrices(batches))

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(np.frombuffer(v, dtype) for batch in batches for v in batch.column(0).to_pylist())

    totals = vectors.select("x").mapInArrow(first, "total binary").repartition(ADDERS).mapInArrow(second, "total binary")
    return sum(np.frombuffer(row.total, dtype) for row in totals.collect())


def _sums(x: np.ndarray) -> np.ndarray:
    """Per dimension, sums of the upper and the lower 32 bits, which cannot overflow."""
    return np.concatenate([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])


def fit_whitening(vectors: DataFrame, most: int | None = None) -> tuple[Whitening, float] | None:
    """Learn a whitening from all distinct vectors of ``vectors`` (``x``, as :func:`whole_vectors` gives).

    Keeps the ``most`` components of largest variance, or all; components whose
    variance is rounding error do not count. Vectors of another than the
    commonest length (the shorter of equally common ones) take no part. Also
    returns the largest difference between the whitened vectors' covariance, as
    measured over the distinct vectors, and the identity. ``None`` without vectors.
    """
    distinct = written(vectors.select("x").distinct(), "vectors")
    size = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return None
    n, size = size["count"], size["size"]
    distinct = distinct.where(F.size("x") == size)
    high, low = _total(distinct, _sums, np.int64).reshape(2, -1).tolist()
    sums = [(h << 32) + l for h, l in zip(high, low)]
    mean = np.array([s / n for s in sums])

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).reshape(-1)

    covariance = _total(distinct, scatter, np.float64).reshape(size, size) / n
    eigenvalues, components = principal_components(covariance)
    model = Whitening(n, sums, components[:, :most], eigenvalues[:most], float(covariance.trace()))
    kept = len(model.eigenvalues)

    def products(x: np.ndarray) -> np.ndarray:
        whitened = model.apply(x)
        return np.concatenate([whitened.sum(axis=0), (whitened.T @ whitened).reshape(-1)])

    if not kept:
        return model, 0.0
    measured = _total(distinct, products, np.float64) / n
    centre, measured = measured[:kept], measured[kept:].reshape(kept, kept)
    return model, float(np.abs(measured - np.outer(centre, centre) - np.eye(kept)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one number per component) of each row of ``vectors``.

    ``deviation`` is the squared length of ``n * x - sums``, an exact measure of
    the distance from the mean; null where it exceeds 64 bits. Rows of another
    length than the model's are left out; repeated rows are each returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches):
            whitened = model.apply(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1],
                                             pa.array(whitened.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), model.deviations(x), lists],
                                             ["vec_id", "deviation", "whitened"])

    return (vectors.where(F.size("x") == len(model.sums)).select(F.col("vec_id").cast("long").alias("vec_id"), "x")
            .mapInArrow(run, "vec_id long, deviation long, whitened array<double>"))


def embedding_components(spark: SparkSession, tables_dir: str, most: int = 4) -> DataFrame:
    """The first four whitened components of every vector of ``embeddings``, a row each.

    ``explained`` is a component's share of the whole variance. Vectors that do
    not vary at all have no components, and so no rows.
    """
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    fitted = fit_whitening(vectors, most)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    model, error = fitted
    explained = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues]).cast("array<double>")
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).alias("identity_error")))
