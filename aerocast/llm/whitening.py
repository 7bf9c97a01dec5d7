"""Whitened embeddings: principal components with unit variance.

Two passes gather the sums and the covariance of all vectors; both have a fixed
size.  The eigenvectors come from single precision and are corrected by matrix
multiplications in extended precision (Ogita and Aishima), each of which squares
their error.  Neighbouring eigenvalues that it can't tell apart get a small
eigenproblem of their own.  A third pass projects the vectors.

Entries become integers, so that sums are exact and don't depend on how the rows
are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerocast.sources.tables import read_table

COMPONENTS = 8
#: An entry ``c`` becomes ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
#: Larger entries count as this large, so that their sums stay exact.
LARGEST = 1 << 31
#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12
MAX_STEPS = 20


class Fit(NamedTuple):
    """What all vectors have in common."""

    n: int
    sums: np.ndarray  # int64, one per dimension
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # unit eigenvectors as columns
    trace: float


def entries(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index and length of each usable row and, if all are to have ``size`` entries, the rows as integers.

    Null vectors and vectors with null or non-finite entries are not usable.
    """
    column = column.cast(pa.list_(pa.float64()))
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    bad = np.append(0, np.cumsum(~np.isfinite(flat)))
    ends = np.cumsum(length)
    good = np.flatnonzero((bad[ends] == bad[ends - length]) & (length > 0 if size is None else length == size))
    if size is None:
        return good, length[good]
    chosen = flat[(ends[good] - size)[:, None] + np.arange(size)]
    return good, np.clip(np.floor(SCALE * chosen), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def common_size(vectors: DataFrame) -> int:
    """The most frequent length of usable vectors (the larger one of a tie); 0 if there are none."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes, n = np.unique(entries(batch.column(0))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), pa.array(n, pa.int64())], ["size", "n"])

    sizes = vectors.mapInArrow(batches, "size long, n long").groupBy("size").agg(F.sum("n").alias("n"))
    first = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    return first["size"] if first else 0


def _summed(vectors: DataFrame, size: int, value, kind: str) -> tuple[int, np.ndarray]:
    """Number of usable vectors and the sum of ``value(x)``, an array with a fixed shape, over their matrices ``x``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in rows:
            x = entries(batch.column(0), size)[1]
            n, total = n + len(x), total + value(x)
        if n:
            at = pa.array(np.arange(total.size + 1))
            yield pa.RecordBatch.from_arrays([at, pa.array(np.append(total.reshape(-1), n).astype(total.dtype))], ["at", "v"])

    found = vectors.mapInArrow(batches, f"at long, v {kind}").groupBy("at").agg(F.sum("v").alias("v")).toArrow().sort_by("at")
    values = found["v"].to_numpy()
    return (int(values[-1]), values[:-1]) if len(values) else (0, values)


def covariance(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``n``, the sums and the covariance (divisor ``n``) of all usable vectors.

    Entries are centred on the nearest integer to their mean before they are
    multiplied; what that leaves of the mean is taken off in extended precision.
    """
    n, sums = _summed(vectors, size, lambda x: x.sum(axis=0), "long")
    if not n:
        return 0, sums, np.zeros((size, size), np.longdouble)
    centre = (2 * sums + n) // (2 * n)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre).astype(np.float64)
        return y.T @ y

    total = _summed(vectors, size, products, "double")[1].reshape(size, size)
    rest = (sums - n * centre).astype(np.longdouble) / n
    return n, sums, total.astype(np.longdouble) / n - np.outer(rest, rest)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max()
    if not scale > 0:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    last = np.inf
    for _ in range(MAX_STEPS):
        x, values, groups, change = _refined(a, x)
        for group in groups:
            x[:, group] = _separated(a, x[:, group])
        # a sub-solve moves vectors after their correction, so only a step without one can be the last
        if not groups and (change < 1e-17 or change >= last):
            break
        last = change if not groups else np.inf
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    return (values[order] * scale).astype(np.float64), x.astype(np.float64)


def _refined(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], float]:
    """One correction of all eigenvectors: they, the eigenvalues, groups it couldn't separate and the largest change."""
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ (a @ x)
    s = (s + s.T) / 2  # a rounding error, divided by a small gap, would tilt vectors towards each other
    values = np.diag(s) / (1 - np.diag(r))
    error = 2 * (_norm(s - np.diag(values)) + _norm(a) * _norm(r))
    gap = values[None, :] - values[:, None]
    near = np.abs(gap) <= error
    step = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gap))
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > error) + 1
    # equal to rounding: any basis of the group is right, so there is nothing to separate
    equal = 64 * len(a) * np.finfo(a.dtype).eps
    groups = [g for g in np.split(order, cuts) if len(g) > 1 and np.ptp(values[g]) > equal]
    return x + x @ step, values, groups, float(np.abs(step).max())


def _norm(m: np.ndarray) -> float:
    return np.abs(m).sum(axis=1).max()


def _separated(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Turn vectors that span neighbouring eigenvectors towards them, by the eigenproblem within their span.

    The group's mean eigenvalue is taken off first, so that double precision is
    relative to the differences within the group.
    """
    inner = x.T @ (a @ x)
    inner -= np.eye(len(inner), dtype=a.dtype) * np.trace(inner) / len(inner)
    scale = np.abs(inner).max()
    if not scale > 0:
        return x
    return x @ np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(np.float64))[1].astype(a.dtype)


def fit(vectors: DataFrame, size: int) -> Fit:
    """Components of all usable vectors of ``size`` entries."""
    n, sums, cov = covariance(vectors, size)
    values, axes = eigenvectors(cov)
    return Fit(n, sums, values, axes, float(np.trace(cov)))


def _projected(x: np.ndarray, fitted: Fit, count: int) -> np.ndarray:
    centre = fitted.sums // fitted.n
    rest = (fitted.sums - fitted.n * centre) / fitted.n
    return ((x - centre) - rest) @ (fitted.vectors[:, :count] / np.sqrt(fitted.values[:count]))


def _deviation(x: np.ndarray, fitted: Fit) -> pa.Array:
    """Exact squared distance of ``n`` times each vector from the sums; null where it exceeds a long."""
    size = np.abs(x.astype(np.float64) * fitted.n - fitted.sums)
    fits = (size ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
    exact = fitted.n * np.where(fits[:, None], x, 0) - np.where(fits[:, None], fitted.sums, 0)
    return pa.array((exact ** 2).sum(axis=1), pa.int64(), mask=~fits)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of each usable row and component.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Rows are dropped
    if the vector is null or empty, holds null, NaN or infinite entries, or differs
    in length from most others.  Repeated rows count, and are returned, each time;
    null ids stay.  Components without variance have no rows, so equal vectors, a
    single vector or an empty table give an empty result.  ``deviation`` is null
    where it doesn't fit a long.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double")
    column = vectors.select("embedding")
    size = common_size(column)
    fitted = fit(column, size) if size else None
    count = int((fitted.values[:components] > LEAST_SHARE * fitted.trace).sum()) if fitted and fitted.trace > 0 else 0
    if not count:
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    share = fitted.values[:count] / fitted.trace

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            good, x = entries(batch.column("embedding"), size)
            each = np.repeat(np.arange(len(good)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(good[each])).cast(pa.int64()),
                pa.array(np.tile(np.arange(1, count + 1), len(good)), pa.int32()),
                pa.array(np.full(len(each), fitted.n)),
                _deviation(x, fitted).take(pa.array(each)),
                pa.array(_projected(x, fitted, count).reshape(-1)),
                pa.array(np.tile(share, len(good))),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    def moments(x: np.ndarray) -> np.ndarray:
        y = np.column_stack([_projected(x, fitted, count), np.ones(len(x))])
        return y.T @ y

    second = _summed(column, size, moments, "double")[1].reshape(count + 1, count + 1) / fitted.n
    error = np.abs(second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1]) - np.eye(count)).max()
    return vectors.select("vec_id", "embedding").mapInArrow(batches, schema).withColumn("identity_error", F.lit(float(error)))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
