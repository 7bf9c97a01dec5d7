import math
from fractions import Fraction

import numpy as np
import pytest

from aerocast.llm import whitening as wh


def table(spark, vectors, extra=False):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v]) for i, v in enumerate(vectors)]
    schema = "vec_id long, embedding array<float>"
    if extra:
        rows, schema = [r + ("x", 1.0) for r in rows], schema + ", component string, whitened double"
    return spark.createDataFrame(rows, schema)


def spread(rng, n, size):
    """Correlated vectors with clearly different variances."""
    return (rng.normal(size=(n, size)) * np.linspace(1, 0.1, size)) @ np.linalg.qr(rng.normal(size=(size, size)))[0]


def residuals(a, values, vectors):
    scale = np.abs(values).max()
    return (np.abs(a @ vectors - vectors * values).max() / scale, np.abs(vectors.T @ vectors - np.eye(len(a))).max())


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 30),
    np.array([9.0] * 10 + [5.0] * 10 + list(range(10, 20))),  # equal eigenvalues
    np.array([3.0, 3.0 + 1e-9, 3.0 + 2e-9, 1.0, 1.0 + 1e-7, 0.0]),  # neighbours that single precision can't tell apart
    np.array([1e12, 1.0, 1e-3]),
])
def test_eigenvectors_reach_double_precision(values):
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    q = q @ (1.5 * np.eye(len(values)) - 0.5 * q.T @ q)  # orthogonal to extended precision
    a = q * values @ q.T
    got, vectors = wh.eigenvectors((a + a.T) / 2)
    off, slant = residuals(a, got, vectors)
    assert off < 1e-15 * len(values) and slant < 1e-14
    assert np.allclose(got, np.sort(values)[::-1], rtol=1e-13, atol=1e-14 * values.max())
    if len(values) == 6:  # each of the close neighbours gets its own vector
        for k, column in enumerate(np.argsort(-values)):
            assert abs(abs(float(q[:, column] @ vectors[:, k])) - 1) < 1e-9


def test_values_match_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    vectors = spread(rng, 400, 12).astype(np.float32)
    got = wh.whiten(table(spark, vectors).repartition(5)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * vectors.astype(np.float64)) + 100_000
    n, sums = len(x), x.sum(axis=0)
    y = x - sums / n
    values, axes = np.linalg.eigh(y.T @ y / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = y @ axes / np.sqrt(values)
    whitened = got.whitened.to_numpy().reshape(n, 8)
    assert np.abs(whitened - expected * np.sign((whitened * expected).sum(axis=0))).max() < 1e-9
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert got.deviation.tolist() == list(np.repeat(exact, 8)) and set(got.n) == {n}
    assert np.allclose(got.explained.to_numpy()[:8], values / np.trace(y.T @ y / n), rtol=1e-9)
    assert got.identity_error.nunique() == 1 and got.identity_error.iloc[0] < 1e-9


def test_covariance_is_exact(spark):
    vectors = [(0.5, 0.25), (0.5, 0.125), (-0.75, 1.0)]
    n, sums, cov = wh.covariance(table(spark, vectors).select("embedding"), 2)
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    means = [Fraction(sum(c), 3) for c in zip(*x)]
    exact = [[sum((r[i] - means[i]) * (r[j] - means[j]) for r in x) / 3 for j in (0, 1)] for i in (0, 1)]
    assert n == 3 and sums.tolist() == [sum(c) for c in zip(*x)]
    assert np.allclose(cov.astype(float), np.array(exact, float), rtol=1e-15)


def test_odd_rows(spark):
    rng = np.random.default_rng(3)
    good = spread(rng, 60, 5)
    odd = [None, [], [1.0, None, 0, 0, 0], [float("nan")] * 5, [float("inf"), 0, 0, 0, 0], [1.0, 2.0]]
    got = wh.whiten(table(spark, [*odd, *good, good[0], good[0]], extra=True)).toPandas()
    assert set(got.vec_id) == set(range(6, 68)) and len(got) == 62 * 5 and set(got.n) == {62}
    first = got.sort_values("component").groupby("vec_id").whitened.apply(tuple)
    assert first[6] == first[66] == first[67]
    huge = wh.whiten(table(spark, [*good, [3e38, 0, 0, 0, -3e38]]))
    assert huge.count() > 0 and huge.where("deviation is null").count() > 0


def test_without_variance_there_are_no_components(spark):
    schema = wh.whiten(table(spark, np.eye(3))).schema
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4):
        got = wh.whiten(table(spark, vectors))
        assert got.count() == 0 and [f.dataType for f in got.schema] == [f.dataType for f in schema]
    assert {r.component for r in wh.whiten(table(spark, np.eye(3))).collect()} == {1, 2}
