"""Whitening against NumPy in double precision, and eigenvectors by their residuals."""

import numpy as np
import pytest

from tatami.llm.whitening import eigenvectors, whiten


def spectrum(values, seed=2):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    q = q.astype(np.longdouble)
    for _ in range(3):      # orthogonal beyond double precision
        q = q @ (3 * np.eye(len(values)) - q.T @ q) / 2
    return (q * np.array(values, np.longdouble)) @ q.T, q


@pytest.mark.parametrize("values", [
    np.linspace(90, 40, 64), [5.0, 5.0 - 1e-9, 5.0 - 2e-9, 3.0, 1.0, 1.0 - 1e-10], [7.0, 7.0, 7.0, 2.0, 2.0, 0.0], np.geomspace(1e6, 1e-6, 20), [4.0], [0.0, 0.0]])
def test_eigenvectors_are_double_precision(values):
    a, q = spectrum(values)
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    size = max(np.abs(values).max(), 1e-300)
    assert np.allclose(found, values, rtol=0, atol=4e-16 * size) and np.abs(x.T @ x - np.eye(len(x))).max() < 1e-15
    assert np.abs(a @ x.astype(np.longdouble) - x.astype(np.longdouble) * found).max() < 1e-15 * size
    gaps = np.diff(np.sort(values)) / size
    if len(gaps) and gaps.min() > 1e-10:
        assert np.abs(np.abs((q.T @ x).astype(float)) - np.eye(len(x))).max() < 1e-6 * max(1, 1e-9 / gaps.min())


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(3000, 24)) * np.linspace(3, 1, 24) + 5).astype(np.float32)
    x[100:900] = x[0]
    odd = [(9001, None), (9002, []), (9003, [None] + [1.0] * 23), (9004, [float("nan")] * 24), (9005, [float("inf")] * 24), (9006, [1.0, 2.0]), (7, x[7].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)).collect()
    assert len(got) == 3001 and {r.vec_id for r in got} == set(range(3000))
    whole = np.floor(64 * x.astype(np.float64)).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (whole - fit.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    have = np.array([r.whitened for r in sorted(got, key=lambda r: r.vec_id)])[np.r_[0:8, 9:3001]]
    sign = np.sign((have * want).sum(axis=0))
    assert np.abs(have * sign - want).max() < 1e-9
    n, total = len(fit), [int(s) for s in fit.sum(axis=0)]
    assert all(r.n == n and r.identity_error < 1e-10 and np.allclose(r.explained, values[::-1][:16] / values.sum()) for r in got)
    assert all(r.deviation == sum((n * int(c) - s)**2 for c, s in zip(whole[r.vec_id], total)) for r in got)


def test_flat_equal_and_empty_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    flat = whiten(table([(k, [float(k % 3), 1.0, 2.0 * (k % 3)], 0) for k in range(9)])).collect()
    assert len(flat) == 9 and all(len(r.whitened) == 1 and r.explained == [1.0] for r in flat)
    equal = whiten(table([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).collect()
    assert [(r.n, r.deviation, r.whitened) for r in equal] == [(1, 0, [])] * 2
    assert whiten(table([])).count() == 0 and whiten(table([(1, None, 0)])).count() == 0
    large = whiten(table([(k, [1e9 * k, 1.0], 0) for k in range(3)])).collect()
    assert [r.deviation for r in sorted(large, key=lambda r: r.vec_id)] == [None, 0, None]
