"""Whitened vectors against the eigenvectors of the whole covariance matrix."""

import numpy as np
import pytest

from chainscope.llm.whitening import leading_components, whiten

VECTORS = "vec_id long, embedding array<float>, component string, x int"


def check(rows, vectors, components, shift):
    """``vectors``: id -> entries, without unusable ones."""
    x = np.floor(1024 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int) + shift
    n, sums = len(x), x.sum(axis=0)
    far = n * x - sums
    centred = far / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    found = {}
    for r in rows:
        found.setdefault(r.component, {}).setdefault(r.vec_id, []).append(r)
    assert len(rows) == n * components and set(found) == set(range(1, components + 1))
    for k in found:
        white = centred @ axes[:, k - 1] / values[k - 1] ** 0.5
        sign = np.sign(sum(w * found[k][i][0].whitened for (i, _), w in zip(vectors, white)))
        for (i, _), w, f in zip(vectors, white, far):
            r = found[k][i][0]
            assert r.n == n and r.deviation == sum(int(v) ** 2 for v in f)
            assert r.whitened * sign == pytest.approx(w, abs=1e-8)
            assert r.explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-8


@pytest.mark.parametrize("size, shift", [(5, 0), (48, 100_000)])
def test_equals_the_eigenvectors(spark, size, shift):
    random = np.random.default_rng(size)
    vectors = [(i, v.tolist()) for i, v in enumerate(random.standard_normal((700, size)) * np.linspace(0.2, 0.1, size))]
    vectors += [vectors[3]] * 300 + [(None, vectors[5][1])]
    odd = [(900, None), (901, []), (902, [float("nan")] * size), (903, [None] + [0.1] * (size - 1)), (904, [float("inf")] * size), (905, [0.5])]
    df = spark.createDataFrame([(i, v, "c", 1) for i, v in vectors + odd], VECTORS)
    check(whiten(df, min(size, 8), shift=shift).collect(), vectors, min(size, 8), shift)


def test_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5, 0.25]), (2, [0.5, 0.25])]):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert whiten(df).collect() == []
    df = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.75])], "vec_id long, embedding array<float>")
    assert sorted(abs(r.whitened) for r in whiten(df).collect()) == pytest.approx([1, 1])


def test_close_eigenvalues_and_few_products():
    random = np.random.default_rng(2)
    axes = np.linalg.qr(random.standard_normal((300, 300)))[0]
    true = np.linspace(2.0, 1.0, 300)
    matrix, calls = axes * true @ axes.T, []
    values, vectors = leading_components(lambda b: calls.append(1) or matrix @ b, 300, 8)
    assert values == pytest.approx(true[:8], rel=1e-12) and len(calls) < 200
    assert np.abs(np.abs(axes[:, :8].T @ vectors) - np.eye(8)).max() < 1e-9
