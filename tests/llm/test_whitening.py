"""Whitening of embeddings against numpy, on vectors made by the tests."""

from __future__ import annotations

import numpy as np
import pytest

from portolan.llm import whitening

SHIFT = 1_000_000


def vectors(spark, rows):
    return whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation int"), 64, SHIFT)


def test_components_equal_numpy_for_close_and_equal_eigenvalues():
    rng = np.random.default_rng(1)
    for case in range(40):
        size = int(rng.integers(1, 70))
        spread = rng.normal(size=(size + 5, size)) * 10 ** rng.uniform(-2, 2, size)
        matrix = [np.diag(np.repeat([5.0, 2.0], size)[:size]), np.eye(size) * 3 + 1, spread.T @ spread][case % 3]
        values, found = whitening.leading_components(matrix, 32)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], rtol=0, atol=1e-12 * values[0])
        assert np.allclose(found.T @ found, np.eye(len(values)), atol=1e-11)
        assert np.allclose(matrix @ found, found * values, rtol=0, atol=1e-11 * values[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0] + 2
    x[7] = x[8]
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("inf")] * 6, 1), (903, [], 1)]
    df = vectors(spark, rows + odd)
    model = whitening.fit(df, 32, SHIFT)
    assert model.n == 300 and len(model.variances) == 5  # one component has no variance
    whole = np.floor(64 * x).astype(int) + SHIFT
    covariance = np.cov(whole.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert model.total_variance == pytest.approx(np.trace(covariance), rel=1e-9)
    got = {r.vec_id: r for r in whitening.apply(df, model).collect()}
    assert sorted(got) == list(range(300)) and got[7].whitened == got[8].whitened
    z = np.array([got[i].whitened for i in range(300)])
    want = ((whole - whole.mean(0)) @ axes / np.sqrt(np.maximum(values, 1e-300)))[:, ::-1][:, :5]
    assert np.allclose(np.abs(z), np.abs(want), atol=1e-8)
    assert np.allclose(z.T @ z / 300, np.eye(5), atol=1e-9) and whitening.identity_error(df, model) < 1e-9
    exact = ((300 * whole - whole.sum(0)) ** 2).sum(1)
    assert [got[i].deviation for i in range(300)] == exact.tolist()


def test_vectors_without_variance_and_of_unequal_length(spark):
    assert whitening.fit(vectors(spark, []), 3) is None
    same = vectors(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])
    model = whitening.fit(same, 3, SHIFT)
    assert [(r.deviation, r.whitened) for r in whitening.apply(same, model).collect()] == [(0, []), (0, [])]
    assert whitening.identity_error(same, model) == 0
    short = vectors(spark, [(1, [1.0], 0), (2, [1.0, 2.0], 0), (3, [1e300, 0.0], 0)])
    found = {r.vec_id: r.deviation for r in whitening.apply(short, whitening.fit(short, 3, SHIFT)).collect()}
    assert found[3] is None  # its distance doesn't fit a long
    short = short.where("vec_id < 3")
    assert {r.deviation for r in whitening.apply(short, whitening.fit(short, 3, SHIFT)).collect()} == {128 * 128}
