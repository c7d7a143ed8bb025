"""Whitening against a dense eigendecomposition, on vectors drawn here."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.llm import whitening

VECTORS = "vec_id long, embedding array<float>, component string"


def plain(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.unique(np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000, axis=0)
    c = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(c.T @ c / len(x))
    return x, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("dims, count", [(3, 16), (40, 5), (120, 16)])
def test_whitened_vectors_equal_a_dense_solution(spark, dims, count):
    r = np.random.default_rng(dims)
    data = (r.standard_normal((600, dims)) * np.geomspace(3, 0.2, dims)).tolist()
    odd = [None, [], [float("nan")] * dims, [None] * dims, [1.0] * (dims + 1), [float("inf")] + [0.0] * (dims - 1)]
    rows = [(i, v, "clash") for i, v in enumerate([*data, *odd, *[data[0]] * 300])] + [(None, data[1], "clash")]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), count).toPandas()
    x, values, axes = plain(data)
    k = min(dims, count)
    assert len(got) == 901 * k and got["n"].eq(len(x)).all() and got["identity_error"].max() < 1e-9
    assert sorted(got["component"].unique()) == list(range(1, k + 1))
    own = got[got["vec_id"] < 600].sort_values(["vec_id", "component"])
    np.testing.assert_allclose(own["explained"].to_numpy()[:k], values[:k] / values.sum(), rtol=1e-10)
    scaled = np.floor(64 * np.array(data, np.float32).astype(float)).astype(np.int64) + 1_000_000
    want = (scaled - x.mean(axis=0)) @ axes[:, :k] / np.sqrt(values[:k])
    found = own["whitened"].to_numpy().reshape(-1, k)
    np.testing.assert_allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    far = ((len(x) * scaled - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert [int(d) for d in own["deviation"][::k]] == far.tolist()


def test_large_whole_numbers_are_squared_exactly():
    d = np.array([[2**40, 3], [1, 2**41]])
    assert [int(x.as_py()) for x in whitening._squares(d)] == [2**80 + 9, 2**82 + 1]


def test_directions_without_variance_are_left_out(spark):
    flat = [(i, [float(i % 5), 1.0, 2.0 * (i % 5)], None) for i in range(20)]
    got = whitening.whiten_vectors(spark.createDataFrame(flat, VECTORS)).toPandas()
    assert len(got) == 20 and got["component"].eq(1).all() and got["explained"].sub(1).abs().max() < 1e-12
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]):
        assert whitening.whiten_vectors(spark.createDataFrame(rows, VECTORS)).collect() == []


def test_close_eigenvalues_of_a_large_operator():
    r = np.random.default_rng(3)
    axes = np.linalg.qr(r.standard_normal((500, 500)))[0]
    values = np.concatenate([[5, 5 - 1e-6, 5 - 2e-6, 4], r.uniform(0, 3.9, 496)])
    found, vectors = whitening.leading_eigenpairs(lambda b: axes @ (values[:, None] * (axes.T @ b)), 500, 6)
    np.testing.assert_allclose(found, np.sort(values)[::-1][:6], rtol=1e-12)
    product = axes @ (values[:, None] * (axes.T @ vectors))
    assert np.abs(product - vectors * found).max() < 1e-12 and np.abs(vectors.T @ vectors - np.eye(6)).max() < 1e-12
