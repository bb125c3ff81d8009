"""Whitening against numpy's own eigenvectors and exact integers."""

import math

import numpy as np
import pytest

from streamtally.llm import whitening


@pytest.mark.parametrize("case", ["plain", "equal", "low rank", "tight", "single"])
def test_components_are_those_of_a_full_decomposition(case):
    random = np.random.default_rng(1)
    basis = np.linalg.qr(random.standard_normal((40, 40)))[0]
    values = {
        "plain": np.linspace(1, 50, 40), "equal": np.repeat([1.0, 5.0], 20), "low rank": np.r_[np.zeros(30), np.arange(1, 11)],
        "tight": 100 + 1e-6 * np.arange(40), "single": np.r_[np.zeros(39), 3.0],
    }[case]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading(matrix, 32)
    expected = np.sort(values[values > 0])[::-1][:32]
    assert np.allclose(found, expected, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * expected[0])


@pytest.mark.parametrize("seed", [0, 18, 63])
def test_components_among_many_close_eigenvalues(seed):
    matrix = np.cov(np.random.default_rng(seed).standard_normal((1000, 64)).T)
    found, vectors = whitening.leading(matrix, 32)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[:31:-1], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_counts_of_eigenvalues():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    shifts = np.array([*(values[:-1] + values[1:]) / 2, -99, 99])
    assert whitening.count_above(whitening._tridiagonal(matrix), shifts).tolist() == [(values > s).sum() for s in shifts]


def test_whitened_vectors_with_odd_rows(spark):
    random = np.random.default_rng(3)
    good = (random.standard_normal((500, 6)) @ np.diag([1, 2, 3, 4, 5, 6])).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(0, good[0].tolist(), "x"), (None, good[1].tolist(), "x")]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(900 + i, v, "x") for i, v in enumerate(odd)], "vec_id long, embedding array<float>, x string")
    found = whitening.whiten(table.repartition(3), 4).toPandas()
    x = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v, _ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array(x) - np.array([s / n for s in sums])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    for k in range(4):
        own = found[found.component == k + 1].set_index("vec_id")
        expected = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(expected[5] * own.whitened[5])
        assert np.isclose(own.explained.iloc[0], values[-1 - k] / values.sum(), rtol=1e-9)
        for i in range(1, 500):
            assert np.isclose(own.whitened[i] * sign, expected[i], atol=1e-9)
            assert own.deviation[i] == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))


def test_tables_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    assert whitening.whiten(one).count() == 0
    assert whitening.whiten(one.where("false")).count() == 0
