"""Whitened vectors against numpy's covariance of the different vectors, and exact deviations."""

import math
import random

import numpy as np
import pytest

from bankpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string, row int, weight int"


@pytest.fixture
def rows():
    rng = random.Random(5)
    made = [[rng.gauss(0, k + 1) for k in range(6)] for _ in range(200)]
    for v in made:
        v[5] = v[0] + v[1]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    return [(i, v, "x", 1, 2) for i, v in enumerate([*made, *[made[0]] * 50, *odd])]


@pytest.mark.parametrize("weight", ["one", "count"])
def test_covariance_of_the_fit_is_the_identity(spark, rows, weight):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), n_components=4, weight=weight).collect()
    grid = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v, *_ in rows[:250]])
    fitted = np.unique(grid, axis=0) if weight == "one" else grid
    assert sorted(r["row"]["vec_id"] for r in found) == list(range(250))
    values = np.linalg.eigvalsh(np.cov(fitted.T, bias=True))[::-1]
    whitened = {r["row"]["vec_id"]: r["whitened"] for r in found}
    first = {tuple(x): i for i, x in enumerate(grid.tolist())}
    own = np.array([whitened[i] for i in (first.values() if weight == "one" else whitened)])
    assert np.allclose(np.cov(own.T, bias=True), np.eye(4), atol=1e-6)
    sums, n = fitted.sum(axis=0).tolist(), len(fitted)
    for r in found:
        x = grid[r["row"]["vec_id"]].tolist()
        assert r["n"] == n and r["identity_error"] < 1e-6
        assert r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert np.allclose(r["explained"], values[:4] / values.sum(), rtol=1e-6)


def test_no_variance_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1, 2) for i in range(3)], SCHEMA)
    for row in whitening.whiten(same).collect():
        assert (row["whitened"], row["deviation"], row["n"], row["identity_error"]) == ([None, None], 0, 1, 0.0)
    assert whitening.whiten(same.limit(0)).collect() == []


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(10**9, np.array([10**15]), np.eye(1), np.ones(1), 1.0)
    assert model.deviations(np.array([[10**6], [10**6 + 2], [10**6 + 100]])) == [0, 4 * 10**18, None]
