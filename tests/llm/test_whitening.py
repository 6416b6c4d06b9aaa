"""Whitening against exact arithmetic and known eigenvectors, on random vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bookdepth.llm import whitening

BAD = [None, [], [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11]


def frame(spark, x):
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(x)] + [(9000 + i, v, 1, 2) for i, v in enumerate(BAD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int, component int")


@pytest.mark.parametrize("gaps", [[3, 2, 1, 0.5], [3, 3 * (1 - 1e-9), 3 * (1 - 2e-9), 1], [1, 1, 1, 0], [1e-12, 1e-13, 5, 5 * (1 - 1e-6)], [0, 0, 0, 0]])
def test_eigenvectors_are_right_to_double_precision(gaps):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (3 * np.eye(4) - turn.T @ turn) / 2
    matrix = (turn * np.array(gaps, np.longdouble)) @ turn.T
    value, vector = whitening.eigenvectors(matrix)
    size = max(*gaps, 1e-300)
    assert np.allclose(value.astype(float) / size, np.array(sorted(gaps, reverse=True)) / size, atol=1e-15, rtol=0)
    assert np.abs(vector.T @ vector - np.eye(4)).max() < 1e-16
    assert np.abs(vector.T @ matrix @ vector - np.diag(value)).max() <= 1e-17 * size
    order = np.argsort(-np.array(gaps), kind="stable")
    for i, value in enumerate(gaps):
        if min(abs(value - g) for j, g in enumerate(gaps) if j != i) > 1e-10 * size:
            assert abs(abs(turn[:, i] @ vector[:, list(order).index(i)]) - 1) < 1e-15


def test_whitened_vectors(spark):
    rnd = np.random.default_rng(5)
    x = (rnd.normal(size=(700, 12)) @ rnd.normal(size=(12, 12)) + 3).astype(np.float32)
    x[600:] = x[:100]
    vectors = frame(spark, x)
    fitted = whitening.fit(vectors)
    rows = whitening.whiten(vectors, fitted).collect()
    assert len(rows) == 700 * 8 and {r.n for r in rows} == {700}
    whole = [[math.floor(1024 * float(v)) + 100_000 for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    white = np.zeros((700, 8))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == sum((700 * v - s) ** 2 for v, s in zip(whole[r.vec_id], sums))
    far = np.array(whole) - np.array(sums) / 700
    value, vector = np.linalg.eigh(far.T @ far / 700)
    expected = far @ vector[:, ::-1][:, :8] / np.sqrt(value[::-1][:8])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose([r.explained for r in rows if r.vec_id == 0], value[::-1][:8] / value.sum())
    assert np.abs(white.T @ white / 700 - np.eye(8)).max() < 1e-9
    assert whitening.identity_error(vectors, fitted) < 1e-9


def test_equal_vectors_few_dimensions_and_empty_tables(spark):
    same = frame(spark, np.ones((5, 12), np.float32))
    fitted = whitening.fit(same)
    rows = whitening.whiten(same, fitted).collect()
    assert len(rows) == 40 and all(r.whitened is None and r.deviation == 0 for r in rows)
    assert whitening.identity_error(same, fitted) == 0
    few = spark.createDataFrame([(i, [float(i), float(i % 3)]) for i in range(9)], "vec_id long, embedding array<double>")
    assert whitening.whiten(few, whitening.fit(few)).count() == 18
    assert whitening.fit(same.limit(0)) is None and whitening.whiten(same, None).count() == 0


def test_deviations_beyond_64_bits():
    far = whitening.Whitening(10**6, np.array([0, 0]), np.eye(2), np.ones(2), np.ones(2, bool))
    assert far.deviation(np.array([[3 * 10**6, 1], [0, 2]])) == [9 * 10**24 + 10**12, 4 * 10**12]
