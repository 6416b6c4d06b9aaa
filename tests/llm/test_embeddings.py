"""Embedding operators against exact comparison, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookdepth.llm import neighbours, vectors
from bookdepth.llm.components import connected_components, merge_labels

SCHEMA = "vec_id long, embedding array<float>, label int, node string, cell int"
BAD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]


@pytest.fixture(scope="module")
def sample():
    """1,500 vectors: loose ones, groups of near copies on both sides of the limit, and equal ones."""
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(1500, 16))
    x[300:900] = x[rnd.integers(0, 5, 600)] + rnd.normal(size=(600, 16)) * 0.13
    x[900:1100] = x[7]
    return x.astype(np.float32), rnd.integers(0, 2, 1500)


def frame(spark, x, label):
    rows = [(i, v.tolist(), int(k), "x", 1) for i, (v, k) in enumerate(zip(x, label))]
    odd = [(5000 + i, v, 1, "x", 1) for i, v in enumerate(BAD)] + [(6000, x[7].tolist(), None, "x", 1)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_near_duplicate_vectors(spark, sample):
    x, label = sample
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    merge_labels(group, *np.nonzero(linked))
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(frame(spark, x, label)).collect()}
    assert len(found) == len(x) + len(BAD) + 1
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(x)))
    assert sum(found[i].n_links for i in range(len(x))) >= 0.995 * linked.sum()
    assert np.mean([found[i].component_id == group[i] for i in range(len(x))]) > 0.99
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in [*range(5000, 5000 + len(BAD)), 6000])


@pytest.mark.parametrize("dimensions", [64, 256, 768])
def test_cells_stay_small_and_hold_near_copies_together(dimensions):
    rnd = np.random.default_rng(4)
    unit = rnd.normal(size=(3000, dimensions))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    off = rnd.normal(size=unit.shape)
    off -= (off * unit).sum(axis=1, keepdims=True) * unit
    near = 0.98 * unit + np.sqrt(1 - 0.98**2) * off / np.linalg.norm(off, axis=1, keepdims=True)
    a, b = vectors.cells(unit), vectors.cells(near)
    assert np.unique(a, return_counts=True)[1].max() < 0.08 * len(unit)
    assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.99


def test_nearest_e8_points():
    x = np.random.default_rng(3).normal(size=(200, 8)) * 2
    near = vectors.nearest_e8(x)
    assert np.allclose(near.sum(axis=1) % 2, 0)
    gap = ((x - near) ** 2).sum(axis=1)
    assert all((gap <= ((x - near - root) ** 2).sum(axis=1) + 1e-9).all() for root in vectors.ROOTS)


def test_nearest_neighbours(spark, sample):
    x, label = sample
    docs = frame(spark, x, label)
    found = neighbours.nearest_neighbours(docs.where("label is not null"), F.col("vec_id") % 20 == 0).collect()
    products = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(products, -np.inf)
    hits = 0
    for q in range(0, len(x), 20):
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        assert np.allclose([r.score for r in rows], [products[q, r.vec_id] for r in rows])
        hits += len({r.vec_id for r in rows} & set(np.lexsort((np.arange(len(x)), -products[q]))[:20].tolist()))
    assert hits >= 0.95 * 20 * len(range(0, len(x), 20))
    few = docs.where("vec_id < 5 or vec_id >= 5000 and label is not null")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 4
    assert neighbours.nearest_neighbours(docs.limit(0), F.col("vec_id") == 0).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 60)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 60)}
