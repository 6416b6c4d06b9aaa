"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to eight dimensions at random, several times over,
and rounded to the E8 lattice, whose cells are nearly round. A vector enters
the cell it falls into and the nearest cells around it; vectors that share a
cell are compared exactly. Cells of one member are dropped before any vector
moves, and a cell with many members is dealt to many tasks in square tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read_table, runs
from bookdepth.llm.components import connected_components, merge_labels

COSINE = 0.98
TABLES = 6
PROBES = 3
#: Size of a lattice cell at 64 dimensions. A projected unit vector shortens with the root of their number, and cells do too.
CELL = 0.22
TILE = 2048


def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    found = []
    for (i, j), signs in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        row = np.zeros(8)
        row[[i, j]] = signs
        found.append(row)
    return np.array(found + [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0])


ROOTS = _roots()


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: whole numbers, or all halves, with an even sum."""
    best = None
    for shift in (0.0, 0.5):
        near = np.rint(x - shift)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        off = (x - shift - near)[odd]
        worst = np.abs(off).argmax(axis=1)
        near[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
        near += shift
        far = ((x - near) ** 2).sum(axis=1)
        best = (near, far) if best is None else (np.where((far < best[1])[:, None], near, best[0]), np.minimum(far, best[1]))
    return best[0]


def cells(unit: np.ndarray, tables: int = TABLES, probes: int = PROBES, cell: float = CELL) -> np.ndarray:
    """Hashes of the cells that each unit vector enters, over all tables."""
    cell *= np.sqrt(64 / unit.shape[1])
    mix = np.random.default_rng(8).integers(1, 2**63, (tables, 8), dtype=np.uint64) | np.uint64(1)
    found = []
    for t in range(tables):
        turn = np.linalg.qr(np.random.default_rng(100 + t).normal(size=(unit.shape[1], min(8, unit.shape[1]))))[0]
        x = np.zeros((len(unit), 8))
        x[:, : turn.shape[1]] = unit @ turn / cell
        home = nearest_e8(x)
        off = x - home
        around = np.argsort(1 - off @ ROOTS.T, axis=1, kind="stable")[:, : probes - 1]
        for point in (home, *(home + ROOTS[around[:, p]] for p in range(probes - 1))):
            found.append(((2 * point).astype(np.int64).astype(np.uint64) * mix[t]).sum(axis=1) ^ np.uint64(t))
    return np.stack(found, axis=1).view(np.int64)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("embedding").to_pylist()
        for size in sorted({len(r) for r in rows}):
            at = np.array([i for i, r in enumerate(rows) if len(r) == size])
            x = np.array([rows[i] for i in at], np.float64)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            keys = cells(unit) ^ batch.column("label_hash").to_numpy()[at, None] ^ size
            node = batch.column("node").to_numpy()[at]
            columns = [pa.array(node), pa.array([k.tobytes() for k in keys], pa.binary()), pa.array([u.tobytes() for u in unit], pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("members").take(pa.array(at))], ["node", "keys", "unit", "cells", "members"])


def _links_in(node, keys, unit, members, left, right, cell, least) -> Iterator[tuple[int, int | None, int]]:
    """Links between two parts of a cell: (node, linked node or None, linked vectors).

    A pair that shares several cells counts in the one with the smallest hash.
    """
    label, links = np.arange(len(node)), np.zeros(len(node), np.int64)
    for i in range(0, len(left), 256):
        rows = left[i : i + 256]
        a, b = np.nonzero(unit[rows] @ unit[right].T >= least)
        a, b = rows[a], right[b]
        if left is right:
            a, b = a[a < b], b[a < b]
        for k in range(0, len(a), 1 << 15):
            x, y = a[k : k + (1 << 15)], b[k : k + (1 << 15)]
            shared = ((keys[x][:, :, None] == keys[y][:, None, :]) & (keys[x] < cell)[:, :, None]).any(axis=(1, 2))
            x, y = x[~shared], y[~shared]
            np.add.at(links, x, members[y])
            np.add.at(links, y, members[x])
            merge_labels(label, x, y)
    for i in np.flatnonzero(links):
        yield int(node[i]), int(node[label[i]]) if label[i] != i else None, int(links[i])


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        cell, i, j, part, node, members = (table.column(c).to_numpy() for c in ("cell", "i", "j", "part", "node", "members"))
        keys = np.stack([np.frombuffer(k, np.int64) for k in table.column("keys").to_pylist()])
        units, found = table.column("unit").to_pylist(), []
        order = np.lexsort((j, i, cell))
        starts, _ = runs(np.stack([cell, i, j], axis=1)[order].view("i8,i8,i8").ravel())
        for rows in np.split(order, starts[1:]):
            if len(rows) > 1 and len({len(units[r]) for r in rows}) == 1:
                unit, here = np.stack([np.frombuffer(units[r], np.float64) for r in rows]), part[rows]
                left, right = np.flatnonzero(here == i[rows[0]]), np.flatnonzero(here == j[rows[0]])
                right = left if i[rows[0]] == j[rows[0]] else right
                found += _links_in(node[rows], keys[rows], unit, members[rows], left, right, cell[rows[0]], least)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)], ["node", "other", "links"])

    return run


def vector_links(distinct: DataFrame, least: float = COSINE) -> DataFrame:
    """(node, other, links) between distinct vectors: the others connect, the links add up."""
    entries = distinct.mapInArrow(_entries, "node long, keys binary, unit binary, cells array<long>, members long").checkpoint()
    crowd = entries.select(F.explode("cells").alias("cell")).groupBy("cell").count().where("count > 1")
    crowd = crowd.select("cell", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    there = entries.select("node", F.explode("cells").alias("cell")).join(crowd, "cell")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("long")
    there = there.select("node", "cell", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    there = there.withColumn("i", F.least("part", "with").cast("long")).withColumn("j", F.greatest("part", "with").cast("long"))
    rows = there.join(entries.drop("cells"), "node").repartition("cell", "i", "j")
    return rows.select("cell", "i", "j", "part", "node", "members", "keys", "unit").mapInArrow(_compare(least), "node long, other long, links long")


def near_duplicate_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """Links of every vector to others of its label with a cosine of at least ``least``.

    Takes vec_id, embedding and label; returns vec_id, n_links, component_id
    (smallest vec_id over links) and kept (true for that one). Vectors that are
    null, empty, zero or hold a null or non-finite component, and those without
    label, link with nothing and stand alone. Equal vectors of a label are
    compared once and linked with each other. Other columns are unused.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    rows = rows.withColumn("node", F.when(F.coalesce(sound, F.lit(False)) & F.col("label").isNotNull(), F.xxhash64("label", "embedding")))
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.any_value("embedding").alias("embedding"), F.xxhash64(F.any_value("label")).alias("label_hash"), F.count("*").alias("members"), F.min("vec_id").alias("first_id")
    ).checkpoint()
    found = vector_links(distinct, least).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.where("other is not null"), "node", "other")
    known = distinct.select("node", "members", "first_id").join(links, "node", "left").join(parts, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node")).withColumn("n_links", F.col("members") - 1 + F.coalesce("links", F.lit(0)))
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = known.join(names, "component").select("node", "n_links", "component_id")
    own = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.coalesce(own == F.col("vec_id"), F.lit(False)).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
