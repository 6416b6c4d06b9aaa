"""Approximate nearest neighbours on one graph built by NN-descent.

A node of the graph is a distinct vector with links to the nearest others known
so far. The first links come from lists of all nodes sorted by the signs of
random projections, in which near vectors often stand side by side. Then the
graph improves in rounds: every node sends its vector along its links, so that
neighbours of one node meet there, are compared, and learn of each other. It
ends when a round changes almost nothing.

A query is a node too and starts from its own links. In each step it is sent to
the best nodes found so far that it has not visited, and compared with all that
link to them, until none of its ``BEAM`` best is left to visit.

Vectors move through Spark's shuffles along links only. How many nodes link to
one is bounded by the number of dimensions, not by the size of the table, and
equal vectors are one node, so neither step meets unbounded groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.llm.common import read_table, runs, task_count

LINKS = 32
ROUNDS = 12
BEAM = 224
#: Sorted lists that give the first links, and how many nodes are compared at once in them.
LISTS, BLOCK = 4, 256
#: How many others a node learns of at most where it meets them.
TOLD = 12
#: Queries that are sent to one node together.
TOGETHER = 2048
SPREAD = 12
#: A link as it is packed: the other node, how near it is, and whether it was followed before.
LINK = np.dtype([("node", "<i8"), ("near", "<f4"), ("seen", "?")])
#: A node with its direction as half-precision numbers, its length and its packed links.
STATE = "node long, vector binary, length float, links binary, open int"
MESSAGE = "place long, node long, fresh boolean, worst float, length float, vector binary"
FOUND = "node long, links binary"


def _packed(column: pa.Array, kind: np.dtype | type) -> tuple[np.ndarray, np.ndarray]:
    """Values packed in a binary column, and the row of each."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
    values = np.frombuffer(data, np.uint8)[at[0] : at[-1]].view(kind) if at[-1] > at[0] else np.zeros(0, kind)
    return values, np.repeat(np.arange(len(column)), np.diff(at) // np.dtype(kind).itemsize)


def _pack(links: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """A binary column with the links of each row; they come in row order."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32) * LINK.itemsize
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(links.tobytes())])


def _vectors(column: pa.Array) -> np.ndarray:
    return _packed(column, np.float16)[0].reshape(len(column), -1).astype(np.float32)


def best_links(links: np.ndarray, row: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``most`` distinct links of each row, nearest first; a link counts as followed if any copy does."""
    order = np.lexsort((links["node"], row))
    links, row = links[order], row[order]
    if not len(links):
        return links, row
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (links["node"][1:] != links["node"][:-1])])
    near, seen = np.maximum.reduceat(links["near"], first), np.logical_or.reduceat(links["seen"], first)
    links, row = links[first], row[first]
    links["near"], links["seen"] = near, seen
    order = np.lexsort((links["node"], -near, row))
    starts, of = runs(row[order])
    order = order[np.arange(len(order)) - starts[of] < most]
    return links[order], row[order]


def compare(x: np.ndarray, nodes: np.ndarray, fresh: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, j) of the nodes that met for which j is nearer to i than its worst link; two that met before are left out."""
    near = x @ x.T
    better = (near > worst[:, None]) & (fresh[:, None] | fresh[None, :]) & (nodes[:, None] != nodes[None, :])
    if len(x) > TOLD:
        near[~better] = -np.inf
        better &= near >= -np.partition(-near, TOLD - 1, axis=1)[:, TOLD - 1 : TOLD]
    i, j = np.nonzero(better)
    return i, j, near[i, j]


def meetings(by_place: bool):
    """Compares nodes that came to one place, or that stand in one block of a sorted list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            place, nodes, fresh, worst = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("place", "node", "fresh", "worst"))
            x = _vectors(batch.column("vector"))
            starts = runs(place)[0] if by_place else np.zeros(1, np.int64)
            found = []
            for a, b in zip(starts, [*starts[1:], len(place)]):
                for a in range(a, b, BLOCK):
                    part = slice(a, min(a + BLOCK, b))
                    if fresh[part].any():
                        i, j, near = compare(x[part], nodes[part], fresh[part], worst[part])
                        found.append((i + a, nodes[j + a], near))
            if found:
                i, other, near = map(np.concatenate, zip(*found))
                links = np.zeros(len(i), LINK)
                links["node"], links["near"] = other, near
                some, row = np.unique(i, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), _pack(links, row, len(some))], ["node", "links"])

    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of every node in the sorted lists: the signs of 32 random projections."""
    for batch in batches:
        x = _vectors(batch.column("vector"))
        if not len(x):
            continue
        for number in range(LISTS):
            signs = x @ np.random.default_rng(number).normal(size=(x.shape[1], 32)) > 0
            place = (signs @ (1 << np.arange(32))) | number << 32
            yield _messages(batch, np.arange(len(x)), place, np.ones(len(x), bool), np.full(len(x), -np.inf))


def _messages(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray, fresh: np.ndarray, worst: np.ndarray) -> pa.RecordBatch:
    node, length, vector = (batch.column(c).take(pa.array(row)) for c in ("node", "length", "vector"))
    columns = [pa.array(place, pa.int64()), node, pa.array(fresh), pa.array(worst.astype(np.float32)), length, vector]
    return pa.RecordBatch.from_arrays(columns, ["place", "node", "fresh", "worst", "length", "vector"])


def sent(states: DataFrame, most: int, visits: bool = False) -> DataFrame:
    """Every node's vector at each node that it links to, and at itself; for ``visits``, only where it has not been."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                links, row = _packed(batch.column("links"), LINK)
                worst = np.full(len(batch), -np.inf, np.float32)
                full = np.bincount(row, minlength=len(batch)) >= most
                np.minimum.at(low := np.full(len(batch), np.inf, np.float32), row, links["near"])
                worst[full] = low[full]
                place, fresh = links["node"], ~links["seen"]
                if visits:
                    place, row, fresh = place[fresh], row[fresh], fresh[fresh]
                else:
                    place, row = np.r_[place, batch.column("node").to_numpy()], np.r_[row, np.arange(len(batch))]
                    fresh = np.r_[fresh, np.zeros(len(batch), bool)]
                yield _messages(batch, row, place, fresh, worst[row])

    return states.mapInArrow(run, MESSAGE)


def with_links(states: DataFrame, found: DataFrame, most: int) -> DataFrame:
    """The states with the best of their links and those found. What they had before counts as followed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lists")
            of = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
            parts = lists.flatten()
            links, part = _packed(parts.field("links"), LINK)
            links = links.copy()
            links["seen"] = parts.field("old").to_numpy(zero_copy_only=False)[part]
            links, row = best_links(links, of[part], most)
            open_ = np.bincount(row[~links["seen"]], minlength=len(batch))
            columns = [*(batch.column(c) for c in ("node", "vector", "length")), _pack(links, row, len(batch)), pa.array(open_, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "vector", "length", "links", "open"])

    rows = states.select("node", "vector", "length", "links", F.lit(True).alias("old"))
    rows = rows.unionByName(found.select("node", "links", F.lit(False).alias("old")), allowMissingColumns=True)
    rows = rows.groupBy("node").agg(F.max("vector").alias("vector"), F.max("length").alias("length"), F.collect_list(F.struct("old", "links")).alias("lists"))
    return rows.mapInArrow(run, STATE).checkpoint()


def build_graph(nodes: DataFrame, rounds: int = ROUNDS, settled: float = 0.1) -> DataFrame:
    """The nearest ``LINKS`` others by angle of each (node, vector, length)."""
    states = nodes.select("node", "vector", "length", F.lit(b"").alias("links"))
    lists = nodes.mapInArrow(_listed, MESSAGE)
    lists = lists.repartitionByRange("place", "node").sortWithinPartitions("place", "node")
    states = with_links(states, lists.mapInArrow(meetings(by_place=False), FOUND), LINKS)
    for _ in range(rounds):
        met = sent(states, LINKS).repartition("place").sortWithinPartitions("place").mapInArrow(meetings(by_place=True), FOUND)
        states = with_links(states, met, LINKS)
        if (states.agg(F.avg("open")).first()[0] or 0) < settled * LINKS:
            break
    return states


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the queries sent to a node with all nodes that link to it."""
    for batch in batches:
        for asked, linked in zip(batch.column("asked"), batch.column("linked")):
            asked, linked = asked.values, linked.values
            near = _vectors(asked.field("vector")) @ _vectors(linked.field("vector")).T * linked.field("length").to_numpy()
            row, other = np.nonzero(near > asked.field("worst").to_numpy()[:, None])
            links = np.zeros(len(row), LINK)
            links["node"], links["near"] = linked.field("node").to_numpy()[other], near[row, other]
            yield pa.RecordBatch.from_arrays([asked.field("node"), _pack(links, row, len(asked))], ["node", "links"])


def search(graph: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query, node, near) of the best ``beam`` nodes found for each node in ``queries``, by inner product with its direction.

    Who links to whom is dealt out by node once and kept so: steps move only queries and what they find.
    """

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, row = _packed(batch.column("links"), LINK)
            links = links.copy()
            links["near"], links["seen"] = -np.inf, False
            yield batch.set_column(batch.schema.get_field_index("links"), "links", _pack(links, row, len(batch)))

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, row = _packed(batch.column("links"), LINK)
            columns = [batch.column("node").take(pa.array(row)), pa.array(links["node"].copy()), pa.array(links["near"].astype(np.float64))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "node", "near"])

    tasks = task_count(graph.sparkSession)
    linked = sent(graph, LINKS).repartition(tasks, "place").groupBy("place").agg(F.collect_list(F.struct("node", "length", "vector")).alias("linked")).persist()
    states = graph.join(queries, "node", "left_semi").mapInArrow(start, STATE).checkpoint()
    groups = F.pmod(F.xxhash64("node"), F.lit(-(-states.count() // TOGETHER) or 1))
    while True:
        asked = sent(states, beam, visits=True).repartition(tasks, "place").groupBy("place", groups.alias("group")).agg(F.collect_list(F.struct("node", "worst", "vector")).alias("asked"))
        states = with_links(states, asked.join(linked, "place").select("asked", "linked").mapInArrow(_visit, FOUND), beam)
        if not states.agg(F.sum("open")).first()[0]:
            linked.unpersist()
            return states.mapInArrow(result, "query long, node long, near double")


def _directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [v.values.to_numpy() for v in batch.column("embedding")]
        largest = [np.abs(v).max() for v in vectors]
        lengths = [np.linalg.norm(v / m) * m for v, m in zip(vectors, largest)]
        packed = [(v / m / np.linalg.norm(v / m)).astype(np.float16).tobytes() for v, m in zip(vectors, largest)]
        columns = [batch.column("node"), pa.array(packed, pa.binary()), pa.array(np.array(lengths).clip(max=1e38), pa.float32())]
        yield pa.RecordBatch.from_arrays(columns, ["node", "vector", "length"])


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, top: int = 20) -> DataFrame:
    """The ``top`` vectors with the largest inner product found for each query.

    Takes vec_id and embedding; returns query_id, rank (from 1), vec_id and
    score, nearest first, ties by vec_id. The score is exact; which vectors are
    found is approximate. Equal vectors are one node of the graph and answer
    together. Vectors without id, null, zero, with a null or non-finite
    component, or of another length than most take no part; a row given twice
    counts once.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull() & sound)
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (usual["n"] if usual else 0)).withColumn("node", F.xxhash64("embedding"))
    distinct = rows.groupBy("node").agg(F.any_value("embedding").alias("embedding")).checkpoint()
    ids = rows.select("node", "vec_id").distinct()
    asked = ids.where(is_query)
    graph = build_graph(distinct.mapInArrow(_directions, "node long, vector binary, length float"))
    found = search(graph, asked.select("node").distinct(), max(BEAM, 3 * top))

    best = lambda by, *order: F.row_number().over(Window.partitionBy(*by).orderBy(*order)) <= top + 1
    found = found.withColumn("keep", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "node"))).where(F.col("keep") <= 2 * top)
    # Only the smallest ids of equal vectors can answer; they are cut down in two steps so that no group meets in one task.
    first = ids.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD))).withColumn("keep", best(["node", "salt"], "vec_id")).where("keep")
    first = first.withColumn("keep", best(["node"], "vec_id")).where("keep").select("node", "vec_id")
    score = F.aggregate(F.zip_with("embedding", "asked", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    exact = found.join(distinct, "node").join(distinct.select(F.col("node").alias("query"), F.col("embedding").alias("asked")), "query")
    answers = exact.select("query", "node", score.alias("score")).join(first, "node").withColumn("keep", best(["query"], F.desc("score"), "vec_id")).where("keep")
    answers = answers.groupBy(F.col("query").alias("node")).agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("answers"))
    others = F.slice(F.filter("answers", lambda a: a["vec_id"] != F.col("query_id")), 1, top)
    result = asked.withColumnRenamed("vec_id", "query_id").join(answers, "node").select("query_id", F.posexplode(others).alias("rank", "of"))
    return result.select("query_id", (F.col("rank") + 1).alias("rank"), "of.vec_id", (-F.col("of.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
