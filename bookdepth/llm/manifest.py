"""A Merkle manifest of documents: one root for the whole table and a proof for every row.

Each source has a tree over its documents in the order of their ids, and the
roots of the sources form a tree of their own. Trees grow by appending: a node
is held with its *witness*, the siblings needed to get from it to the root. A
new node leaves partial witnesses on the open subtrees at the right edge, and
every sibling completed later extends them. A large source is cut into blocks
aligned with its subtrees, which tasks grow apart from each other; the roots of
the blocks are then appended like any other nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.llm.common import read_table

ARITY = 3
BLOCK_LEVELS = 7
SIZE = 32  # bytes of a digest
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROVED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest_of(nodes: bytes) -> bytes:
    """SHA-256 over digests written as hex text."""
    return hashlib.sha256(nodes.hex().encode()).digest()


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and the value, or a dash if null."""
    text = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256))


class GrowingTree:
    """Appends nodes and keeps the witness of each, in memory for one block only."""

    def __init__(self, arity: int = ARITY):
        self.arity, self.witnesses = arity, []
        #: Per level, the subtrees waiting for siblings: digest and first node under it.
        self.open: list[list[tuple[bytes, int]]] = [[]]

    def append(self, node: bytes) -> None:
        self.witnesses.append(b"")
        self._complete(0, node, len(self.witnesses) - 1)

    def _complete(self, level: int, digest: bytes, first: int) -> None:
        """A subtree is complete: it and its earlier siblings enter each other's witnesses."""
        run, witnesses = self.open[level], self.witnesses
        if run:
            for k in range(run[0][1], first):
                witnesses[k] += digest
            earlier = b"".join(d for d, _ in run)
            for k in range(first, len(witnesses)):
                witnesses[k] += earlier
        run.append((digest, first))
        if len(run) == self.arity:
            self._join(level)

    def _join(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        if level + 1 == len(self.open):
            self.open.append([])
        self._complete(level + 1, digest_of(b"".join(d for d, _ in run)), run[0][1])

    def close(self, levels: int = 0) -> bytes:
        """Joins what is left, up to a single node and at least ``levels`` high, and returns that node."""
        level = 0
        while level < levels or level + 1 < len(self.open) or len(self.open[level]) > 1:
            if self.open[level]:
                self._join(level)
            level += 1
        return self.open[level][0][0]


def fold(digest: bytes, at: int, n: int, witness: bytes, arity: int = ARITY) -> tuple[bytes, bytes]:
    """The root that node ``at`` of ``n`` leads to with its witness, and what is left of the witness."""
    while n > 1:
        place, run = at % arity, min(arity, n - at + at % arity)
        end = SIZE * (run - 1)
        digest = digest_of(witness[: SIZE * place] + digest + witness[SIZE * place : end])
        at, n, witness = at // arity, -(-n // arity), witness[end:]
    return digest, witness


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, a node's place in its ``tree`` from 0, and ``n``, the nodes of the tree.

    Nodes are sorted over all tasks; each task's share of a tree is counted and
    the counts added up, so no tree has to fit one task.
    """
    placed = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = placed.withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.shiftright("place", 33)).checkpoint()
    whole = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("size").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    shares = shares.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("n"))
    return placed.join(shares, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def grow(nodes: DataFrame, levels: int = BLOCK_LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Grows all trees by blocks of ``ARITY ** levels`` nodes.

    ``nodes`` has tree, at, n, digest and any further columns. Returns a table
    for each round of blocks, with every node's ``witness`` inside its
    ``block``, and the root of every tree.
    """
    size = ARITY**levels

    def grow_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree = GrowingTree()
        for digest in table.column("digest").to_pylist():
            tree.append(digest)
        top = tree.close(levels if table.column("n")[0].as_py() > size else 0)
        return table.append_column("witness", pa.array(tree.witnesses, pa.binary())).append_column("top", pa.array([top] * len(table), pa.binary()))

    rounds = []
    while True:
        blocks = nodes.withColumn("block", F.floor(F.col("at") / size))
        schema = ", ".join(f"{name} {kind}" for name, kind in blocks.dtypes) + ", witness binary, top binary"
        rounds.append(blocks.groupBy("tree", "block").applyInArrow(grow_block, schema).checkpoint())
        firsts = rounds[-1].where(F.col("at") % size == 0)
        nodes = firsts.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), F.col("top").alias("digest"))
        if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
            return rounds, nodes


def extended(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Extends the nodes' witnesses by those of the blocks above them, and hands down the other columns of ``above``."""
    for nodes in reversed(rounds):
        nodes = nodes.drop("top") if nodes is rounds[0] else nodes.select("tree", "block", "at", "witness")
        above = above.withColumnsRenamed({"at": "block", "witness": "later"})
        above = nodes.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "later")).drop("block", "later")
    return above


def manifest(docs: DataFrame, suspect: Column | None = None) -> DataFrame:
    """Leaf, roots and proof of every document, and whether the document still fits them.

    ``suspect`` is the text as it is now, where it may differ from the one that
    the manifest was made of. Returns doc_id, leaf, subroot (of the source),
    root, proof_sha256 (of the siblings on the way to the root), folded_root
    (what the present row leads to with them) and verified (whether that is the
    root). One row comes back for each row given: nulls are values of their own,
    documents without source come first, and rows with the same doc_id are
    ordered by their digests. Columns other than ``FIELDS`` are unused.
    """
    fields = [F.col(c) for c in FIELDS]
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    now = leaf_digest([*fields[:-1], F.col("text") if suspect is None else suspect])
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf_digest(fields).alias("digest"), now.alias("now")).checkpoint()
    rounds, subroots = grow(numbered(leaves, ["doc_id", "digest", "now"]))

    none = F.lit(b"")
    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top_rounds, root = grow(numbered(tops, ["name"]))
    root = root.select("tree", "at", none.alias("witness"), F.col("digest").alias("root"))
    sources = extended(top_rounds, root).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("witness"), F.col("digest").alias("subroot"),
        F.col("at").alias("top_at"), F.col("n").alias("top_n"), "root",
    )

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                subroot, rest = fold(r["now"], r["at"], r["n"], r["witness"])
                folded, _ = fold(subroot, r["top_at"], r["top_n"], rest)
                proof = digest_of(r["witness"])
                rows.append((r["doc_id"], *(d.hex() for d in (r["digest"], r["subroot"], r["root"], proof, folded)), folded == r["root"]))
            names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
            kinds = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return extended(rounds, sources).drop("tree").mapInArrow(prove, PROVED)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which half of them have lost their line feeds."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return manifest(read_table(spark, folder, "documents"), F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
