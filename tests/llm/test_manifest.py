"""The manifest against trees built by their definition, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bookdepth.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at int, digest string"
ROWS = (
    [(i * 7 % 101, f"text {i}\nwith lines", "en", "big", i) for i in range(101)]
    + [(1000 + i, "same text", None, f"s{i % 5}", None) for i in range(12)]
    + [(2000, None, "de", None, 0), (2001, "", "", "", 1), (2002, "é\n\n", None, "é", 2), (2003, "alone", "en", None, 3)]
)


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars) -> str:
    fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in fields))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and every node's siblings on the way to it."""
    under, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for k in under[i]:
                    proofs[k] += [nodes[j] for j in run if j != i]
        nodes, under = [h(*(nodes[i] for i in r)) for r in runs], [sum((under[i] for i in r), []) for r in runs]
    return nodes[0], proofs


def expected(rows) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[3]].append((row[0], leaf(*row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([d for _, d in groups[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    return {
        i: (d, trees[s][0], root, h(*trees[s][1][k], *tops[names.index(s)]))
        for s in names for k, (i, d) in enumerate(groups[s])
    }


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_trees_and_proofs(spark, levels, monkeypatch):
    monkeypatch.setattr(manifest.grow, "__defaults__", (levels,))
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in ROWS], SCHEMA)
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    now = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found, want = manifest.manifest(docs, now).collect(), expected(ROWS)
    assert len(found) == len(ROWS)
    texts = {r[0]: r[1] for r in ROWS}
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]
        changed = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (texts[r.doc_id] or "")
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_folding_a_changed_leaf_gives_the_root_of_the_changed_tree():
    nodes = [hashlib.sha256(bytes([i])).digest() for i in range(23)]
    growing = manifest.GrowingTree()
    for node in nodes:
        growing.append(node)
    root = growing.close()
    assert root.hex() == tree([n.hex() for n in nodes])[0]
    for i in range(23):
        assert manifest.fold(nodes[i], i, 23, growing.witnesses[i]) == (root, b"")
        other = [n.hex() for n in nodes]
        other[i] = "00" * 32
        assert manifest.fold(bytes(32), i, 23, growing.witnesses[i])[0].hex() == tree(other)[0]


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", "en", "s", 1), (1, "a", "en", "s", 1), (1, "b", "en", "s", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    found = manifest.manifest(docs).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest.manifest(docs.limit(0)).count() == 0
