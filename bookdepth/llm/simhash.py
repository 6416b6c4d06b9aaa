"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is 64 bits; two documents are near-duplicates when theirs differ
in at most ``radius`` bits. Distinct fingerprints are sorted by their numbers
of set bits (in all, and in each 16-bit quarter) and cut into tiles of at most
``TILE``. Two fingerprints within the radius also differ by at most the radius
in those counts, so only tile pairs whose count ranges come that close are
compared; each such pair is compared in full with exclusive-or and bit counts.
A tile pair hands on a spanning forest of its links, not the links, so a group
of thousands of near copies costs thousands of rows, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import read_table
from bookdepth.llm.components import connected_components, merge_labels

TILE = 4096
SEED = 42
QUARTERS = range(4)


def fingerprint(text: str | bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; zero without words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer words than ``shingle`` is one shingle.
    """
    data = text.encode() if isinstance(text, str) else text or b""
    words = data.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _text_hash("text").alias("text_hash"))
    return docs.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def _text_hash(text: str) -> F.Column:
    return F.xxhash64(F.col(text).cast("string"))


def _counts() -> list[F.Column]:
    quarter = lambda i: F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))).alias(f"q{i}")
    return [F.bit_count("fingerprint").alias("ones"), *(quarter(i) for i in QUARTERS)]


def _tiles(prints: DataFrame) -> DataFrame:
    """Packs distinct fingerprints, sorted by bit counts, into rows of at most TILE."""
    counts = ["ones", *(f"q{i}" for i in QUARTERS)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("fingerprint", *counts)]
            for i in range(0, len(columns[0]), TILE):
                part = [c[i : i + TILE] for c in columns]
                row = {"tile": int(part[0][0]), "prints": part[0].tobytes()}
                row |= {f"{c}_{end}": int(f(v)) for c, v in zip(counts, part[1:]) for end, f in (("lo", np.min), ("hi", np.max))}
                yield pa.RecordBatch.from_pylist([row], schema)

    ranges = [f"{c}_{end}" for c in counts for end in ("lo", "hi")]
    schema = pa.schema([("tile", pa.int64()), ("prints", pa.binary()), *((r, pa.int32()) for r in ranges)])
    spread = prints.select("fingerprint", *_counts()).repartitionByRange(*counts, "fingerprint").sortWithinPartitions(*counts, "fingerprint")
    return spread.mapInArrow(pack, "tile long, prints binary, " + ", ".join(f"{r} int" for r in ranges))


def _near_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Pairs of tiles (a <= b) whose bit counts leave room for a link."""
    ends = [c for c in tiles.columns if c != "prints"]
    left = tiles.select(*(F.col(c).alias(f"a_{c}") for c in ends), F.explode(F.sequence("ones_lo", "ones_hi")).alias("ones"))
    right = tiles.select(*(F.col(c).alias(f"b_{c}") for c in ends), F.explode(F.sequence(F.col("ones_lo") - radius, F.col("ones_hi") + radius)).alias("ones"))
    gap = lambda c: F.greatest(F.lit(0), F.col(f"a_{c}_lo") - F.col(f"b_{c}_hi"), F.col(f"b_{c}_lo") - F.col(f"a_{c}_hi"))
    apart = sum((gap(f"q{i}") for i in QUARTERS), F.lit(0))
    pairs = left.join(right, "ones").where((F.col("a_tile") <= F.col("b_tile")) & (apart <= radius))
    return pairs.select("a_tile", "b_tile").distinct()


def compare_tiles(x: np.ndarray, y: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all links between two tiles, as pairs of fingerprints."""
    both, label = np.concatenate([x, y]), np.arange(len(x) + len(y))
    for i in range(0, len(x), 256):
        a, b = np.nonzero(np.bitwise_count(x[i : i + 256, None] ^ y[None, :]) <= radius)
        merge_labels(label, a + i, b + len(x))
    return both[label], both


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y in zip(batch.column("x"), batch.column("y")):
                a, b = compare_tiles(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), radius)
                keep = a != b
                yield pa.RecordBatch.from_arrays([pa.array(v[keep].view(np.int64)) for v in (a, b)], ["a", "b"])

    tiles = _tiles(prints.select("fingerprint").distinct()).checkpoint()
    pairs = _near_tiles(tiles, radius)
    x = tiles.select(F.col("tile").alias("a_tile"), F.col("prints").alias("x"))
    y = tiles.select(F.col("tile").alias("b_tile"), F.col("prints").alias("y"))
    return pairs.join(x, "a_tile").join(y, "b_tile").select("x", "y").mapInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Fingerprints of all documents with their component, and the smallest doc_id in it as component_id."""
    prints = with_fingerprints(docs, shingle).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(fingerprint_links(firsts, radius)).withColumnRenamed("node", "fingerprint")
    groups = firsts.join(parts, "fingerprint", "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(names, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The group of near-duplicates of every document.

    Returns doc_id, fingerprint (16 lower-case hexadecimal digits) and
    component_id, the smallest doc_id that can be reached over links, the
    document itself included. Null, empty and blank texts have fingerprint
    zero and link like any other. Repeated rows come back as often as they
    were given; rows without doc_id belong to groups but never name one (a
    group of only such rows has a null component_id). Other columns are unused.
    """
    return _grouped(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest doc_id. Of rows in the group that repeat
    this doc_id, the one with the smallest text hash stays. Different texts with
    one doc_id are in groups of their own, and each group keeps its document.
    Rows without doc_id can't be told apart and all stay.
    """
    firsts = _grouped(docs, shingle, radius).where("doc_id = component_id")
    kept = firsts.groupBy("component").agg(F.min("doc_id").alias("kept_id"), F.min("text_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("doc"))
    known = rows.join(kept, (F.col("doc.doc_id") == F.col("kept_id")) & (_text_hash("doc.text") == F.col("kept_hash")), "left_semi")
    single = known.groupBy("doc.doc_id", _text_hash("doc.text")).agg(F.any_value("doc").alias("doc"))
    return single.select("doc.*").unionByName(rows.where("doc.doc_id is null").select("doc.*"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
