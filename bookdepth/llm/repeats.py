"""Removes passages that an earlier document has, by merged Burrows-Wheeler transforms.

A byte goes if a string of ``LENGTH`` bytes around it also starts in a document
with a smaller doc_id. Three steps find these strings for all bytes:

1. Every string has an anchor, the 16 bytes in it with the least hash. Strings
   with the same anchor place form a piece of text. Pieces meet by anchor; one
   that an earlier document has as a whole is settled. Any string reaches 17
   bytes or more beyond its anchor on one side, so a piece is out if no other
   document has the anchor with the 17 bytes before it, nor with those behind.
2. What is left are places where pieces differ in part, as where a copied
   passage ends. These pieces are brought together in shards, each with its
   suffixes sorted and its Burrows-Wheeler transform. The transforms are merged
   by refining their interleave: each round reads all transforms in the order
   so far and deals them out by symbol, which orders suffixes by one more byte.
   After ``LENGTH`` rounds, suffixes that were never told apart share as many
   bytes. No suffix is compared or sorted again. Where very many documents
   share a passage, its pieces are dealt to several merges; each hands on only
   the first owner of every distinct string, and these meet by string.
3. Texts lose the bytes found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm import postings
from bookdepth.llm.common import ids as id_array
from bookdepth.llm.common import read_table, runs, text_blocks

LENGTH = 50
ANCHOR = 16
REACH = (LENGTH - ANCHOR) // 2
SHARD_BYTES = 1 << 15
#: Parts of a bucket that are merged apart from each other, small enough for the processor's cache.
LANES = 32
#: Pieces that are merged at once; a lane with more is merged in parts.
PART = 3000
PLACE = np.uint64((1 << 28) - 1)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
LETTERS = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[1]
    return x ^ (x >> np.uint64(29))


def _grams(raw: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each place."""
    grams, width = LETTERS[raw], 1
    for odd in ODD[:4]:
        grams, width = grams[:-width] * odd + grams[width:], 2 * width
    return grams


def _whole(grams: np.ndarray, i: np.ndarray) -> np.ndarray:
    """Hash of the ``LENGTH`` bytes from each place in ``i``."""
    h = grams[i] * ODD[4] + grams[i + 16]
    return _mix(h * ODD[3] + grams[i + 32] * ODD[2] + grams[i + LENGTH - ANCHOR])


def anchored_pieces(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of the texts in ``raw``: (text number, start in it, length, and hashes).

    The hashes are of the anchor, the whole piece, and the anchor with what is
    before or behind it (0 if no string of the piece reaches that far). Equal
    strings have their anchor at the same place, so they are in pieces with
    equal anchors.
    """
    n = len(raw) - LENGTH + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 4
    grams = _grams(raw)
    mixed = _mix(grams)
    least = (mixed & ~PLACE) | np.arange(len(mixed), dtype=np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :]) & PLACE
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + LENGTH <= offsets[text + 1]
    first = inside.copy()
    first[1:] &= (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(first)
    last = np.flatnonzero(inside & np.r_[first[1:] | ~inside[1:], True])

    def wide(i: np.ndarray, there: np.ndarray) -> np.ndarray:
        i = np.where(there, i, 0)
        return np.where(there, _mix((grams[i] * ODD[4] + grams[i + ANCHOR]) * ODD[3] + grams[i + REACH]) | np.uint64(1 << 32), 0)

    size, anchor = last - at + LENGTH, least[at].astype(np.int64)
    before, behind = wide(anchor - REACH, at <= anchor - REACH), wide(anchor, last >= anchor - REACH)
    return text[at], at - offsets[text[at]], size, mixed[anchor], _mix(_whole(grams, at) * ODD[0] + _whole(grams, last) + size.astype(np.uint64)), before, behind


def _postings(texts: DataFrame, buckets: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, _, raw, offsets in text_blocks(batch, "text"):
                text, start, size, anchor, piece, *sides = anchored_pieces(raw, offsets)
                sides = [(s >> np.uint64(32)).astype(np.uint32) for s in sides]
                found.append((text + row, start.astype(np.uint32), size.astype(np.uint8), (anchor % np.uint64(buckets)).astype(np.int32), (anchor >> np.uint64(40)).astype(np.uint8) % LANES, piece, *sides))
            if found:
                doc, start, size, bucket, lane, piece, before, behind = map(np.concatenate, zip(*found))
                values = {"start": start, "size": size, "lane": lane, "piece": piece, "before": before, "behind": behind}
                yield postings.pack(bucket, doc, id_array(batch, "id"), batch.column("twin").to_numpy(), values)

    return texts.mapInArrow(run, postings.schema("start", "size", "lane", "piece", "before", "behind")).repartitionById(buckets, F.col("bucket"))


def _partly_shared(side: np.ndarray, piece: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True where several documents have this side of an anchor, in differing pieces."""
    order = np.argsort(side, kind="stable")
    starts, of = runs(side[order])
    spread = lambda v: np.minimum.reduceat(v[order], starts) != np.maximum.reduceat(v[order], starts)
    shared = np.empty(len(side), bool)
    shared[order] = (spread(piece) & spread(ids))[of]
    return shared & (side != 0)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of pieces that an earlier document has, and the pieces that have to be compared."""
    p = postings.unpack(batches, start=np.uint32, size=np.uint8, lane=np.uint8, piece=np.uint64, before=np.uint32, behind=np.uint32)
    if not len(p["piece"]):
        return
    order = np.argsort(p["piece"], kind="stable")
    starts, of = runs(p["piece"][order])
    first = np.empty(len(order), np.int64)
    first[order] = np.minimum.reduceat(p["ids"][order], starts)[of]
    copied = p["ids"] > first
    keep = copied | _partly_shared(p["before"], p["piece"], p["ids"]) | _partly_shared(p["behind"], p["piece"], p["ids"])
    span = p["start"].astype(np.int64) << 9 | p["size"].astype(np.int64) << 1 | ~copied
    lane = p["bucket"] * LANES + p["lane"]
    part = _parts(lane, keep & ~copied)
    yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (p["ids"], p["twins"], span, lane, part)], ["id", "twin", "span", "lane", "part"])


def _parts(lane: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Part of its lane in which each piece is merged, from 1; 0 where the lane is merged as a whole."""
    part, at = np.zeros(len(lane), np.int32), np.flatnonzero(asked)
    at = at[np.argsort(lane[at], kind="stable")]
    starts, of = runs(lane[at])
    sizes = np.diff(np.r_[starts, len(at)])
    part[at] = np.where(sizes[of] > PART, 1 + (np.arange(len(at)) - starts[of]) % -(-sizes[of] // PART), 0)
    return part


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of strings that end in 0 each, sorted; of equal ones the first string's comes first."""
    ends = text == 0
    number = np.cumsum(ends) - ends
    # The first five symbols settle most of the order; a string's end is followed by its number.
    rank, open_, width = np.zeros(len(text), np.int64), np.ones(len(text), bool), 5
    for i in range(width):
        rank <<= 8
        rank[: len(text) - i] += np.where(open_[: len(text) - i], text[i:], 0)
        open_[: len(text) - i] &= text[i:] != 0
    rank = rank << 23 | np.where(open_, 0, number)
    order = np.argsort(rank, kind="stable")
    new = np.r_[False, np.diff(rank[order]) != 0]
    while True:
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == len(text) - 1:
            return order
        ahead = np.zeros(len(text), np.int64)
        ahead[:-width] = rank[width:]
        key = rank * len(text) + ahead
        order = np.argsort(key, kind="stable")
        new = np.r_[False, np.diff(key[order]) != 0]
        width *= 2


def merge_transforms(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave of sorted shards, and the group of suffixes that share ``length`` bytes.

    Element i of the interleave is the position, in the shards' suffix lists
    one after another, of the i-th suffix in the order of all by their first
    ``length`` bytes. A string's end is unlike any other.
    """
    symbols = np.concatenate(transforms)
    sizes = [len(t) for t in transforms]
    offsets = np.cumsum([0, *sizes[:-1]])
    shard = np.repeat(np.arange(len(sizes), dtype=np.uint8), sizes)
    ends = np.repeat(np.arange(len(sizes), dtype=np.uint8), [int((t == 0).sum()) for t in transforms])
    place, group = np.arange(len(symbols), dtype=np.int32), np.zeros(len(symbols), np.int32)
    every = place.copy()
    # Dealt out by symbol, suffixes of one first symbol take the same places in every round.
    dealt = np.sort(symbols)
    apart = np.r_[True, dealt[1:] != dealt[:-1]]
    apart[: len(ends) + 1] = True
    for _ in range(length):
        deal = np.argsort(symbols[place], kind="stable")
        shard, group = shard[deal], group[deal]
        shard[: len(ends)] = ends
        new = apart.copy()
        new[1:] |= group[1:] != group[:-1]
        group = np.cumsum(new[: len(symbols)], dtype=np.int32)
        for number, (offset, size) in enumerate(zip(offsets, sizes)):
            place[shard == number] = every[offset : offset + size]
    return place, group - 1


def owned_strings(pieces: list[bytes], owner: np.ndarray, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, ...]:
    """The pieces as one text, the end of each in it, and where strings start: those that a piece with a smaller owner has, and all others."""
    ends = np.cumsum([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join([p.replace(b"\0", b"\xff") for p in pieces]) + b"\0", np.uint8)
    shards = max(2, min(16, -(-len(text) // shard_bytes)))
    cuts = [0, *sorted({int(ends[np.searchsorted(ends, len(text) * i // shards)]) for i in range(1, shards + 1)})]
    suffixes, transforms = [], []
    for a, b in zip(cuts, cuts[1:]):
        part = text[a:b]
        order = suffix_order(part)
        transforms.append(np.where(order > 0, part[order - 1], 0).astype(np.uint8))
        suffixes.append(order + a)
    place, group = merge_transforms(transforms, length)
    suffix = np.concatenate(suffixes)[place]
    piece = np.searchsorted(ends, suffix, side="right")
    least = np.minimum.reduceat(owner[piece], np.flatnonzero(np.r_[True, np.diff(group) != 0]))
    earlier = least[group] < owner[piece]
    return text, ends, np.sort(suffix[earlier]), np.sort(suffix[~earlier & (suffix + length < ends[piece])])


def string_runs(found: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of strings that start side by side: (piece, first start, number)."""
    for run in np.split(found, np.flatnonzero(np.diff(found) != 1) + 1) if len(found) else []:
        i = int(np.searchsorted(ends, run[0], side="right"))
        yield i, int(run[0] - (ends[i - 1] if i else 0)), len(run)


def earlier_strings(pieces: list[bytes], owner: np.ndarray, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> Iterator[tuple[int, int, int]]:
    """Runs of strings in the pieces that a piece with a smaller owner has: (piece, first start, number)."""
    _, ends, found, _ = owned_strings(pieces, owner, length, shard_bytes)
    return string_runs(found, ends)


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, twin, text, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "twin", "text", "asked"))):
            raw = text.encode()
            rows += [(s["lane"], s["part"], doc, twin, s["span"] >> 9, raw[s["span"] >> 9 :][: s["span"] >> 1 & 255]) for s in spans]
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)], ["lane", "part", "id", "twin", "start", "piece"])


def _compare(pieces: DataFrame, buckets: int) -> DataFrame:
    """Spans that an earlier document has, with key 0, and strings that may be known in another part of their lane."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        lane, part, owner, twin, start = (table.column(c).to_numpy() for c in ("lane", "part", "id", "twin", "start"))
        pieces, merge = table.column("piece").to_pylist(), lane.astype(np.int64) << 32 | part
        order, found = np.argsort(merge, kind="stable"), [np.zeros((0, 4), np.uint64)]
        for rows in np.split(order, runs(merge[order])[0][1:]):
            text, ends, earlier, first = owned_strings([pieces[r] for r in rows], owner[rows])
            spans = [(rows[i], start[rows[i]] + at, n + LENGTH - 1, 0) for i, at, n in string_runs(earlier, ends)]
            found.append(np.array(spans, np.uint64).reshape(-1, 4))
            if part[rows[0]] and len(first):
                i = np.searchsorted(ends, first, side="right")
                at = start[rows[i]] + first - np.r_[0, ends][i]
                found.append(np.stack([c.astype(np.uint64) for c in (rows[i], at, np.full(len(i), LENGTH), _whole(_grams(text), first) | np.uint64(1))], axis=1))
        row, at, size, key = np.concatenate(found).T
        by_row = np.argsort(row, kind="stable")
        row, at, size, key = row[by_row].astype(np.int64), at[by_row].astype(np.uint32), size[by_row].astype(np.uint8), key[by_row]
        bucket = np.where(key > 0, key >> np.uint64(1), (owner ^ twin)[row].astype(np.uint64)) % np.uint64(buckets)
        yield postings.pack(bucket.astype(np.int32), row, owner, twin, {"start": at, "size": size, "key": key})

    return pieces.repartition(buckets, "lane", "part").mapInArrow(run, postings.schema("start", "size", "key"))


def _first_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans found before, and strings of which another part of the lane has an earlier owner."""
    p = postings.unpack(batches, start=np.uint32, size=np.uint8, key=np.uint64)
    if not len(p["key"]):
        return
    order = np.argsort(p["key"], kind="stable")
    starts, of = runs(p["key"][order])
    first = np.empty(len(order), np.int64)
    first[order] = np.minimum.reduceat(p["ids"][order], starts)[of]
    gone = (p["key"] == 0) | (p["ids"] > first)
    span = p["start"].astype(np.int64) << 9 | p["size"].astype(np.int64) << 1
    yield pa.RecordBatch.from_arrays([pa.array(c[gone]) for c in (p["ids"], p["twins"], span)], ["id", "twin", "span"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, twin, span) of every stretch to remove; a span is start << 9 | length << 1."""
    buckets = postings.bucket_count(texts)
    settled = _postings(texts, buckets).mapInArrow(_settle, "id long, twin int, span long, lane int, part int").checkpoint()
    asked = settled.where("span % 2 = 1").groupBy("id", "twin").agg(F.collect_set(F.struct("lane", "part", "span")).alias("asked"))
    pieces = texts.join(asked, ["id", "twin"]).mapInArrow(_cut_pieces, "lane int, part int, id long, twin int, start long, piece binary")
    compared = _compare(pieces, buckets).repartitionById(buckets, F.col("bucket")).mapInArrow(_first_owners, "id long, twin int, span long")
    return settled.where("span % 2 = 0").select("id", "twin", "span").unionByName(compared)


def removed(size: int, spans: list[int] | None) -> np.ndarray:
    """True for each byte that a span covers."""
    at = np.array(spans or [], np.int64)
    return postings.covered(size, at >> 9, at >> 1 & 255)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw = np.frombuffer(text.encode(), np.uint8)
            gone = removed(len(raw), spans)
            starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(raw), int(gone.sum()), starts, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, (pa.int64(),) * 3 + (pa.string(),))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def passage_summaries(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, those an earlier document has, their runs, and a hash of what is kept.

    Null texts count as empty. Documents with one doc_id are never earlier than
    each other; those without come after all others.
    """
    texts = postings.keyed(docs)
    found = postings.with_spans(texts, repeated_spans(texts)).select("id", "text", "spans")
    found = found.mapInArrow(_summaries, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return found.select(postings.doc_id(), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts without what an earlier document has.

    A character of which a byte goes is lost as a whole. Null texts stay null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw = np.frombuffer(text.encode(), np.uint8)
                texts.append(raw[~removed(len(raw), spans)].tobytes().decode(errors="ignore") if spans else text)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "kept"])

    rest = F.struct("*").dropFields("text").alias("doc")
    texts = docs.select(rest, F.col("text").isNull().alias("none"), *postings.key_columns())
    found = repeated_spans(postings.keyed(docs))
    kept = postings.with_spans(texts, found).select(F.struct("doc", "none").alias("doc"), "text", "spans")
    kept = kept.mapInArrow(cut, f"doc {kept.schema['doc'].dataType.simpleString()}, kept string")
    text = F.when(~F.col("doc.none"), F.col("kept")).alias("text")
    return kept.select(*(text if c == "text" else F.col("doc.doc")[c].alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document repeats of earlier ones."""
    return passage_summaries(read_table(spark, folder, "documents"))
