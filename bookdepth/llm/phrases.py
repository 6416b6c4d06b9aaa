"""Removes repeated word sequences, by fixed-block anchors.

A word goes if ``WINDOW`` consecutive words around it also start anywhere else,
in another document or the same. Texts are cut into reference blocks of
``BLOCK`` words, side by side, and probed with every rolling run of as many
words. Any window holds exactly one whole block of its own text, so a repeated
window always has a block that a probe hits. Hits are then extended: of the
windows that hold a block hit, those are kept whose whole word sequence is
found again, and their union is the maximal repeat.

A task settles what repeats within its own texts, and hands on one place of each
key. So the places that meet by key grow with the tasks, not with the documents
that share a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm import postings
from bookdepth.llm.common import ids as id_array
from bookdepth.llm.common import read_table, text_blocks

BLOCK = 18
WINDOW = 2 * BLOCK - 1
ODD = np.uint64(0x9E3779B97F4A7C15)
LETTERS = np.random.default_rng(12).integers(0, 2**63, 256, dtype=np.uint64)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in ``raw``, and the word number at which each text starts.

    Each letter counts by its place in the word, so that no two orders of letters cancel out.
    """
    word = np.r_[False, ~BLANK[raw], False]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
    sizes = np.flatnonzero(word[:-1] & (~word[1:] | edge)) - starts
    first = np.cumsum(sizes) - sizes
    letters = LETTERS[raw[word[1:-1]]]
    letters += (np.arange(len(letters)) - np.repeat(first, sizes)).astype(np.uint64) * ODD
    return _mix(np.add.reduceat(_mix(letters), first)), np.searchsorted(starts, offsets)


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words.

    Every union of two runs is mixed anew. Weighted sums alone would give words
    at different places the same weight, and so runs that swap them one hash.
    """
    whole, run, width, done = None, words, 1, 0
    while True:
        if length & width:
            whole = run if whole is None else _mix(whole[: max(0, len(run) - done)] * ODD + run[done:][: len(whole)])
            done += width
        if done == length:
            return whole[: max(0, len(words) - length + 1)]
        run = _mix(run[:-width] * ODD + run[width:])
        width *= 2


def _rolling(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, text number of each word, its place in the text) of runs of texts."""
    for row, _, raw, offsets in text_blocks(batch, "text"):
        words, starts = word_hashes(raw, offsets)
        sizes = np.diff(starts)
        yield row, words, np.repeat(np.arange(len(sizes)), sizes), np.arange(len(words)) - np.repeat(starts[:-1], sizes)


def _met(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each key, in order, and for every place whether another has its key."""
    order = np.argsort(keys, kind="stable")
    ordered, new, last = keys[order], np.ones(len(keys), bool), np.ones(len(keys), bool)
    new[1:] = last[:-1] = ordered[1:] != ordered[:-1]
    again = np.empty(len(keys), bool)
    again[order] = ~(new & last)
    return np.sort(order[new]), again


def _probes(texts: DataFrame, buckets: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, words, text, place in _rolling(batch):
                n = max(0, len(words) - BLOCK + 1)
                inside = text[:n] == text[len(words) - n :]
                doc = (text[:n][inside] + row).astype(np.int32)
                found.append((doc, place[:n][inside].astype(np.uint32), sequences(words, BLOCK)[:n][inside]))
            if found:
                doc, place, key = map(np.concatenate, zip(*found))
                found.clear()
                ids, twins = id_array(batch, "id"), batch.column("twin").to_numpy()
                one, again = _met(key)
                # Only a block's place is asked for. The others say 1, of the first text, which takes no room.
                block = place[one] % BLOCK == 0
                one = np.r_[one[~block], one[block]]
                of, at = doc[one], place[one]
                of[: len(one) - block.sum()], at[: len(one) - block.sum()] = 0, 1
                values = {"place": at, "key": np.maximum(key[one] >> np.uint64(32), 1).astype(np.uint32)}
                yield postings.pack((key[one] % np.uint64(buckets)).astype(np.int32), of, ids, twins, values)
                hit = np.flatnonzero(again & (place % BLOCK == 0))
                values = {"place": place[hit], "key": np.zeros(len(hit), np.uint32)}
                yield postings.pack(((ids ^ twins)[doc[hit]] % buckets).astype(np.int32), doc[hit], ids, twins, values)

    return texts.mapInArrow(run, postings.schema("place", "key")).repartitionById(buckets, F.col("bucket"))


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reference blocks whose words a probe elsewhere has too; key 0 is of those found before."""
    p = postings.unpack(batches, place=np.uint32, key=np.uint32)
    keys = np.sort(p["key"])
    again = np.unique(np.r_[keys[:1][keys[:1] == 0], keys[1:][keys[1:] == keys[:-1]]])
    blocks = np.flatnonzero(p["place"] % BLOCK == 0)
    if len(again):
        at = np.searchsorted(again, p["key"][blocks]).clip(max=len(again) - 1)
        blocks = blocks[again[at] == p["key"][blocks]]
    else:
        blocks = blocks[:0]
    yield pa.RecordBatch.from_arrays([pa.array(p[c][blocks].astype(t)) for c, t in (("ids", np.int64), ("twins", np.int32), ("place", np.int64))], ["id", "twin", "span"])


def _windows(texts: DataFrame, buckets: int) -> DataFrame:
    """Windows around block hits, in buckets that keep neighbours together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, found = batch.column("spans").to_pylist(), []
            for row, words, text, place in _rolling(batch):
                n = len(words) - WINDOW + 1
                if n < 1:
                    continue
                first = np.searchsorted(text, np.arange(text[-1] + 2))
                hit = np.zeros(len(words), bool)
                for i in range(text[-1] + 1):
                    hit[first[i] + np.array(spans[row + i] or [], np.int64)] = True
                block = np.arange(n) + (-place[:n]) % BLOCK
                keep = np.flatnonzero((text[:n] == text[WINDOW - 1 :]) & hit[block])
                least, width = sequences(words, BLOCK), 1
                while 2 * width <= BLOCK:
                    least, width = np.minimum(least[:-width], least[width:]), 2 * width
                least = np.minimum(least[:n], least[BLOCK - width :][:n])
                bucket = (least[keep] % np.uint64(buckets)).astype(np.int32)
                found.append(((text[keep] + row).astype(np.int32), place[keep].astype(np.uint32), sequences(words, WINDOW)[keep], bucket))
            if found:
                doc, place, key, bucket = map(np.concatenate, zip(*found))
                found.clear()
                ids, twins = id_array(batch, "id"), batch.column("twin").to_numpy()
                one, again = _met(key)
                values = {"place": place[one], "key": key[one], "number": np.zeros(len(one), np.uint32)}
                yield postings.pack(bucket[one], doc[one], ids, twins, values)
                at = np.flatnonzero(again)
                start, number = _side_by_side(place[at], doc[at])
                at = at[start]
                values = {"place": place[at], "key": np.zeros(len(at), np.uint64), "number": number.astype(np.uint32)}
                yield postings.pack(((ids ^ twins)[doc[at]] % buckets).astype(np.int32), doc[at], ids, twins, values)

    return texts.mapInArrow(run, postings.schema("place", "key", "number")).repartitionById(buckets, F.col("bucket"))


def _side_by_side(place: np.ndarray, *text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of neighbouring places of one text start, and their lengths."""
    new = np.ones(len(place), bool)
    new[1:] = np.diff(place.astype(np.int64)) != 1
    for column in text:
        new[1:] |= column[1:] != column[:-1]
    start = np.flatnonzero(new)
    return start, np.diff(np.r_[start, len(place)])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occur more than once; a span is first window << 32 | number."""
    p = postings.unpack(batches, place=np.uint32, key=np.uint64, number=np.uint32)
    found, asked = np.flatnonzero(p["number"]), np.flatnonzero(p["number"] == 0)
    at = asked[_met(p["key"][asked])[1]]
    start, number = _side_by_side(p["place"][at], p["ids"][at], p["twins"][at])
    at, number = np.r_[found, at[start]], np.r_[p["number"][found].astype(np.int64), number]
    span = p["place"][at].astype(np.int64) << 32 | number
    yield pa.RecordBatch.from_arrays([pa.array(p["ids"][at]), pa.array(p["twins"][at]), pa.array(span)], ["id", "twin", "span"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(id, twin, span): runs of windows that start elsewhere too."""
    buckets = postings.bucket_count(texts)
    hits = _probes(texts, buckets).mapInArrow(_hits, "id long, twin int, span long").checkpoint()
    near = texts.join(postings.spans_by_text(hits), ["id", "twin"])
    return _windows(near, buckets).mapInArrow(_repeats, "id long, twin int, span long")


def kept_words(text: str, spans: list[int] | None) -> tuple[int, list[bytes]]:
    """Number of words of a text, and the words that no repeat covers."""
    words = text.encode().split()
    if not spans:
        return len(words), words
    at = np.array(spans, np.int64)
    gone = postings.covered(len(words), at >> 32, (at & 0xFFFFFFFF) + WINDOW - 1)
    return len(words), [w for w, g in zip(words, gone.tolist()) if not g]


def _kept(docs: DataFrame) -> DataFrame:
    """Other columns of the documents as ``doc``, their numbers of words and of kept words, and the text of these."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                n, kept = kept_words(text, spans)
                rows.append((n, len(kept), b" ".join(kept).decode()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 3, (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n_words", "n_kept", "kept"])

    rest = F.struct(F.struct("*").dropFields("text").alias("rest"), F.col("text").isNull().alias("none"))
    texts = docs.select(rest.alias("doc"), *postings.key_columns())
    found = postings.with_spans(texts, repeated_windows(postings.keyed(docs))).select("doc", "text", "spans")
    return found.mapInArrow(cut, f"doc {found.schema['doc'].dataType.simpleString()}, n_words long, n_kept long, kept string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, their texts without repeated word sequences.

    The words kept have one blank between them. Null texts stay null.
    """
    text = F.when(~F.col("doc.none"), F.col("kept")).alias("text")
    return _kept(docs).select(*(text if c == "text" else F.col("doc.rest")[c].alias(c) for c in docs.columns))


def phrase_summaries(docs: DataFrame) -> DataFrame:
    """Per document: its words, those in repeated sequences, and a hash of the text kept.

    Null and empty texts have no words. A document given twice repeats itself.
    """
    removed = (F.col("n_words") - F.col("n_kept")).alias("n_removed")
    found = _kept(docs.select("doc_id", "text"))
    return found.select(F.col("doc.rest.doc_id").cast("long").alias("doc_id"), "n_words", removed, F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated word sequences of every document."""
    return phrase_summaries(read_table(spark, folder, "documents"))
