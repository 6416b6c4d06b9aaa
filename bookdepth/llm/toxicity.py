"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what
recurs in toxic text but seldom elsewhere. A window (one word) that the toxic
dictionary compresses at least ``threshold`` bytes better is evidence. A text's
score weighs its evidence against its length, with rates and threshold
calibrated on labelled documents that the dictionaries haven't seen.

A few bytes are too short for zstandard to find matches worth their cost. So
each byte is written as a fixed code of four random ones: letters on their own
don't compress, and the compressed length tells how many pieces of the
dictionary it takes to put the window together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import bounded_sample, held_out, once_per_worker, read_table

PER_LABEL = 2500
ORDINARY_WORDS = 6000
TOXIC_WORDS = 400
CUT = 0.3
#: One piece of the dictionary fewer saves three bytes or more.
LEAST_SAVED = 3
THRESHOLDS = range(LEAST_SAVED, LEAST_SAVED + 10)
CACHED = 250_000
WORDS = re.compile(r"[^\W\d_]+")
CODES = np.random.default_rng(5).integers(0, 256, (256, 4), dtype=np.uint8)


def windows(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def spread(words: Iterable[str]) -> bytes:
    """Words with a space around each, every byte as its four-byte code."""
    return CODES[np.frombuffer(" ".join(["", *words, ""]).encode(), np.uint8)].tobytes()


def train_dictionaries(bad: dict[str, int], good: dict[str, int], toxic: int, ordinary: int) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary; what is met most often comes last, where it is cheapest.

    ``bad`` and ``good`` tell how many of the ``toxic`` and ``ordinary`` documents have a word.
    """
    ratio = {w: n / toxic / ((good.get(w, 0) + 0.5) / max(1, ordinary)) for w, n in bad.items() if n >= 2}
    telling = sorted((w for w, r in ratio.items() if r >= 4), key=lambda w: (-bad[w] * np.log(ratio[w]), w))[:TOXIC_WORDS]
    common = sorted((w for w, n in good.items() if n), key=lambda w: (-good[w], w))[:ORDINARY_WORDS]
    return spread(reversed(common)), spread(reversed(telling))


class Distance(dict):
    """Bytes that the toxic dictionary saves on a window, against the ordinary one."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.sizes = [self.compressor(content) for content in (ordinary, toxic)]

    @staticmethod
    def compressor(content: bytes):
        options = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
            window_log=20, hash_log=18, chain_log=18, search_log=7, min_match=5, target_length=256, strategy=zstandard.STRATEGY_BTOPT,
        )
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=options).compress

    def __missing__(self, word: str) -> int:
        data = spread([word])
        saved = len(self.sizes[0](data)) - len(self.sizes[1](data))
        if len(self) > CACHED:
            self.clear()
        if len(word) <= 64:
            self[word] = saved
        return saved


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    threshold: int = 6
    toxic_rate: float = 0.02
    ordinary_rate: float = 0.0005
    prior: float = 0.0

    def distance(self) -> Distance:
        return once_per_worker(f"distance-{xxhash.xxh64_hexdigest(self.ordinary + self.toxic)}", lambda: Distance(self.ordinary, self.toxic))

    def score(self, evidence: int | np.ndarray, words: int | np.ndarray) -> float | np.ndarray:
        """Probability of label 1, given how many of a text's windows are evidence."""
        hit, miss = np.log(self.toxic_rate / self.ordinary_rate), np.log((1 - self.toxic_rate) / (1 - self.ordinary_rate))
        odds = self.prior + evidence * hit + (words - evidence) * miss
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def calibrate(model: ToxicityModel, words: np.ndarray, evidence: np.ndarray, labels: np.ndarray, share_toxic: float) -> ToxicityModel:
    """Sets the threshold and rates that predict labels best.

    That is, with the least cross-entropy when the documents are weighted as if
    ``share_toxic`` of them were toxic, as among all labelled ones. ``evidence``
    has a row per document: its windows that save as much as each of ``THRESHOLDS``.
    """
    weight = np.where(labels == 1, share_toxic / max(1, labels.sum()), (1 - share_toxic) / max(1, (labels == 0).sum()))
    best, least = model, np.inf
    for threshold, hits in zip(THRESHOLDS, evidence.T):
        share = (hits + 0.01) / (words + 1)
        rates = [float(np.median(share[(labels == 1) & (hits > 0)])) if ((labels == 1) & (hits > 0)).any() else 0.02]
        rates.append(float((hits[labels == 0].sum() + 1) / (words[labels == 0].sum() + 1000)))
        if rates[0] <= 2 * rates[1]:
            continue
        prior = float(np.log(share_toxic / (1 - share_toxic)))
        tried = ToxicityModel(model.ordinary, model.toxic, threshold, min(rates[0], 0.5), rates[1], prior)
        p = np.clip(tried.score(hits, words), 1e-4, 1 - 1e-4)
        loss = -np.sum(weight * np.where(labels == 1, np.log(p), np.log(1 - p)))
        if loss < least:
            best, least = tried, loss
    return best


def _word_counts(rows: DataFrame) -> DataFrame:
    """(word, bad, good): how many toxic and how many other documents have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = Counter(), Counter()
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                sides[1 - toxic].update(set(windows(text.as_py())))
            words = list(sides[0] | sides[1])
            counts = [pa.array([side[w] for w in words], pa.int64()) for side in sides]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *counts], ["word", "bad", "good"])

    return rows.mapInArrow(run, "word string, bad long, good long").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


def _evidence(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """(toxic, words, hits): a document's windows, and how many of them save as much as each threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = model.distance()
        for batch in batches:
            saved = [np.array([distance[w] for w in windows(text.as_py())], int) for text in batch.column("text")]
            hits = pa.array([[int((s >= t).sum()) for t in THRESHOLDS] for s in saved], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([len(s) for s in saved], pa.int64()), hits], ["toxic", "words", "hits"])

    return rows.mapInArrow(run, "toxic int, words long, hits array<long>")


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel | None:
    """Learns from about ``per_label`` labelled documents of each kind; None without toxic ones.

    Two thirds of them make the dictionaries, the rest calibrates. A document
    with contradicting labels counts as toxic. Texts stay in the tasks; the driver
    gets ids, word counts and numbers.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not counts.get(1):
        return None
    sample = F.broadcast(bounded_sample(known, "toxic", per_label, counts))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").checkpoint()
    known = sorted((xxhash.xxh64_intdigest(str(r["doc_id"])), r["doc_id"], r["toxic"]) for r in rows.select("doc_id", "toxic").collect())
    apart = F.col("doc_id").isin([i for _, i, _ in known[::3]])
    seen = Counter(toxic for i, (_, _, toxic) in enumerate(known) if i % 3)
    counted = _word_counts(rows.where(~apart)).checkpoint()
    bad = {r["word"]: r["bad"] for r in counted.where("bad >= 2").collect()}
    good = {r["word"]: r["good"] for r in counted.where("bad >= 2").union(counted.orderBy(F.desc("good"), "word").limit(ORDINARY_WORDS)).collect()}
    model = ToxicityModel(*train_dictionaries(bad, good, seen[1], seen[0]))
    found = _evidence(rows.where(apart), model).collect()
    words, evidence, toxic = (np.array([r[c] for r in found], int) for c in ("words", "hits", "toxic"))
    return calibrate(model, words, evidence.reshape(-1, len(THRESHOLDS)), toxic, (counts[1] + 1) / (sum(counts.values()) + 2))


def with_scores(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """All columns of the documents as a struct ``doc``, and the ``score`` of each whole text.

    Null and empty texts get the score of no evidence; without a model every
    score is 0.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    if model is None:
        return rows.select("doc", F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = model.distance()
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                saved = [distance[w] for w in windows(text.as_py())]
                scores.append(float(model.score(sum(s >= model.threshold for s in saved), len(saved))))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores, pa.float64())], ["doc", "score"])

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, cut: float = CUT) -> DataFrame:
    """The documents, with all their columns, that score below ``cut``."""
    model = train(docs.where(~held_out()), labels.where(~held_out()))
    return with_scores(docs, model).where(F.col("score") < cut).select("doc.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out from learning."""
    docs, labels = read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels")
    scored = with_scores(docs, train(docs.where(~held_out()), labels.where(~held_out())))
    return scored.select(F.col("doc.doc_id").cast("long").alias("doc_id"), held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
