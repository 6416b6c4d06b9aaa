"""Language identification with character n-grams.

A multinomial logistic regression on TF-IDF weights of hashed 1- to 3-grams.
Document frequencies come from every document that may be learned from; the
weights are fitted on a bounded sample per language by the follow-the-
regularised-leader rule with elastic-net penalties, which leaves most of them
at zero; a temperature fitted on rows apart turns scores into probabilities.

With term frequencies relative to the length, a text's score is the mean over
its n-grams of one table entry each, so scoring is a lookup and a sum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import add_up, bounded_sample, held_out, read_table

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
PER_LANGUAGE = 600
#: Brings relative frequencies, which are below 0.01 mostly, to the scale of the penalties and of the bias.
SCALE = 100
EPOCHS = 4
UNKNOWN = "und"


def grams(text: str) -> np.ndarray:
    """Bucket of every character 1-, 2- and 3-gram of a text in lower case."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found, gram = [], np.zeros(len(chars), np.uint64)
    for n in SIZES:
        tail = chars[n - 1 :]
        gram = (gram[: len(tail)] + tail + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - 15))
    return np.concatenate(found).astype(np.int32)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; the last entry is the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, here = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, bool)
        for batch in batches:
            for text in batch.column("text"):
                here[:] = False
                here[grams(text.as_py())] = True
                here[BUCKETS] = True
                total += here
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    total = add_up(docs.where("text is not null").select("text").mapInArrow(count, "counts binary"))
    return total if len(total) > 1 else np.zeros(BUCKETS + 1, np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        found = grams(text)
        return self.bias + self.table[found].sum(axis=0, dtype=np.float64) / max(1, len(found))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        z = self.logits(text) / self.temperature
        p = np.exp(z - z.max())
        return self.languages[int(p.argmax())], float(p.max() / p.sum())


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], idf: np.ndarray, classes: int, alpha: float = 0.3, l1: float = 1e-3, l2: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights (bucket x class) and bias by follow-the-regularised-leader.

    ``rows`` has (buckets, relative frequencies, class). The bias is one more
    feature, of value 1, without penalty.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        first = np.where(at[:, None] == BUCKETS, 0.0, l1)
        return np.where(np.abs(zi) <= first, 0.0, (np.sign(zi) * first - zi) / ((1 + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, share, label = rows[k]
            at, x = np.append(at, BUCKETS), np.append(share * idf[at], 1.0)
            w = weights(at)
            s = x @ w
            p = np.exp(s - s.max())
            p /= p.sum()
            p[label] -= 1
            g = x[:, None] * p
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1], w[-1]


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least cross-entropy on rows that weren't fitted."""

    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(z)), labels]))

    return min(np.geomspace(0.05, 20, 121), key=loss) if len(labels) else 1.0


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learns from documents with text and lang; the fit sees about ``per_language`` rows of each language."""
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    df = document_frequencies(docs)
    idf = SCALE * (np.log((1 + df[-1]) / (1 + df[:-1])) + 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, lang in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lang"))):
                at, n = np.unique(grams(text), return_counts=True)
                row = {"doc_id": doc_id, "lang": lang, "buckets": at.tobytes(), "shares": (n / max(1, n.sum())).astype(np.float32).tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("buckets", pa.binary()), ("shares", pa.binary())])
    sample = bounded_sample(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "lang", per_language, counts)
    found = sample.mapInArrow(features, "doc_id long, lang string, buckets binary, shares binary").collect()
    found = sorted(found, key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["lang"], r["buckets"]))
    rows = [(np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32), languages.index(r["lang"])) for r in found]
    apart = rows[::5]
    weights, bias = fit([r for i, r in enumerate(rows) if i % 5], idf, len(languages))
    table = weights * idf[:, None]
    logits = np.array([bias + share @ table[at] for at, share, _ in apart])
    return LanguageModel(languages, table.astype(np.float32), bias, best_temperature(logits, np.array([r[2] for r in apart])))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every whole text, one row for each row given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
