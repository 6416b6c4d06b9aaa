"""Token ids and token counts of whole documents under a SentencePiece model."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import once_per_worker, read_table
from bookdepth.llm.pieces import SPACE, UNITS, Counter, Encoder, PieceModel, decode, marked

MODEL = "piece_bpe_32k.model"
CONTEXT = 4096
CHUNK = 1 << 16
ENCODED = "doc_id long, ids array<int>, n_tokens long, restored boolean"
PART = "doc_id long, text_hash long, n_bytes long, part int, head string, tokens long, tail string"


def model_file(folder: str | None = None) -> bytes:
    """The model, read here and sent to the executors; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _worker(kind: type, data: bytes) -> Encoder | Counter:
    return once_per_worker(f"{kind.__name__}-{xxhash.xxh64_hexdigest(data)}", lambda: kind(PieceModel(data)))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids of every whole text, and whether decoding them gives the text back.

    Returns doc_id, ids, n_tokens and restored. Null and empty texts have no
    ids. Every distinct unit is decoded and compared when it is encoded first,
    so ``restored`` is false only for texts that hold the model's own space mark,
    which comes back as a space. One row comes back for each row given; other columns are unused.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker(Encoder, model)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                texts = part.column("text").fill_null("").to_pylist()
                ids = [encoder.encode(t) for t in texts]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                back = pa.array([SPACE not in t for t in texts], pa.bool_())
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(sizes), back]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "restored"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, ENCODED)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) back to (doc_id, text); null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _worker(Encoder, model).model
        for batch in batches:
            texts = pa.array([decode(pieces, ids or ()) for ids in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def chunk_map(counter: Counter, text: str) -> tuple[str, int, str | None]:
    """What a chunk does to the transducer, whatever state it starts in.

    The first unit may go on from before and the last may go on behind, so both
    stay text; between them the state doesn't depend on what came before and
    only the number of tokens counts. (head, tokens, tail); a chunk without an
    inner border is all head, and its tail is None.
    """
    units = UNITS.findall(text)
    return (text, 0, None) if len(units) < 2 else (units[0], counter.count(units[1:-1]), units[-1])


def compose(counter: Counter, a: tuple, b: tuple) -> tuple[str, int, str | None]:
    """The map of two neighbouring chunks; associative, so chunks may be joined in any grouping."""
    (head, n, tail), (next_head, m, next_tail) = a, b
    if tail is None:
        joined = chunk_map(counter, head + next_head)
        return joined if next_tail is None else compose_inner(counter, joined, m, next_tail)
    border = chunk_map(counter, tail + next_head)
    inner = counter.count(UNITS.findall(border[0])) if border[2] is not None else 0
    if next_tail is None:
        return (head, n + inner + border[1], border[2]) if border[2] is not None else (head, n, border[0])
    return head, n + counter.count(UNITS.findall(tail + next_head)) + m, next_tail


def compose_inner(counter: Counter, first: tuple, m: int, tail: str) -> tuple[str, int, str]:
    head, n, last = first
    return (head, m, tail) if last is None else (head, n + counter.count([last]) + m, tail)


def total(counter: Counter, of: tuple) -> int:
    head, n, tail = of
    return counter.count(UNITS.findall(head)) + n + (counter.count([tail]) if tail else 0)


def count_tokens(docs: DataFrame, model: bytes, limit: int = CONTEXT) -> DataFrame:
    """Tokens of every whole text, without encoding it.

    Texts are cut into chunks that tasks count apart from each other; the
    chunks' state maps are then composed in order, neighbours first. Returns
    doc_id, n_bytes (UTF-8), n_tokens and over_limit, one row for each row
    given. Null and empty texts have no tokens. Other columns are unused.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker(Counter, model)
        for batch in batches:
            first = [p == 0 for p in batch.column("part").to_pylist()]
            texts = batch.column("chunk").fill_null("").to_pylist()
            maps = [chunk_map(counter, marked(t) if f else t.replace(" ", SPACE)) for f, t in zip(first, texts)]
            names = ["doc_id", "text_hash", "n_bytes", "part"]
            found = [pa.array(v, t) for v, t in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *found], [*names, "head", "tokens", "tail"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker(Counter, model)
        for batch in batches:
            counts = []
            for parts in batch.column("parts").to_pylist():
                maps = [(p["head"], p["tokens"], p["tail"]) for p in parts]
                while len(maps) > 1:
                    maps = [reduce(lambda a, b: compose(counter, a, b), maps[i : i + 2]) for i in range(0, len(maps), 2)]
                counts.append(total(counter, maps[0]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "n_bytes", "rows")), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "rows", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.length(text) - 1, F.lit(0)) / CHUNK).cast("int"))
    pieces = F.transform(starts, lambda i: F.substring(text, i * CHUNK + 1, F.lit(CHUNK)))
    cut = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.posexplode(pieces).alias("part", "chunk"),
    )
    key = ["doc_id", "text_hash", "n_bytes"]
    maps = cut.mapInArrow(chunks, PART).groupBy(*key, "part").agg(
        *(F.any_value(c).alias(c) for c in ("head", "tokens", "tail")), F.count("*").alias("rows")
    )
    texts = maps.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("part", "head", "tokens", "tail"))).alias("parts"), F.max("rows").alias("rows"))
    counts = texts.select("doc_id", "n_bytes", "rows", "parts").mapInArrow(scan, "doc_id long, n_bytes long, rows long, n_tokens long")
    counts = counts.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece ids, checked by decoding them again."""
    return encode_documents(read_table(spark, folder, "documents"), model_file())


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4,096."""
    return count_tokens(read_table(spark, folder, "documents"), model_file())
