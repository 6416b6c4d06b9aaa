"""Postings: keys found at places in documents, packed by key bucket.

A corpus has a key every few bytes, too many for a row each. A task packs the
postings of its texts into one row per bucket, as arrays; all postings of a key
meet in the partition of its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdepth.llm.common import LAST_ID, task_count

#: Text bytes whose postings make one bucket.
BUCKET_BYTES = 16 << 20


def key_columns() -> list[Column]:
    """id, twin and text: a null doc_id ranks last, twin tells texts with one id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.hash(text).alias("twin"), text.alias("text")]


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns())


def bucket_count(texts: DataFrame) -> int:
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(task_count(texts.sparkSession), size // BUCKET_BYTES)


def pack(bucket: np.ndarray, doc: np.ndarray, ids: np.ndarray, twins: np.ndarray, values: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket; ``doc`` is the row number of each posting in ``ids`` and ``twins``."""
    order, shrink = np.argsort(bucket, kind="stable"), zstandard.ZstdCompressor(level=1).compress
    starts = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]) if len(order) else order
    rows: dict[str, list] = {"bucket": [int(bucket[order[i]]) for i in starts], "ids": [], "twins": [], "sizes": [], **{c: [] for c in values}}
    for part in np.split(order, starts[1:]) if len(order) else []:
        docs, sizes = np.unique(doc[part], return_counts=True)
        for name, column in (("ids", ids[docs]), ("twins", twins[docs]), ("sizes", sizes.astype(np.int32)), *((c, v[part]) for c, v in values.items())):
            rows[name].append(shrink(column.tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(v, pa.int32() if c == "bucket" else pa.binary()) for c, v in rows.items()], list(rows))


def schema(*values: str) -> str:
    return "bucket int, " + ", ".join(f"{c} binary" for c in ("ids", "twins", "sizes", *values))


def unpack(batches: Iterator[pa.RecordBatch], **values: type) -> dict[str, np.ndarray]:
    """All postings of a partition, with their bucket and the id and twin of their document."""
    kinds = {"ids": np.int64, "twins": np.int32, "sizes": np.int32, **values}
    found: dict[str, list] = {c: [] for c in (*kinds, "bucket")}
    grow = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for c, kind in kinds.items():
            found[c] += [np.frombuffer(grow(v.as_buffer()), kind) for v in batch.column(c)]
        found["bucket"] += [np.full(int(s.sum()), b, np.int32) for b, s in zip(batch.column("bucket").to_pylist(), found["sizes"][-len(batch) :])] if len(batch) else []
    kinds["bucket"] = np.int32
    arrays = {c: np.concatenate(v) if v else np.zeros(0, kinds[c]) for c, v in found.items()}
    sizes = arrays.pop("sizes")
    return arrays | {c: np.repeat(arrays[c], sizes) for c in ("ids", "twins")}


def spans_by_text(spans: DataFrame) -> DataFrame:
    """(id, twin, span) rows to one list of spans per text."""
    return spans.groupBy("id", "twin").agg(F.collect_list("span").alias("spans"))


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """True for each of ``size`` elements that some stretch covers."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + lengths, -1)
    return np.cumsum(depth[:-1]) > 0


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    return texts.join(spans_by_text(spans), ["id", "twin"], "left")


def doc_id() -> Column:
    return F.nullif(F.col("id"), F.lit(LAST_ID)).alias("doc_id")
