"""Helpers shared by the corpus operators: tables, Arrow text, buckets."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_blocks(batch: pa.RecordBatch, column: str, target: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a batch into runs of whole texts of about ``target`` bytes.

    Yields (first row, end row, UTF-8 bytes of the run, offset of each text in
    them plus the end). A null text counts as empty. Arrays this small stay in
    the processor's cache, and memory is bounded by the longest text.
    """
    texts = batch.column(column).fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, starts, data = texts.buffers()
    at = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + target, side="right")) - 1)
        yield row, end, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def ids(batch: pa.RecordBatch, column: str = "doc_id") -> np.ndarray:
    """Integer ids without nulls; a null id ranks after every other."""
    return batch.column(column).cast(pa.int64()).fill_null(LAST_ID).to_numpy(zero_copy_only=False)


def runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each run of equal keys, and the run number of every element."""
    new = np.ones(len(sorted_keys), bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def once_per_worker(key: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, built once in a Python worker and kept for its later tasks.

    Task functions arrive anew with every task, so their module's globals
    don't last; a module entered under a name of its own does. It holds one
    object, so that workers that serve job after job don't grow.
    """
    kept = sys.modules.setdefault("bookdepth_worker", types.ModuleType("bookdepth_worker"))
    if getattr(kept, "key", None) != key:
        kept.key = kept.value = None
        kept.value, kept.key = make(), key
    return kept.value


def add_up(partial: DataFrame) -> np.ndarray:
    """Sums one-row-per-task arrays of 64-bit counts (column ``counts``) in a tree of tasks.

    Sixteen arrays reach the driver, however many tasks counted.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for row in batch.column("counts").to_pylist():
                total = total + np.frombuffer(row, np.int64)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    for tasks in (256, 16):
        partial = partial.repartition(tasks).mapInArrow(join, "counts binary")
    return sum((np.frombuffer(r["counts"], np.int64) for r in partial.collect()), np.zeros(1, np.int64))


def bounded_sample(rows: DataFrame, label: str, most: int, counts: dict) -> DataFrame:
    """About ``most`` rows of each label, the same ones whatever the partitioning.

    ``counts`` has the number of rows of each label. A row's hash decides, so
    no label's rows have to be brought together.
    """
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, most / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(2**40)) < share * 2**40)
