"""Event-level operators: parse, sign, deduplicate and net order volumes.

The feed can deliver one record several times as exact copies. Every job
counts a record once, so deduplication happens before any sum. It is planned
as a hash repartition on the order's identity (book and order number) followed
by a ``distinct`` over the projected columns: because copies are identical in
every column, that equals deduplicating on ``record_no``; it is a plain hash
aggregation, and the deduplication and every later per-order aggregate or
window reuse the same partitioning. The
whole log is shuffled once, by order, and never by book, so a hot instrument
does not land in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookdepth.functions.timeofday import parse_time_of_day
from bookdepth.schema import CANCEL, EXECUTE, ORDER, ORDER_PARTITION, PLACE
from bookdepth.sources.tables import input_bytes

#: Most bytes of stored log for each task that groups or sorts its records.
TASK_BYTES = 8 << 20


def signed_volume(action: Column | str = "action", volume: Column | str = "volume") -> Column:
    """+volume for a placement, -volume for a cancel or execution, else NULL.

    NULL for any other or missing action and for a missing volume; ``sum``
    then skips it.
    """
    a = F.col(action) if isinstance(action, str) else action
    v = F.col(volume) if isinstance(volume, str) else volume
    return F.when(a == PLACE, v).when(a.isin(CANCEL, EXECUTE), -v)


def with_event_time(log: DataFrame) -> DataFrame:
    """Adds ``t_us``, the parsed ``order_time`` (NULL when unreadable)."""
    return log.withColumn("t_us", parse_time_of_day("order_time"))


def with_signed_volume(df: DataFrame) -> DataFrame:
    return df.withColumn("signed_volume", signed_volume())


def in_time_range(df: DataFrame, t1_us: int | Column, t2_us: int | Column) -> DataFrame:
    """Keeps events with ``t1 < t_us <= t2``; unreadable times fall in no range."""
    return df.where((F.col("t_us") > t1_us) & (F.col("t_us") <= t2_us))


def spread_by(df: DataFrame, key: list[str]) -> DataFrame:
    """``df`` dealt out by ``key`` to the session's shuffle partitions, or to more if it is read from many bytes.

    Without a number, Spark joins partitions up to a size that suits plain reads.
    The aggregates and windows that follow here keep many times their input in
    memory, so their tasks have to stay small, however large the log is.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, math.ceil(input_bytes(df) / TASK_BYTES)), *key)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``record_no``, hash-partitioned by the order's identity.

    ``df`` must carry ``record_no`` and the book and order number columns;
    prune it to the columns the job needs before calling this, so the one
    shuffle of the log moves as little as possible.
    """
    return spread_by(df, ORDER_PARTITION).distinct()


def distinct_by_record(df: DataFrame) -> DataFrame:
    """One row per ``record_no`` for jobs that never group by order."""
    return df.distinct()


def order_events(
    log: DataFrame,
    t1_us: int | None = None,
    t2_us: int | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Deduplicated events with ``t_us`` and ``signed_volume``.

    Carries the order key, ``record_no``, ``action``, ``volume`` and any
    ``extra`` raw columns. When a range ``(t1, t2]`` is given it is applied
    before the shuffle; a filter on the result would stop at the
    deduplication, so pass the range here.
    """
    cols = ["record_no", *ORDER, "order_time", "action", "volume", *(extra or [])]
    df = with_signed_volume(with_event_time(log.select(*dict.fromkeys(cols))))
    if t2_us is not None:
        df = in_time_range(df, 0 if t1_us is None else t1_us, t2_us)
    elif t1_us is not None:
        df = df.where(F.col("t_us") > t1_us)
    return distinct_records(df.drop("order_time"))


def remaining_volumes(events: DataFrame, t1_us: int | Column = 0, t2_us: int | Column | None = None) -> DataFrame:
    """Net signed volume per order key over ``(t1, t2]``.

    Order keys are (book, side, order number, price) as stored, NULLs being
    values of their own. Keys whose sum is zero or NULL are dropped; negative
    sums are kept, since they offset later placements on the same key.
    """
    ev = events if t2_us is None else in_time_range(events, t1_us, t2_us)
    return (
        ev.groupBy(*ORDER)
        .agg(F.sum("signed_volume").alias("remaining_volume"))
        .where(F.col("remaining_volume") != 0)
    )


def merge_remainders(state: DataFrame, delta: DataFrame) -> DataFrame:
    """Advances a saved remainder state by a later slice.

    A ``UNION ALL`` of both (duplicates must survive), summed again per order
    key; keys that reach zero are dropped, negative ones stay.
    """
    cols = [*ORDER, "remaining_volume"]
    return (
        state.select(*cols)
        .unionByName(delta.select(*cols))
        .groupBy(*ORDER)
        .agg(F.sum("remaining_volume").alias("remaining_volume"))
        .where(F.col("remaining_volume") != 0)
    )


def signed_events(log: DataFrame, t1_us: int = 0, t2_us: int | None = None) -> DataFrame:
    """Every event in ``(t1, t2]`` with its signed volume, unaggregated."""
    df = with_signed_volume(with_event_time(log))
    if t2_us is not None:
        df = in_time_range(df, t1_us, t2_us)
    return distinct_by_record(
        df.select(
            "record_no", "security_code", "session_date", "t_us", "buysell",
            "order_no", "price", "signed_volume",
        )
    )
