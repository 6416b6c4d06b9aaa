"""Jobs that answer "what did the book look like at instant T?" for every
book at once.

Each job reads a folder of tables, shuffles the log once by order identity,
nets every order's volume up to T and derives ladders and quotes from the
per-order remainders. Defaults are the usual report parameters; every
argument is a typed value, never text spliced into a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.functions.timeofday import parse_time_of_day, time_arg
from bookdepth.operators import book, events
from bookdepth.schema import BOOK, ORDER
from bookdepth.session import run_folder
from bookdepth.sources.tables import Tables

NOON = "12:00:00"
ONE_PM = "13:00:00"


def log_preview(spark: SparkSession, folder: str, n: int = 1) -> DataFrame:
    """A connection check: ``n`` rows of the raw log with all its columns.

    A sampling operator: the limit is the point, so only the first split is
    read.
    """
    return Tables(spark, folder).order_log().limit(n)


def signed_events(spark: SparkSession, folder: str, t1: str | int = 0, t2: str | int = ONE_PM) -> DataFrame:
    """Every event in ``(t1, t2]`` with its volume signed by action."""
    return events.signed_events(Tables(spark, folder).order_log(), time_arg(t1), time_arg(t2))


def remainders_asof(log: DataFrame, at_us: int) -> DataFrame:
    """Per-order remainders over ``(0, at]`` (the state "as of" ``at``)."""
    return events.remaining_volumes(events.order_events(log, 0, at_us))


def remaining_volumes(spark: SparkSession, folder: str, t1: str | int = 0, t2: str | int = ONE_PM) -> DataFrame:
    """Net unfilled volume of every order key over ``(t1, t2]``, all books at once."""
    log = Tables(spark, folder).order_log()
    return events.remaining_volumes(events.order_events(log, time_arg(t1), time_arg(t2)))


def negative_remainders(spark: SparkSession, folder: str, at: str | int = ONE_PM) -> DataFrame:
    """Order keys whose net volume is negative as of ``at``: over-cancelled,
    orphaned or filled at another price. They never enter the ladder."""
    rem = remainders_asof(Tables(spark, folder).order_log(), time_arg(at))
    return rem.where(F.col("remaining_volume") < 0)


def order_book(spark: SparkSession, folder: str, at: str | int = ONE_PM) -> DataFrame:
    """Price ladder of every book as of ``at``: buy and sell volume per price."""
    rem = remainders_asof(Tables(spark, folder).order_log(), time_arg(at))
    return book.price_ladder(book.live_orders(rem))


def _snapshot_quotes(log: DataFrame, at_us: int) -> DataFrame:
    live = book.live_orders(remainders_asof(log, at_us))
    return book.best_quotes(live)


def spread_snapshot(spark: SparkSession, folder: str, at: str | int = ONE_PM) -> DataFrame:
    """Best bid, best ask and relative spread of every book as of ``at``.

    Every book with any record gets a row; an empty side gives NULLs.
    """
    log = Tables(spark, folder).order_log()
    quotes = _snapshot_quotes(log, time_arg(at))
    return book.with_spread(
        book.books_of(log).join(quotes, BOOK, "left").select(*BOOK, "bid", "ask")
    )


def top_of_book_snapshot(spark: SparkSession, folder: str, at: str | int = ONE_PM) -> DataFrame:
    """Best bid and ask of every book with volume and order count at each."""
    log = Tables(spark, folder).order_log()
    levels = book.level_depth(book.live_orders(remainders_asof(log, time_arg(at))))
    lvl = F.struct("price", "volume", "orders")
    best = levels.groupBy(*BOOK).agg(
        F.max(F.when(F.col("buysell") == "B", lvl)).alias("b"),
        F.min(F.when(F.col("buysell") == "S", lvl)).alias("a"),
    )
    joined = book.books_of(log).join(best, BOOK, "left")
    return joined.select(*BOOK, *book.top_of_book_columns(F.col("b"), F.col("a"))).select(
        *BOOK, "bid", "bid_volume", "bid_orders", "ask", "ask_volume", "ask_orders", "spread"
    )


def book_depth_top_levels(spark: SparkSession, folder: str, at: str | int = ONE_PM, depth: int = 5) -> DataFrame:
    """The ``depth`` best price levels on each side of every book as of ``at``."""
    log = Tables(spark, folder).order_log()
    levels = book.level_depth(book.live_orders(remainders_asof(log, time_arg(at))))
    return book.ranked_levels(levels, depth=depth).select(
        *BOOK, "buysell", F.col("level").cast("int").alias("level"), "price", "volume", "orders"
    )


def cumulative_depth_snapshot(spark: SparkSession, folder: str, at: str | int = ONE_PM) -> DataFrame:
    """Depth chart: cumulative resting volume per side from the best price out."""
    log = Tables(spark, folder).order_log()
    levels = book.level_depth(book.live_orders(remainders_asof(log, time_arg(at))))
    ranked = book.ranked_levels(levels)
    w = (
        Window.partitionBy(*BOOK, "buysell")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranked.select(
        *BOOK,
        "buysell",
        F.col("level").cast("int").alias("level"),
        "price",
        "volume",
        F.sum("volume").over(w).alias("cumulative_volume"),
    )


def ladder_diff(spark: SparkSession, folder: str, t1: str | int = NOON, t2: str | int = ONE_PM) -> DataFrame:
    """How each book's ladder changed between two instants, level by level.

    Both ladders come from one pass: each order's remainder at ``t1`` and at
    ``t2`` are two conditional sums of the same aggregation.
    """
    a, b = time_arg(t1), time_arg(t2)
    ev = events.order_events(Tables(spark, folder).order_log(), 0, max(a, b))
    sv, t = F.col("signed_volume"), F.col("t_us")
    rem = ev.groupBy(*ORDER).agg(
        F.sum(F.when(t <= a, sv)).alias("r1"),
        F.sum(F.when(t <= b, sv)).alias("r2"),
    )
    ok = F.col("buysell").isin("B", "S") & F.col("price").isNotNull()
    live1 = F.when(ok & (F.col("r1") > 0), F.col("r1")).otherwise(0)
    live2 = F.when(ok & (F.col("r2") > 0), F.col("r2")).otherwise(0)
    is_b = F.col("buysell") == "B"
    levels = (
        rem.where(ok & ((F.col("r1") > 0) | (F.col("r2") > 0)))
        .groupBy(*BOOK, "price")
        .agg(
            F.sum(F.when(is_b, live2 - live1).otherwise(0)).alias("buy_change"),
            F.sum(F.when(~is_b, live2 - live1).otherwise(0)).alias("sell_change"),
        )
    )
    return levels.where((F.col("buy_change") != 0) | (F.col("sell_change") != 0))


def session_times(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Per trading day, the calendar time ``column`` (open or close) in µs.

    The calendar holds one row per day, so it is bounded and broadcast.
    """
    days = Tables(spark, folder).trading_days()
    return F.broadcast(
        days.select("session_date", parse_time_of_day(column).alias("at_us")).where(F.col("at_us").isNotNull())
    )


def events_until_session_time(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Deduplicated events up to the calendar time ``column`` of their day, with that time as ``at_us``."""
    log = Tables(spark, folder).order_log()
    at = session_times(spark, folder, column)
    cols = ["record_no", *ORDER, "order_time", "action", "volume"]
    ev = events.with_signed_volume(events.with_event_time(log.select(*cols))).join(at, "session_date")
    ev = ev.where((F.col("t_us") > 0) & (F.col("t_us") <= F.col("at_us")))
    return events.distinct_records(ev.drop("order_time"))


def _remainders_at_session_time(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return events.remaining_volumes(events_until_session_time(spark, folder, column))


def session_close_book(spark: SparkSession, folder: str) -> DataFrame:
    """Every book's ladder at its session's official close from the calendar."""
    live = book.live_orders(_remainders_at_session_time(spark, folder, "close_time"))
    return book.price_ladder(live)


def session_open_book(spark: SparkSession, folder: str) -> DataFrame:
    """Every book's ladder at its session's official open, from pre-open events."""
    live = book.live_orders(_remainders_at_session_time(spark, folder, "open_time"))
    return book.price_ladder(live)


def session_close_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders still live at each session's close, with their remaining volume."""
    return book.live_orders(_remainders_at_session_time(spark, folder, "close_time"))


def session_close_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Each book's best quotes and spread at its session's official close."""
    log = Tables(spark, folder).order_log()
    close = session_times(spark, folder, "close_time").withColumnRenamed("at_us", "close_us")
    quotes = book.best_quotes(book.live_orders(_remainders_at_session_time(spark, folder, "close_time")))
    books = book.books_of(log).join(close, "session_date")
    return book.with_spread(
        books.join(quotes, BOOK, "left").select(*BOOK, "close_us", "bid", "ask")
    )


def listed_spread_snapshot(spark: SparkSession, folder: str, at: str | int = ONE_PM) -> DataFrame:
    """Spread as of ``at`` for every listed instrument on every trading day.

    Empty books are included with NULL quotes; unlisted codes and closed days
    are left out. The calendar is bounded (one row per day) and broadcast, so
    pairing it with the instrument list is a map-side product.
    """
    t = Tables(spark, folder)
    days = F.broadcast(t.trading_days().where(F.col("day_kind").isin("regular", "short")).select("session_date"))
    books = t.instruments().select("security_code").crossJoin(days)
    quotes = _snapshot_quotes(t.order_log(), time_arg(at))
    return book.with_spread(books.join(quotes, BOOK, "left").select(*BOOK, "bid", "ask"))


def remainder_state_merge(
    spark: SparkSession, folder: str, a: str | int = NOON, b: str | int = ONE_PM, out: str | None = None
) -> DataFrame:
    """Advances a saved per-order state by a later slice and saves the result.

    The state as of ``a`` is written as a table, read back, merged with the
    remainders of ``(a, b]`` and written again as the new saved state, which
    is returned. Writing the state cuts the lineage, so a lost executor never
    forces the earlier slice to be recomputed. The result equals the
    remainders as of ``b``.
    """
    root = out or run_folder(spark, "remainder-state")
    log = Tables(spark, folder).order_log()
    t_a, t_b = time_arg(a), time_arg(b)
    remainders_asof(log, t_a).write.mode("overwrite").parquet(f"{root}/state_a")
    saved = spark.read.parquet(f"{root}/state_a")
    delta = events.remaining_volumes(events.order_events(log, t_a, t_b))
    events.merge_remainders(saved, delta).write.mode("overwrite").parquet(f"{root}/state_b")
    return spark.read.parquet(f"{root}/state_b")
