"""Jobs that sample every book on a regular time grid.

All of them share one plan (see :mod:`bookdepth.operators.grid`): events are
put on the grid arithmetically, netted per order and tick, turned into level
depth changes and evaluated only where a book changed. Defaults are the usual
report parameters: an hour at one-minute steps from noon, a two-hour
one-second series, and the whole session at one-minute steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.functions.quotes import imbalance
from bookdepth.functions.timeofday import format_time_label, parse_time_of_day
from bookdepth.operators import book, events, grid
from bookdepth.operators.grid import GRID_COLUMNS, Grid
from bookdepth.plans.snapshots import remainders_asof
from bookdepth.schema import BOOK, ORDER
from bookdepth.sources.tables import Tables

NOON, ONE_PM, TWO_PM = "12:00:00", "13:00:00", "14:00:00"
SESSION_OPEN, SESSION_CLOSE = "10:00:00", "18:45:00"
MINUTE_MS, SECOND_MS = 60_000, 1_000


def grid_inputs(log: DataFrame, g: Grid) -> tuple[DataFrame, DataFrame]:
    """Deduplicated events up to the grid end and the list of books, both
    carrying the grid columns. Every book with any record gets a series."""
    ev = grid.with_grid(events.order_events(log, 0, g.end_us), g)
    books = grid.with_grid(book.books_of(log), g)
    return ev, books


def levels_of(ev: DataFrame, key: list[str]) -> DataFrame:
    """Depth of every level of ``ev``'s series at each tick where it changed."""
    return grid.level_changes(grid.running_remainders(grid.order_tick_deltas(ev, key), key), key)


def spread_series_on(log: DataFrame, g: Grid) -> DataFrame:
    """Spread of every book at every tick of ``g``."""
    ev, books = grid_inputs(log, g)
    return grid.spread_series(ev, books, BOOK)


def spread_series(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """Relative bid-ask spread of every book at each tick of a regular grid."""
    return spread_series_on(Tables(spark, folder).order_log(), Grid.of(start, end, freq_ms))


def ticker_series(
    spark: SparkSession, folder: str, tickers: list[str] | None = None,
    start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS,
) -> tuple[DataFrame, DataFrame]:
    """Spread series and closing ladder of one ticker, a list or (None) all.

    The log is filtered where it is read. Named tickers have a book on every
    trading day, with null quotes where they have no events; codes match
    exactly, and a code named twice counts once.
    """
    g, t = Grid.of(start, end, freq_ms), Tables(spark, folder)
    log = t.order_log()
    if tickers is None:
        books = book.books_of(log)
    else:
        codes = sorted(set(tickers))
        log = log.where(F.col("security_code").isin(codes))
        days = t.trading_days().where(F.col("day_kind").isin("regular", "short"))
        books = days.select(F.explode(F.lit(codes)).alias("security_code"), "session_date")
        log = log.join(F.broadcast(days.select("session_date")), "session_date", "left_semi")
    ev = grid.with_grid(events.order_events(log, 0, g.end_us), g)
    series = grid.spread_series(ev, grid.with_grid(books, g), BOOK)
    return series, book.price_ladder(book.live_orders(remainders_asof(log, g.end_us)))


def ticker_spread_series(spark: SparkSession, folder: str, tickers: tuple[str, ...] = ("ZKVH", "IRFN", "ZZZZ")) -> DataFrame:
    """The series of the named tickers, on every trading day."""
    return ticker_series(spark, folder, list(tickers))[0]


def spread_series_1s(spark: SparkSession, folder: str) -> DataFrame:
    """Every book's spread every second over two hours (7,201 samples each)."""
    return spread_series(spark, folder, NOON, TWO_PM, SECOND_MS)


def closing_book(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """The ladder that goes with a spread series: each book's ladder at the end.

    It equals the snapshot ladder at ``end`` whatever the start and step, so
    it is computed as one, after the grid arguments are validated.
    """
    g = Grid.of(start, end, freq_ms)
    live = book.live_orders(remainders_asof(Tables(spark, folder).order_log(), g.end_us))
    return book.price_ladder(live)


def spread_series_changes(
    spark: SparkSession, folder: str, start: str = NOON, end: str = TWO_PM, freq_ms: int = SECOND_MS
) -> DataFrame:
    """Compact series: tick 0 and the ticks where best bid or ask changed.

    Carrying each row forward to the book's next row rebuilds the full
    series. Only ticks where a book's levels changed are candidates, so the
    dense grid is never materialised.
    """
    log = Tables(spark, folder).order_log()
    ev, books = grid_inputs(log, Grid.of(start, end, freq_ms))
    best = grid.best_level_changes(levels_of(ev, BOOK), books, BOOK)
    return grid.quote_moves(best, BOOK).select(
        *BOOK,
        "k",
        grid.tick_time().alias("tick_us"),
        format_time_label(grid.tick_time()).alias("time"),
        "bid",
        "ask",
        "spread",
    )


def top_of_book_series(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """Best bid and ask with their volumes for every book at each tick."""
    ev, books = grid_inputs(Tables(spark, folder).order_log(), Grid.of(start, end, freq_ms))
    return grid.top_of_book_series(ev, books, BOOK).select(
        *BOOK, "k", "tick_us", "bid", "bid_volume", "ask", "ask_volume", "spread"
    )


def book_imbalance_series(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """Order imbalance at the best levels, ``(bid_vol - ask_vol) / (bid_vol + ask_vol)``."""
    tob = top_of_book_series(spark, folder, start, end, freq_ms)
    return tob.select(*BOOK, "k", "tick_us", imbalance("bid_volume", "ask_volume").alias("imbalance"))


def resting_volume_series(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """Total resting volume, order count and level count per side at each tick.

    Side totals are running sums of per-tick level changes, so no level is
    expanded over the grid.
    """
    ev, books = grid_inputs(Tables(spark, folder).order_log(), Grid.of(start, end, freq_ms))
    lv = levels_of(ev, BOOK)
    alive = (F.col("depth") > 0).cast("bigint") - ((F.col("depth") - F.col("dv")) > 0).cast("bigint")
    is_b = F.col("buysell") == "B"
    changes = lv.select(
        *BOOK, "k", *GRID_COLUMNS,
        F.when(is_b, F.col("dv")).otherwise(0).alias("bid_volume"),
        F.when(is_b, F.col("dn")).otherwise(0).alias("bid_orders"),
        F.when(is_b, alive).otherwise(0).alias("bid_levels"),
        F.when(~is_b, F.col("dv")).otherwise(0).alias("ask_volume"),
        F.when(~is_b, F.col("dn")).otherwise(0).alias("ask_orders"),
        F.when(~is_b, alive).otherwise(0).alias("ask_levels"),
    )
    counters = ["bid_volume", "bid_orders", "bid_levels", "ask_volume", "ask_orders", "ask_levels"]
    return grid.counters_on_grid(changes, books, BOOK, counters).select(*BOOK, "k", "tick_us", *counters)


def ladder_series(
    spark: SparkSession, folder: str, start: str = NOON, end: str = TWO_PM, freq_ms: int = 900_000
) -> DataFrame:
    """The full price ladder of every book at each tick (a coarse grid)."""
    ev, _ = grid_inputs(Tables(spark, folder).order_log(), Grid.of(start, end, freq_ms))
    on_grid = grid.levels_on_grid(levels_of(ev, BOOK), BOOK)
    is_b = F.col("buysell") == "B"
    lad = on_grid.groupBy(*BOOK, "k", *GRID_COLUMNS, "price").agg(
        F.coalesce(F.sum(F.when(is_b, F.col("depth"))), F.lit(0)).cast("bigint").alias("buy"),
        F.coalesce(F.sum(F.when(~is_b, F.col("depth"))), F.lit(0)).cast("bigint").alias("sell"),
    )
    w = Window.partitionBy(*BOOK, "k").orderBy(F.col("price").desc())
    return lad.select(
        *BOOK, "k", grid.tick_time().alias("tick_us"), "price", "buy", "sell",
        F.row_number().over(w).alias("level_rank"),
    )


def depth_near_mid_series(
    spark: SparkSession,
    folder: str,
    start: str = NOON,
    end: str = ONE_PM,
    freq_ms: int = MINUTE_MS,
    band: float = 0.01,
) -> DataFrame:
    """Resting volume within ``band`` of the mid price on each side at each tick."""
    ev, books = grid_inputs(Tables(spark, folder).order_log(), Grid.of(start, end, freq_ms))
    lv = levels_of(ev, BOOK)
    best = grid.best_level_changes(lv, books, BOOK)
    quotes = grid.expand_to_grid(best, BOOK, ["b", "a"]).select(
        *BOOK, "k", "tick_us",
        ((F.col("b.price").cast("double") + F.col("a.price").cast("double")) / 2).alias("mid"),
    )
    on_grid = grid.levels_on_grid(lv, BOOK).select(*BOOK, "k", "buysell", "price", "depth")
    p = F.col("price").cast("double")
    near = (
        on_grid.join(quotes.where(F.col("mid").isNotNull()), [*BOOK, "k"])
        .groupBy(*BOOK, "k")
        .agg(
            F.sum(F.when((F.col("buysell") == "B") & (p >= F.col("mid") * (1 - band)), F.col("depth"))).alias("bd"),
            F.sum(F.when((F.col("buysell") == "S") & (p <= F.col("mid") * (1 + band)), F.col("depth"))).alias("ad"),
        )
    )
    has_mid = F.col("mid").isNotNull()
    return quotes.join(near, [*BOOK, "k"], "left").select(
        *BOOK, "k", "tick_us", "mid",
        F.when(has_mid, F.coalesce(F.col("bd"), F.lit(0))).cast("bigint").alias("bid_depth"),
        F.when(has_mid, F.coalesce(F.col("ad"), F.lit(0))).cast("bigint").alias("ask_depth"),
    )


def running_remainders(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """Each order key's remainder at the grid start and at every tick where it changed."""
    log = Tables(spark, folder).order_log()
    ev, _ = grid_inputs(log, Grid.of(start, end, freq_ms))
    run = grid.running_remainders(grid.order_tick_deltas(ev, BOOK), BOOK)
    return run.select(*ORDER, "k", grid.tick_time().alias("tick_us"), "remaining_volume")


def remainder_state_fold(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """State sizes of the tick-by-tick replay: order keys held and live orders per side.

    Folding slice ``k`` into the saved state equals the running sum per order
    key up to ``k``, so the replay is one window per key, and the state size
    at each tick is a running count of keys entering and leaving.
    """
    log = Tables(spark, folder).order_log()
    ev, books = grid_inputs(log, Grid.of(start, end, freq_ms))
    run = grid.running_remainders(grid.order_tick_deltas(ev, BOOK), BOOK)
    r, d = F.col("remaining_volume"), F.col("d")
    priced = F.col("price").isNotNull()

    def enters(cond_now, cond_before):
        return cond_now.cast("bigint") - cond_before.cast("bigint")

    changes = run.select(
        *BOOK, "k", *GRID_COLUMNS,
        enters(r != 0, (r - d) != 0).alias("state_orders"),
        enters((F.col("buysell") == "B") & priced & (r > 0), (F.col("buysell") == "B") & priced & (r - d > 0))
        .alias("live_bid_orders"),
        enters((F.col("buysell") == "S") & priced & (r > 0), (F.col("buysell") == "S") & priced & (r - d > 0))
        .alias("live_ask_orders"),
    )
    counters = ["state_orders", "live_bid_orders", "live_ask_orders"]
    return grid.counters_on_grid(changes, books, BOOK, counters).select(*BOOK, "k", "tick_us", *counters)


# ---------------------------------------------------------------------------
# Session-long one-minute series and what is derived from it


def session_minute_series(log: DataFrame) -> DataFrame:
    """Every book's spread each minute from the 10:00 open to the 18:45 close."""
    return spread_series_on(log, Grid.of(SESSION_OPEN, SESSION_CLOSE, MINUTE_MS))


def daily_spread_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per book, statistics of its one-minute spread series over the session."""
    s = session_minute_series(Tables(spark, folder).order_log())
    return s.groupBy(*BOOK).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(F.col("spread").isNull(), 1)).alias("null_samples"),
        F.avg("spread").alias("mean_spread"),
        F.min("spread").alias("min_spread"),
        F.max("spread").alias("max_spread"),
        F.max_by("spread", "k").alias("last_spread"),
    )


def crossed_book_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks of the session series at which a book is locked or crossed."""
    s = session_minute_series(Tables(spark, folder).order_log())
    return s.where(F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("bid") >= F.col("ask"))).select(
        *BOOK, "k", "tick_us", "bid", "ask", "spread"
    )


def empty_side_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Per book, how many session ticks had no bids, no asks, or neither."""
    s = session_minute_series(Tables(spark, folder).order_log())
    nb, na = F.col("bid").isNull(), F.col("ask").isNull()
    return s.groupBy(*BOOK).agg(
        F.count(F.when(nb, 1)).alias("no_bid"),
        F.count(F.when(na, 1)).alias("no_ask"),
        F.count(F.when(nb & na, 1)).alias("no_quote"),
    )


def spread_by_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average spread of each instrument by hour of day across all sessions."""
    s = session_minute_series(Tables(spark, folder).order_log()).where(F.col("spread").isNotNull())
    hour = (F.col("tick_us") / 3_600_000_000).cast("int")
    return s.groupBy("security_code", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("spread").alias("mean_spread")
    )


def spread_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of every book's session spread.

    ``percentile_approx`` keeps a bounded sketch per book and merges partial
    sketches, so the rank error is at most ``samples / accuracy``.
    """
    s = session_minute_series(Tables(spark, folder).order_log()).where(F.col("spread").isNotNull())
    q = F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy(*BOOK).agg(F.count(F.lit(1)).alias("samples"), q.alias("q")).select(
        *BOOK, "samples", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def spread_ranking(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per trading day, the ``top`` least liquid books by mean session spread."""
    summary = daily_spread_summary(spark, folder).where(F.col("mean_spread").isNotNull())
    w = Window.partitionBy("session_date").orderBy(F.col("mean_spread").desc(), F.col("security_code"))
    return (
        summary.select("session_date", "security_code", "mean_spread", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("session_date", F.col("rank").cast("int").alias("rank"), "security_code", "mean_spread")
    )


def session_spread_series(spark: SparkSession, folder: str, freq_ms: int = 300_000) -> DataFrame:
    """Spread series of every book over its own session hours from the calendar.

    The calendar (one row per day, so bounded and broadcast) gives each
    session its own grid; the grid travels with the rows as columns.
    """
    t = Tables(spark, folder)
    log = t.order_log()
    step = freq_ms * 1000
    cal = F.broadcast(
        t.trading_days()
        .select(
            "session_date",
            parse_time_of_day("open_time").alias("open_us"),
            parse_time_of_day("close_time").alias("close_us"),
        )
        .where(F.col("open_us").isNotNull() & F.col("close_us").isNotNull() & (F.col("open_us") <= F.col("close_us")))
    )
    gcols = grid.grid_columns(F.col("open_us"), F.col("close_us"), F.lit(step).cast("bigint"))
    cols = ["record_no", *ORDER, "order_time", "action", "volume"]
    ev = events.with_signed_volume(events.with_event_time(log.select(*cols))).join(cal, "session_date")
    ev = ev.where((F.col("t_us") > 0) & (F.col("t_us") <= F.col("close_us")))
    ev = events.distinct_records(ev.drop("order_time")).withColumns(gcols)
    books = book.books_of(log).join(cal, "session_date").withColumns(gcols)
    return grid.spread_series(ev, books, BOOK)
