"""Jobs on what was traded: at which cost, at which prices, and how order flow moves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.operators import events, grid
from bookdepth.operators.grid import GRID_COLUMNS, Grid
from bookdepth.plans import quotes
from bookdepth.plans.series import MINUTE_MS, SESSION_CLOSE, SESSION_OPEN
from bookdepth.plans.snapshots import session_close_spread
from bookdepth.schema import BOOK, BUY, EXECUTE, SELL
from bookdepth.sources.tables import Tables


def execution_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Every execution with the quotes just before it, and how much worse than the mid price it traded.

    A quote counts if it stood a microsecond earlier, so nothing that happened
    at the same time does. ``cost`` is a share of the mid price, positive for a
    buyer above it and a seller below it. Market orders, which log a price of 0,
    are left out.
    """
    log = Tables(spark, folder).order_log()
    ev = events.order_events(log, 0, extra=["trade_price"])
    executed = ev.where((F.col("action") == EXECUTE) & F.col("buysell").isin(BUY, SELL) & (F.col("trade_price") > 0))
    ticks = executed.select(
        *BOOK, (F.col("t_us") - 1).alias("tick_us"), "record_no", "t_us", "buysell", "order_no", "trade_price", "volume"
    )
    mid, price = (F.col("bid") + F.col("ask")) / 2, F.col("trade_price").cast("double")
    over = F.when(F.col("buysell") == BUY, price - mid).otherwise(mid - price)
    return quotes.quotes_at(quotes.best_quotes(log), ticks).select(
        "record_no", *BOOK, "t_us", "buysell", "order_no", "trade_price", "volume", "bid", "ask",
        F.when(mid != 0, over / mid).alias("cost"),
    )


def daily_market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Prices, volume and turnover of every listed instrument on every trading day, with its closing quotes.

    A day's trades are one aggregate that tasks fill in part and merge; the
    first and last trade are the least and greatest by time and record number.
    Instruments without trades have a row too. The calendar (a row per day) is
    bounded and broadcast.
    """
    t = Tables(spark, folder)
    cols = ["record_no", *BOOK, "order_time", "volume", "trade_price"]
    trades = t.order_log().where((F.col("action") == EXECUTE) & (F.col("trade_price") > 0) & (F.col("volume") > 0)).select(*cols)
    trades = events.distinct_by_record(events.with_event_time(trades).where(F.col("t_us") > 0).drop("order_time"))
    trade = F.struct("t_us", "record_no", "trade_price")
    traded = trades.groupBy(*BOOK).agg(
        F.min(trade)["trade_price"].alias("open_price"), F.max("trade_price").alias("high_price"),
        F.min("trade_price").alias("low_price"), F.max(trade)["trade_price"].alias("close_price"),
        F.count("*").alias("trades"), F.sum("volume").alias("volume"),
        F.sum(F.col("trade_price") * F.col("volume").cast("decimal(18,0)")).cast("double").alias("turnover"),
    )
    days = F.broadcast(t.trading_days().where(F.col("day_kind").isin("regular", "short")).select("session_date"))
    listed = t.instruments().select("security_code", "currency").crossJoin(days)
    close = session_close_spread(spark, folder).drop("close_us")
    return listed.join(traded, BOOK, "left").join(close, BOOK, "left").select(
        *BOOK, "currency", "open_price", "high_price", "low_price", "close_price",
        F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("volume", F.lit(0)).alias("volume"),
        F.coalesce("turnover", F.lit(0.0)).alias("turnover"), (F.col("turnover") / F.col("volume")).alias("vwap"),
        "bid", "ask", "spread",
    )


def flow_bars(log: DataFrame, bars: Grid) -> DataFrame:
    """Order flow at the best quotes and mid-price return of every book in each bar that has both mid prices.

    Volume that joins the best bid or leaves the best ask counts as buying, the
    reverse as selling. Only changes of the best levels are read; those of one
    bar meet in one row, whatever the number of a book's changes.
    """
    best = quotes.best_quotes(log)
    pairs = grid.with_grid(grid.with_previous(best, BOOK, F.struct("k", "next_k", "b", "a")), bars)
    (b, a), (b0, a0) = ((F.col(f"{when}.b"), F.col(f"{when}.a")) for when in ("now", "old"))
    part = lambda holds, level: F.when(holds, level["volume"]).otherwise(0)
    flow = (
        part(b["price"] >= b0["price"], b) - part(b["price"] <= b0["price"], b0)
        - part(a["price"] <= a0["price"], a) + part(a["price"] >= a0["price"], a0)
    )
    whole = b["price"].isNotNull() & a["price"].isNotNull() & b0["price"].isNotNull() & a0["price"].isNotNull()
    flows = pairs.where(whole & (F.col("now.k") <= bars.end_us)).select(*BOOK, grid.tick_of("now.k").alias("bar"), flow.alias("flow"))

    mid = (b["price"].cast("double") + a["price"].cast("double")) / 2
    spans = pairs.where(mid.isNotNull()).select(
        *BOOK, mid.alias("mid"), grid.tick_of("now.k").alias("k"), F.least(grid.tick_of("now.next_k"), F.col("g_n") + 1).alias("next_k")
    )
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("k").alias("bar"), F.col("mid").alias("last"), none.alias("first")),
        F.struct((F.col("k") + 1).alias("bar"), none.alias("last"), F.col("mid").alias("first")),
    )
    mids = grid.each_tick(spans.where("k < next_k"), [*BOOK, "mid"]).select(*BOOK, F.inline(sides))
    return (
        mids.unionByName(flows, allowMissingColumns=True)
        .groupBy(*BOOK, "bar")
        .agg(F.coalesce(F.sum("flow"), F.lit(0)).alias("flow"), F.max("first").alias("first"), F.max("last").alias("last"))
        .where((F.col("first") != 0) & F.col("last").isNotNull())
        .select(*BOOK, "bar", "flow", (F.col("last") / F.col("first") - 1).alias("return"))
    )


def order_flow_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly order flow moves each instrument's mid price: a line fitted over all bars of its sessions.

    The fit comes from moments that tasks merge. ``slope`` is NULL where the
    flow never varies, ``r2`` also where the return never does.
    """
    bars = flow_bars(Tables(spark, folder).order_log(), Grid.of(SESSION_OPEN, SESSION_CLOSE, MINUTE_MS))
    varies = lambda c: F.min(c) != F.max(c)
    return bars.groupBy("security_code").agg(
        F.count("*").alias("samples"),
        F.when(varies("flow"), F.regr_slope("return", "flow")).alias("slope"),
        F.when(varies("flow") & varies("return"), F.regr_r2("return", "flow")).alias("r2"),
    )
