"""Jobs on how deep and how steady the book is: queues, levels, regimes and the cost of size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.operators import events, grid
from bookdepth.operators.grid import GRID_COLUMNS, Grid
from bookdepth.operators.running import sums_before
from bookdepth.plans.series import MINUTE_MS, NOON, ONE_PM, SESSION_CLOSE, SESSION_OPEN, grid_inputs, levels_of
from bookdepth.plans.snapshots import events_until_session_time
from bookdepth.schema import BOOK, BUY, EXECUTE, LEVEL, ORDER, PLACE, SELL
from bookdepth.sources.tables import Tables


def order_queue_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and orders that stood ahead of each new order at its price, and how much of it was executed.

    An order joins the queue behind all that rests at its side and price just
    before. The queue is a running sum of what every event adds to it, less the
    part of the order's own key, which can have rested there before. Market
    orders, at price 0, don't queue.
    """
    ev = events.order_events(Tables(spark, folder).order_log(), 0)
    ev = ev.where(F.col("buysell").isin(BUY, SELL) & F.col("price").isNotNull())
    key = Window.partitionBy(*ORDER)
    signed = F.coalesce("signed_volume", F.lit(0))
    placed = (F.col("action") == PLACE) & (F.col("volume") > 0) & (F.col("price") > 0)
    executed = F.sum(F.when(F.col("action") == EXECUTE, F.col("volume")))
    rows = ev.select(
        "record_no", *ORDER, "t_us", "volume",
        F.coalesce(placed, F.lit(False)).alias("placed"),
        signed.alias("d"),
        F.sum(signed).over(key.orderBy("t_us", "record_no").rowsBetween(Window.unboundedPreceding, 0)).alias("r"),
        F.greatest(F.sum(signed).over(key.orderBy("t_us").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("own"),
        F.coalesce(executed.over(key.orderBy("t_us").rangeBetween(0, Window.unboundedFollowing)), F.lit(0)).alias("executed"),
    )
    left, had = F.greatest("r", F.lit(0)), F.greatest(F.col("r") - F.col("d"), F.lit(0))
    rows = rows.withColumns({"queue": left - had, "orders": F.sign(left).cast("bigint") - F.sign(had).cast("bigint")})
    queued = sums_before(rows.where("placed or queue != 0"), LEVEL, ["queue", "orders"])
    return queued.where("placed").select(
        "record_no", *BOOK, "t_us", "buysell", "order_no", "price", "volume",
        (F.col("queue_before") - F.col("own")).alias("queue_volume"),
        (F.col("orders_before") - F.sign("own").cast("bigint")).alias("queue_orders"),
        "executed",
    )


def level_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """How often each price level came to life and emptied before its session's close, and for how long it lived.

    Only the instants at which a level comes to life or empties matter. They
    alternate, so a life lasts until the next of them, or until the close.
    """
    ev = events_until_session_time(spark, folder, "close_time")
    whole = grid.grid_columns(F.lit(0).cast("bigint"), F.col("at_us"), F.lit(1).cast("bigint"))
    levels = levels_of(ev.withColumns(whole), BOOK)
    live, was = F.col("orders") > 0, F.col("orders") - F.col("dn") > 0
    following = F.lead("k").over(Window.partitionBy(*LEVEL).orderBy("k"))
    turns = levels.where(live != was).select(*LEVEL, live.alias("live"), (F.coalesce(following, "g_end") - F.col("k")).alias("us"))
    life = F.when(F.col("live"), F.col("us"))
    return turns.groupBy(*LEVEL).agg(
        F.count(life).alias("lives"), F.count(F.when(~F.col("live"), 1)).alias("times_emptied"),
        F.sum(life).alias("live_us"), F.max(life).alias("longest_us"),
    )


def spread_regimes(
    spark: SparkSession, folder: str, start: str = SESSION_OPEN, end: str = SESSION_CLOSE, freq_ms: int = MINUTE_MS
) -> DataFrame:
    """Unbroken runs of ticks at which a book is normal, crossed (or locked), one-sided or empty.

    Regimes are compared only where the book changed; quiet ticks are never
    written out.
    """
    ev, books = grid_inputs(Tables(spark, folder).order_log(), Grid.of(start, end, freq_ms))
    best = grid.best_level_changes(levels_of(ev, BOOK), books, BOOK)
    bid, ask = F.col("b.price"), F.col("a.price")
    regime = (
        F.when(bid >= ask, "crossed").when(bid < ask, "normal")
        .when(bid.isNull() & ask.isNull(), "empty").otherwise("one_sided")
    )
    pairs = grid.with_previous(best, BOOK, F.struct("k", regime.alias("regime")))
    starts = pairs.where(F.col("old").isNull() | (F.col("now.regime") != F.col("old.regime")))
    following = F.lead("now.k").over(Window.partitionBy(*BOOK).orderBy("now.k"))
    runs = starts.select(*BOOK, *GRID_COLUMNS, "now.*", (F.coalesce(following, F.col("g_n") + 1) - 1).alias("end_k"))
    return runs.select(
        *BOOK, F.col("k").alias("start_k"), "end_k",
        grid.tick_time("k").alias("start_us"), grid.tick_time("end_k").alias("end_us"),
        "regime", (F.col("end_k") - F.col("k") + 1).alias("ticks"),
    )


def sweep_cost_series(
    spark: SparkSession, folder: str, start: str = NOON, end: str = ONE_PM, freq_ms: int = MINUTE_MS,
    quantities: tuple[int, ...] = (100, 1000),
) -> DataFrame:
    """Average price at which each book would fill a large order at once, at each tick.

    Volume is summed from the best price outward; a level gives what is still
    missing when it is reached. Both directions and all quantities come from one
    pass over the levels, which is as many rows as the ladders of the series have.
    """
    ev, books = grid_inputs(Tables(spark, folder).order_log(), Grid.of(start, end, freq_ms))
    spans = books.withColumns({"k": F.lit(0).cast("bigint"), "next_k": F.col("g_n") + 1})
    ticks = grid.each_tick(spans, [*BOOK, *GRID_COLUMNS])
    levels = grid.levels_on_grid(levels_of(ev, BOOK), BOOK).drop("orders").unionByName(ticks, allowMissingColumns=True)
    is_buy = F.col("buysell") == BUY
    outward = Window.partitionBy(*BOOK, "k", "buysell").orderBy(F.when(is_buy, -F.col("price")).otherwise(F.col("price")))
    nearer = F.coalesce(F.sum("depth").over(outward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.repartition(*BOOK, "k").withColumn("nearer", nearer)
    sums, rows = [], []
    for direction, side in (("buy", SELL), ("sell", BUY)):
        for quantity in quantities:
            taken = F.when(F.col("buysell") == side, F.greatest(F.least("depth", F.lit(quantity) - F.col("nearer")), F.lit(0)))
            name = f"{direction}_{quantity}"
            sums += [F.sum(taken).alias(name), F.sum(taken.cast("decimal(18,0)") * F.col("price")).cast("double").alias(f"{name}_value")]
            filled = F.coalesce(name, F.lit(0)).cast("bigint")
            rows.append(F.struct(
                F.lit(direction).alias("direction"), F.lit(quantity).cast("bigint").alias("quantity"), filled.alias("filled"),
                F.when(filled > 0, F.col(f"{name}_value") / filled).alias("avg_price"),
            ))
    bid, ask = F.max(F.when(is_buy, F.col("price"))).cast("double"), F.min(F.when(~is_buy, F.col("price"))).cast("double")
    books = levels.groupBy(*BOOK, "k", *GRID_COLUMNS).agg(((bid + ask) / 2).alias("mid"), *sums)
    return books.select(*BOOK, "k", grid.tick_time().alias("tick_us"), "mid", F.inline(F.array(*rows))).select(
        *BOOK, "k", "tick_us", "direction", "quantity", "filled", "avg_price", "mid"
    )
