"""Books sampled on a regular time grid, in one Spark plan.

A grid is ``start, start + step, ...`` with the last tick clamped to ``end``:
``k = 0..N`` with ``N = max(1, ceil((end - start) / step))`` and
``tick_k = min(start + k * step, end)``. Tick 0 holds everything up to
``start``; tick ``k > 0`` holds the slice ``(tick_{k-1}, tick_k]``.

Rather than rebuilding a book per tick, the plan works with changes:

1. each event gets its tick arithmetically (no join with the grid);
2. signed volume is summed per (order key, tick) and a running sum per order
   key gives its remainder after each tick where it changed;
3. the change in an order's *live* contribution, ``max(r, 0) - max(r - d, 0)``,
   is summed per (level, tick), and a running sum per level gives the level's
   depth and live order count after each tick where it changed;
4. quotes are only evaluated at ticks where some level of the book changed,
   then carried forward over the quiet ticks.

Windows run per order key or per level over at most ``N + 1`` pre-aggregated
rows, so their size is bounded by the grid, not by the events, and a busy
instrument spreads over all its orders and levels. Grid parameters travel as
columns (``g_start``, ``g_end``, ``g_step``, ``g_n``), so one plan serves a
constant grid for every book, one grid per trading session, or one per
request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.functions.quotes import relative_spread
from bookdepth.functions.timeofday import format_time_label, time_arg
from bookdepth.operators.book import top_of_book_columns
from bookdepth.operators.events import spread_by
from bookdepth.schema import BUY, SELL

GRID_COLUMNS = ["g_start", "g_end", "g_step", "g_n"]
ORDER_TAIL = ["buysell", "order_no", "price"]
#: Ticks are numbered and expanded in slices of at least this many, and a grid has at most SLICES of them.
SLICE_TICKS, SLICES = 4096, 256
#: Best levels are found in regions of 2 ** REGION_BITS change ticks each.
REGION_BITS = 11


@dataclass(frozen=True)
class Grid:
    """A regular sampling grid in microseconds since midnight."""

    start_us: int
    end_us: int
    step_us: int

    @classmethod
    def of(cls, start: str | int, end: str | int, freq_ms: int) -> Grid:
        """Grid from ``start`` to ``end`` every ``freq_ms`` milliseconds."""
        s, e = time_arg(start), time_arg(end)
        if freq_ms is None or freq_ms <= 0:
            raise ValueError(f"step must be a positive number of milliseconds, got {freq_ms!r}")
        if s > e:
            raise ValueError("start is after end")
        return cls(s, e, int(freq_ms) * 1000)

    @property
    def n(self) -> int:
        return max(1, -(-(self.end_us - self.start_us) // self.step_us))

    def columns(self) -> dict[str, Column]:
        return {
            "g_start": F.lit(self.start_us).cast("bigint"),
            "g_end": F.lit(self.end_us).cast("bigint"),
            "g_step": F.lit(self.step_us).cast("bigint"),
            "g_n": F.lit(self.n).cast("bigint"),
        }


def grid_columns(start: Column, end: Column, step: Column) -> dict[str, Column]:
    """Per-row grid parameters from columns (all in microseconds)."""
    n = F.greatest(F.lit(1).cast("bigint"), F.ceil((end - start) / step).cast("bigint"))
    return {"g_start": start, "g_end": end, "g_step": step, "g_n": n}


def with_grid(df: DataFrame, grid: Grid) -> DataFrame:
    return df.withColumns(grid.columns())


def tick_of(t_us: Column | str = "t_us") -> Column:
    """Tick index of an event time: 0 up to ``start``, else ``ceil((t - start) / step)``."""
    t = F.col(t_us) if isinstance(t_us, str) else t_us
    g_start, g_step = F.col("g_start"), F.col("g_step")
    return F.when(t <= g_start, F.lit(0).cast("bigint")).otherwise(
        ((t - g_start + g_step - 1) / g_step).cast("bigint")
    )


def tick_time(k: Column | str = "k") -> Column:
    kk = F.col(k) if isinstance(k, str) else k
    return F.least(F.col("g_start") + kk * F.col("g_step"), F.col("g_end"))


# ---------------------------------------------------------------------------
# Orders


def order_tick_deltas(events: DataFrame, key: list[str]) -> DataFrame:
    """Summed signed volume ``d`` per (order key, tick), zero and NULL sums dropped.

    ``events`` carries ``key``, the order tail (side, order number, price),
    ``t_us``, ``signed_volume`` and the grid columns. Only events in
    ``(0, end]`` count.
    """
    ev = events.where(
        (F.col("t_us") > 0) & (F.col("t_us") <= F.col("g_end")) & F.col("signed_volume").isNotNull()
    ).withColumn("k", tick_of())
    return (
        ev.groupBy(*key, *ORDER_TAIL, "k", *GRID_COLUMNS)
        .agg(F.sum("signed_volume").alias("d"))
        .where(F.col("d") != 0)
    )


def running_remainders(deltas: DataFrame, key: list[str]) -> DataFrame:
    """Adds ``remaining_volume``, the running sum of ``d`` per order key by tick."""
    w = (
        Window.partitionBy(*key, *ORDER_TAIL)
        .orderBy("k")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return deltas.withColumn("remaining_volume", F.sum("d").over(w))


# ---------------------------------------------------------------------------
# Levels


def level_changes(running: DataFrame, key: list[str]) -> DataFrame:
    """Depth and live order count of each (side, price) level after each tick
    where it changed, with ``next_k``, the tick of its next change (``N + 1``
    if none).

    An order adds ``max(r, 0) - max(r - d, 0)`` to its level's depth, so only
    positive remainders count and an over-cancelled order never drains other
    orders on its level.
    """
    r, d = F.col("remaining_volume"), F.col("d")
    rows = running.where(F.col("buysell").isin(BUY, SELL) & F.col("price").isNotNull()).select(
        *key,
        "buysell",
        "price",
        "k",
        *GRID_COLUMNS,
        (F.greatest(r, F.lit(0)) - F.greatest(r - d, F.lit(0))).alias("dv"),
        ((r > 0).cast("bigint") - (r - d > 0).cast("bigint")).alias("dn"),
    ).where((F.col("dv") != 0) | (F.col("dn") != 0))
    # Dealt out by level, the rows need no other shuffle for the running sums.
    lvl = (
        spread_by(rows, [*key, "buysell", "price"])
        .groupBy(*key, "buysell", "price", "k", *GRID_COLUMNS)
        .agg(F.sum("dv").alias("dv"), F.sum("dn").alias("dn"))
        .where((F.col("dv") != 0) | (F.col("dn") != 0))
    )
    w = Window.partitionBy(*key, "buysell", "price").orderBy("k")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return lvl.select(
        *key,
        "buysell",
        "price",
        "k",
        *GRID_COLUMNS,
        "dv",
        "dn",
        F.sum("dv").over(run).alias("depth"),
        F.sum("dn").over(run).alias("orders"),
        F.coalesce(F.lead("k").over(w), F.col("g_n") + 1).alias("next_k"),
    )


def levels_on_grid(levels: DataFrame, key: list[str]) -> DataFrame:
    """Every live level at every tick, from the change rows.

    Rows grow with live levels times ticks, so use it for coarse grids or
    where that is the output itself (a ladder per tick).
    """
    return each_tick(levels.where(F.col("depth") > 0), [*key, "buysell", "price", "depth", "orders", *GRID_COLUMNS])


# ---------------------------------------------------------------------------
# Quotes


def span_blocks(start: Column, stop: Column) -> Column:
    """Array of (size, block): the power-of-two blocks that make up ``[start, stop)``.

    Block ``b`` of size ``j`` holds the integers from ``b * 2**j`` up to
    ``(b + 1) * 2**j``. A span of n integers needs at most ``2 log2(n)`` blocks.
    """

    def of_size(j: Column) -> Column:
        one = F.call_function("shiftleft", F.lit(1).cast("bigint"), j)
        first = F.call_function("shiftright", start + one - 1, j)
        end = F.call_function("shiftright", stop, j)
        return F.array(
            F.when((first < end) & (first % 2 == 1), F.struct(j.alias("size"), first.alias("block"))),
            F.when((first < end) & (end % 2 == 1), F.struct(j.alias("size"), (end - 1).alias("block"))),
        )

    sizes = F.sequence(F.lit(0), F.ceil(F.log2(stop - start)).cast("int"))
    return F.array_compact(F.flatten(F.transform(sizes, of_size)))


def _ranked(levels: DataFrame, series: DataFrame, key: list[str]) -> DataFrame:
    """Level changes with ``rank``, the number of earlier change ticks of their
    series, and ``ticks``, their total. Tick 0 of every series is added.

    Ticks are numbered within slices of the grid and the slices' counts added
    up afterwards, so a busy series spreads over many tasks.
    """
    first = series.select(*key, F.lit(0).cast("bigint").alias("k"), *GRID_COLUMNS)
    width = F.greatest(F.lit(SLICE_TICKS), F.ceil((F.col("g_n") + 1) / SLICES))
    rows = (
        levels.select(*key, "buysell", "price", "depth", "orders", "k", *GRID_COLUMNS)
        .unionByName(first, allowMissingColumns=True)
        .withColumn("slice", F.floor(F.col("k") / width))
        .withColumn("rank", F.dense_rank().over(Window.partitionBy(*key, "slice").orderBy("k")))
    )
    whole = Window.partitionBy(*key)
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*key, "slice").agg(F.max("rank").alias("n")).select(
        *key,
        "slice",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(whole).alias("ticks"),
    )
    return rows.join(slices, [*key, "slice"]).withColumn("rank", F.col("before") + F.col("rank") - 1)


def best_level_changes(levels: DataFrame, series: DataFrame, key: list[str]) -> DataFrame:
    """Best bid and ask levels of every series at each tick where its book changed.

    Returns ``key``, ``rank`` (0 for the series' first such tick, and so on),
    ``k``, ``next_k`` and the grid columns, with ``b`` and ``a`` structs of
    (price, volume, orders) for the best bid and ask; a struct is NULL when its
    side is empty. Tick 0 is always present.

    A level is live over a span of change ticks. Spans are cut at the borders of
    fixed regions of ticks, and all that concerns a region is sent to one task.
    There, each span is cut into power-of-two blocks, the best level of every
    block is kept, and a tick takes the best of the blocks around it. With n
    changes, about n rows are shuffled, and n log n stay within their tasks,
    however many levels are live at once.
    """
    by_level = Window.partitionBy(*key, "buysell", "price").orderBy("k")
    rank, region, level = F.col("rank"), F.col("region"), F.struct("price", F.col("depth").alias("volume"), "orders")
    region_of = lambda at: F.shiftright(at, REGION_BITS)
    stop = F.coalesce(F.lead("rank").over(by_level), F.col("ticks"))
    last = F.when(F.col("depth") > 0, F.col("stop") - 1).otherwise(rank)
    point = lambda at, **k: F.when(region_of(at) == region, F.struct(F.lit(0).alias("size"), at.alias("block"), *(
        k.get(c, F.lit(None)).cast("bigint").alias(c) for c in ("k", "next_k")), F.lit(False).alias("live")))
    span = F.transform(F.col("span"), lambda s: F.struct(
        s["size"].alias("size"), s["block"].alias("block"), F.lit(None).cast("bigint").alias("k"),
        F.lit(None).cast("bigint").alias("next_k"), F.lit(True).alias("live")))
    marks = F.array_compact(F.concat(F.array(point(rank, k=F.col("k")), point(rank - 1, next_k=F.col("k"))), span))
    start = F.greatest(rank, F.shiftleft(region, REGION_BITS))
    end = F.least(F.col("stop"), F.shiftleft(region + 1, REGION_BITS))
    changes = (
        _ranked(levels, series, key)
        .withColumn("stop", stop)
        # The tick before a change learns when it ends, so its region gets the change too.
        .withColumn("region", F.explode(F.sequence(region_of(F.greatest(rank - 1, F.lit(0))), region_of(last))))
        .select(*key, *GRID_COLUMNS, "region", "buysell", "price", "depth", "orders", "k", "rank", "stop")
    )
    blocks = (
        spread_by(changes, [*key, "region"])
        .withColumn("span", F.when((F.col("depth") > 0) & (start < end), span_blocks(start, end)).otherwise(F.array()))
        .select(*key, *GRID_COLUMNS, "region", "buysell", level.alias("level"), F.explode(marks).alias("m"))
        .select(
            *key, *GRID_COLUMNS, "region", "m.*",
            F.when(F.col("m.live") & (F.col("buysell") == BUY), F.col("level")).alias("b"),
            F.when(F.col("m.live") & (F.col("buysell") == SELL), F.col("level")).alias("a"),
        )
    )
    best = [F.max("k").alias("k"), F.max("next_k").alias("next_k"), F.max("b").alias("b"), F.min("a").alias("a")]
    first = F.expr("shiftleft(block, size)")
    ticks = F.sequence(first, F.expr("shiftleft(block + 1, size)") - 1)
    return (
        blocks.groupBy(*key, *GRID_COLUMNS, "region", "size", "block")
        .agg(*best)
        .select(*key, *GRID_COLUMNS, "region", "k", "next_k", "b", "a", F.explode(ticks).alias("rank"))
        .groupBy(*key, *GRID_COLUMNS, "region", "rank")
        .agg(*best)
        .drop("region")
        .where(F.col("k").isNotNull())
        .withColumn("next_k", F.coalesce("next_k", F.col("g_n") + 1))
    )


def with_previous(best: DataFrame, key: list[str], value: Column) -> DataFrame:
    """``value`` at every change tick of a series (``now``) beside the one before it (``old``, NULL at the first).

    Each row meets the one before it by rank, so no series has to fit one task.
    """
    pairs = F.array(
        F.struct(F.col("rank").alias("at"), F.col("value").alias("now"), F.lit(None).alias("old")),
        F.struct((F.col("rank") + 1).alias("at"), F.lit(None).alias("now"), F.col("value").alias("old")),
    )
    return (
        best.select(*key, *GRID_COLUMNS, "rank", value.alias("value"))
        .select(*key, *GRID_COLUMNS, F.inline(pairs))
        .groupBy(*key, *GRID_COLUMNS, "at")
        .agg(F.max("now").alias("now"), F.max("old").alias("old"))
        .where(F.col("now").isNotNull())
        .drop("at")
    )


def quote_moves(best: DataFrame, key: list[str]) -> DataFrame:
    """Tick 0 of every series and the ticks where its bid or ask moved: key, k, bid, ask, spread."""
    pairs = with_previous(best, key, F.struct("k", *quote_columns(F.col("b"), F.col("a"))))
    same = F.col("now.bid").eqNullSafe(F.col("old.bid")) & F.col("now.ask").eqNullSafe(F.col("old.ask"))
    return pairs.where(F.col("old").isNull() | ~same).select(*key, *GRID_COLUMNS, "now.*")


def each_tick(spans: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each ``k`` of ``[k, next_k)``. Long spans are cut first, so no long array is built."""
    parts = F.sequence(F.col("k"), F.col("next_k") - 1, F.lit(SLICE_TICKS).cast("bigint"))
    rest = F.least(F.col("part") + SLICE_TICKS, F.col("next_k"))
    return spans.select(*columns, "next_k", F.explode(parts).alias("part")).select(
        *columns, F.explode(F.sequence(F.col("part"), rest - 1)).alias("k")
    )


def expand_to_grid(sparse: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """Dense rows for ticks ``k .. next_k - 1`` of each change row, with
    ``tick_us``; quiet ticks repeat the last change, NULLs included."""
    return each_tick(sparse, [*key, *values, *GRID_COLUMNS]).withColumn("tick_us", tick_time())


def quote_columns(b: Column, a: Column) -> list[Column]:
    """bid, ask and spread from two best-level structs."""
    bid = b["price"].cast("double")
    ask = a["price"].cast("double")
    return [bid.alias("bid"), ask.alias("ask"), relative_spread(bid, ask).alias("spread")]


def quote_series(deltas: DataFrame, series: DataFrame, key: list[str]) -> DataFrame:
    """Quotes of every series at every tick, from its orders' changes per tick."""
    best = best_level_changes(level_changes(running_remainders(deltas, key), key), series, key)
    dense = expand_to_grid(best, key, ["b", "a"])
    return dense.select(
        *key,
        "k",
        "tick_us",
        format_time_label("tick_us").alias("time"),
        *quote_columns(F.col("b"), F.col("a")),
    )


def spread_series(events: DataFrame, series: DataFrame, key: list[str]) -> DataFrame:
    """Spread of every series at every tick: key, k, tick_us, time, bid, ask, spread."""
    return quote_series(order_tick_deltas(events, key), series, key)


def top_of_book_series(events: DataFrame, series: DataFrame, key: list[str]) -> DataFrame:
    """Best bid and ask with their volumes and order counts at every tick."""
    levels = level_changes(running_remainders(order_tick_deltas(events, key), key), key)
    best = best_level_changes(levels, series, key)
    dense = expand_to_grid(best, key, ["b", "a"])
    return dense.select(*key, "k", "tick_us", *top_of_book_columns(F.col("b"), F.col("a")))


def counters_on_grid(changes: DataFrame, series: DataFrame, key: list[str], counters: list[str]) -> DataFrame:
    """Dense per-tick totals from per-tick changes.

    ``changes`` holds ``key``, ``k``, the grid columns and one change column
    per name in ``counters``; the result holds the running total of each at
    every tick of every series (0 before the first change). The running
    window is per series over at most ``N + 1`` rows.
    """
    zero = series.select(
        *key, F.lit(0).cast("bigint").alias("k"), *GRID_COLUMNS,
        *[F.lit(0).cast("bigint").alias(c) for c in counters],
    )
    per_tick = (
        changes.select(*key, "k", *GRID_COLUMNS, *counters)
        .unionByName(zero)
        .groupBy(*key, "k", *GRID_COLUMNS)
        .agg(*[F.sum(c).alias(c) for c in counters])
    )
    w = Window.partitionBy(*key).orderBy("k")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sparse = per_tick.select(
        *key, "k", *GRID_COLUMNS,
        *[F.sum(c).over(run).cast("bigint").alias(c) for c in counters],
        F.coalesce(F.lead("k").over(w), F.col("g_n") + 1).alias("next_k"),
    )
    return expand_to_grid(sparse, key, counters)
