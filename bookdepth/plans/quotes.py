"""Tick-by-tick quotes: every instant at which a book's best quotes change.

These run the grid plan on a one-microsecond grid over the whole day, so
every distinct event time is its own tick. The grid is never expanded: the
plan only evaluates ticks where some level of a book changed, and these jobs
keep the rows where the best bid or ask actually moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.functions.timeofday import time_arg
from bookdepth.operators import book, grid
from bookdepth.operators.grid import Grid
from bookdepth.plans.series import grid_inputs
from bookdepth.schema import BOOK, US_PER_DAY
from bookdepth.sources.tables import Tables

WHOLE_DAY = Grid(0, US_PER_DAY - 1, 1)
#: Quotes and ticks of a book meet in slices of the day this long (microseconds).
SLICE_US = 300_000_000


def level_spans(log: DataFrame) -> DataFrame:
    """Every book's levels as they stood from ``k`` (microseconds of the day) until ``next_k``."""
    ev, _ = grid_inputs(log, WHOLE_DAY)
    return grid.level_changes(grid.running_remainders(grid.order_tick_deltas(ev, BOOK), BOOK), BOOK)


def best_quotes(log: DataFrame) -> DataFrame:
    """Per book, its best levels from ``k`` (microseconds of the day) until ``next_k``."""
    return grid.best_level_changes(level_spans(log), grid.with_grid(book.books_of(log), WHOLE_DAY), BOOK)


def quotes_at(best: DataFrame, ticks: DataFrame) -> DataFrame:
    """``ticks`` (book, ``tick_us`` and more) with the bid, ask and spread standing at their time.

    A quote that lasts over several slices of the day opens each of them, so
    every slice is settled apart from the others.
    """
    first, last = F.floor(F.col("k") / SLICE_US), F.floor((F.col("next_k") - 1) / SLICE_US)
    standing = best.select(
        *BOOK,
        F.struct(*grid.quote_columns(F.col("b"), F.col("a"))).alias("q"),
        F.col("k").alias("since"),
        F.explode(F.sequence(first, last)).alias("slice"),
    ).select(*BOOK, "slice", "q", F.greatest("since", F.col("slice") * SLICE_US).alias("at"))
    asked = ticks.select(
        *BOOK, F.floor(F.col("tick_us") / SLICE_US).alias("slice"), F.col("tick_us").alias("at"),
        F.struct(*(c for c in ticks.columns if c not in BOOK)).alias("tick"),
    )
    so_far = Window.partitionBy(*BOOK, "slice").orderBy("at", F.col("tick").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        standing.unionByName(asked, allowMissingColumns=True)
        .withColumn("q", F.last("q", ignorenulls=True).over(so_far))
        .where(F.col("tick").isNotNull())
        .select(*BOOK, "tick.*", "q.*")
    )


def quote_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every instant at which a book's best bid or best ask changes."""
    moves = grid.quote_moves(best_quotes(Tables(spark, folder).order_log()), BOOK)
    return moves.where(F.col("k") > 0).select(*BOOK, F.col("k").alias("t_us"), "bid", "ask")


def time_weighted_spread(
    spark: SparkSession, folder: str, start: str = "10:00:00", end: str = "18:45:00"
) -> DataFrame:
    """Time-weighted mean relative spread of every book over ``[start, end)``.

    The spread is a step function of time that changes only at quote
    changes; each value is weighted by how long it holds inside the
    interval. ``defined_share`` is the share of the interval with a spread.
    """
    s, e = time_arg(start), time_arg(end)
    log = Tables(spark, folder).order_log()
    spread = grid.quote_columns(F.col("b"), F.col("a"))[2]
    seg = best_quotes(log).select(*BOOK, spread, F.col("k").alias("t0"), F.col("next_k").alias("t1"))
    length = (F.least(F.col("t1"), F.lit(e)) - F.greatest(F.col("t0"), F.lit(s))).cast("double")
    seg = seg.select(*BOOK, "spread", length.alias("len")).where((F.col("len") > 0) & F.col("spread").isNotNull())
    agg = seg.groupBy(*BOOK).agg(
        F.sum(F.col("spread") * F.col("len")).alias("area"), F.sum("len").alias("defined")
    )
    books = log.select(*BOOK).distinct()
    return books.join(agg, BOOK, "left").select(
        *BOOK,
        (F.col("area") / F.col("defined")).alias("avg_spread"),
        F.coalesce(F.col("defined") / float(e - s), F.lit(0.0)).alias("defined_share"),
    )
