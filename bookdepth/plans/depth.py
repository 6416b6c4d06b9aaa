"""The log as a feed of price levels, and how books recover after their quotes widen."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.functions.timeofday import time_arg
from bookdepth.operators import book, events, grid
from bookdepth.plans import quotes
from bookdepth.schema import BOOK, EXECUTE, LEVEL
from bookdepth.session import run_folder
from bookdepth.sources.tables import Tables

FEED_SCHEMA = (
    "security_code string, session_date date, buysell string, price decimal(18,6), "
    "t_us bigint, volume bigint, orders bigint, volume_change bigint"
)
#: Changes of a book are searched in runs of 2**14, what these leave open in runs of 2**28, and the rest at once.
RUN_BITS = (14, 28, 62)
#: The gap of a book that lacks a side: wider than any other. Gaps are counted in millionths.
WIDEST = 2**63 - 1


def level_feed(log: DataFrame) -> DataFrame:
    """Every change of resting volume or order count at a price level, with the new values."""
    return quotes.level_spans(log).select(
        *LEVEL, F.col("k").alias("t_us"), F.col("depth").alias("volume"), "orders", F.col("dv").alias("volume_change")
    )


def depth_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The level feed of the whole log, saved as a table and read back.

    Files are sorted by day, instrument and time, with a folder for each day, so
    a reader of one book skips the others. They go to ``out``, or to a new
    folder under the shared one.
    """
    path = out or run_folder(spark, "depth-updates")
    place = ["session_date", "security_code", "t_us"]
    feed = level_feed(Tables(spark, folder).order_log())
    feed.repartitionByRange(*place).sortWithinPartitions(*place).write.partitionBy("session_date").parquet(path)
    return read_feed(spark, path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A saved level feed."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*LEVEL, "t_us", "volume", "orders", "volume_change")


def ladder_at(feed: DataFrame, at: str | int) -> DataFrame:
    """Every book's ladder as of ``at``, from the last change of each level up to then."""
    last = F.max_by("volume", "t_us").alias("remaining_volume")
    levels = feed.where(F.col("t_us") <= time_arg(at)).groupBy(*LEVEL).agg(last)
    return book.price_ladder(levels.where("remaining_volume > 0"))


def _search_run(rows: pd.DataFrame) -> pd.DataFrame:
    """For each row that wants a gap, the time of the first later row whose gap is no wider.

    Rows that still want one wait on a stack. Each wants the gap its book has just
    left, and whoever wanted that much or more has found it by then, so the widest
    wanted gap is always on top. ``lowest`` marks gaps below all earlier ones of the
    run: only these can answer rows of earlier runs first.
    """
    rows = rows.sort_values("k", ignore_index=True)
    times, gaps, wanted, found = (rows[c].tolist() for c in ("k", "gap", "wanted", "found"))
    waiting, lowest, least = [], [], WIDEST
    for i, gap in enumerate(gaps):
        while waiting and wanted[waiting[-1]] >= gap:
            found[waiting.pop()] = times[i]
        lowest.append(gap < least)
        least = min(gap, least)
        if wanted[i]:
            waiting.append(i)
    return rows.assign(found=found, lowest=lowest).astype({"security_code": object})


def recoveries(gaps: DataFrame) -> DataFrame:
    """The rows of ``gaps`` that want a gap, with ``found``: when their book is next as close as that, or -1.

    ``gaps`` has a book's ``rank``, ``k`` (time), ``gap``, ``wanted`` (0 for none) and
    ``found`` (-1). A book is searched in runs of bounded length. What a run leaves
    open meets, in ever longer runs, only the new lows of the others, of which there
    are few; so no task holds a busy book.
    """
    columns = [*BOOK, "rank", "k", "gap", "wanted", "found"]
    schema = "security_code string, session_date date, rank bigint, k bigint, gap bigint, wanted bigint, found bigint, lowest boolean"
    still = (F.col("wanted") > 0) & (F.col("found") < 0)
    out = []
    for bits in RUN_BITS:
        run = F.call_function("shiftright", F.col("rank"), F.lit(bits))
        searched = gaps.select(*columns).groupBy(*BOOK, run).applyInPandas(_search_run, schema).checkpoint()
        out.append(searched.where("wanted > 0 and found >= 0"))
        gaps = searched.where(still | F.col("lowest")).withColumns(
            {"wanted": F.when(still, F.col("wanted")).otherwise(0), "found": F.lit(-1).cast("bigint")}
        )
    return reduce(DataFrame.unionByName, [found.select(*columns) for found in (*out, gaps.where("wanted > 0"))])


def quote_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Every widening of a book's best quotes and how long it took until they were as close as before.

    A book without bids or asks is wider than any other. ``executed`` is the
    volume traded at the same time, which tells trades that took a level from
    cancellations.
    """
    log = Tables(spark, folder).order_log()
    gap = ((F.col("a.price") - F.col("b.price")) * 1_000_000).cast("bigint")
    state = F.struct("rank", "k", F.coalesce(gap, F.lit(WIDEST)).alias("gap"))
    pairs = grid.with_previous(quotes.best_quotes(log), BOOK, state)
    now, old = F.col("now.gap"), F.col("old.gap")
    moves = pairs.where(old.isNull() | (now != old)).select(
        *BOOK, "now.*",
        F.when((old > 0) & (now > old), old).otherwise(0).alias("wanted"), F.lit(-1).cast("bigint").alias("found"),
    )
    trades = events.with_event_time(log.where(F.col("action") == EXECUTE).select("record_no", *BOOK, "order_time", "volume"))
    trades = events.distinct_by_record(trades.drop("order_time")).groupBy(*BOOK, F.col("t_us").alias("k")).agg(F.sum("volume").alias("executed"))
    exact = lambda c: (F.col(c).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))).cast("decimal(19,6)")
    return recoveries(moves).join(trades, [*BOOK, "k"], "left").select(
        *BOOK, F.col("k").alias("t_us"), exact("wanted").alias("gap_before"),
        F.when(F.col("gap") != WIDEST, exact("gap")).alias("gap_after"),
        F.coalesce("executed", F.lit(0)).alias("executed"),
        F.when(F.col("found") >= 0, F.col("found") - F.col("k")).alias("recovery_us"),
    )
