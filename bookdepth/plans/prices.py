"""How mid prices move: which instruments move together, and where a price goes next."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.operators import grid
from bookdepth.operators.running import sums_before
from bookdepth.plans import quotes
from bookdepth.plans.series import session_spread_series
from bookdepth.schema import BOOK
from bookdepth.sources.tables import Tables

#: Instruments per tile of the correlation matrix. A task holds the returns of two tiles.
TILE = 64


def mid_returns(series: DataFrame) -> DataFrame:
    """Each book's relative change of its mid price from the tick before, where both ticks have one."""
    mid = (F.col("bid") + F.col("ask")) / 2
    before = F.lag("mid").over(Window.partitionBy(*BOOK).orderBy("k"))
    moves = series.select(*BOOK, "k", mid.alias("mid")).withColumn("before", before)
    return moves.where((F.col("before") != 0) & F.col("mid").isNotNull()).select(*BOOK, "k", (F.col("mid") / F.col("before") - 1).alias("return"))


def _correlate(rows: pd.DataFrame) -> pd.DataFrame:
    """Correlations between the instruments of two tiles, or within one, over the returns that a pair shares."""
    rows = rows.sort_values("security_code", ignore_index=True)
    codes, tile = rows["security_code"].to_numpy(), rows["tile"].to_numpy()
    slots, at = np.unique(np.concatenate(rows["slots"].tolist()), return_inverse=True)
    returns = np.full((len(rows), len(slots)), np.nan)
    returns[np.repeat(np.arange(len(rows)), rows["slots"].map(len)), at] = np.concatenate(rows["returns"].tolist())
    within = rows["first"].iat[0] == rows["second"].iat[0]
    found = []
    for i, code in enumerate(codes):
        later = np.arange(i + 1, len(codes))
        later = later if within else later[tile[later] != tile[i]]
        both = ~np.isnan(returns[later]) & ~np.isnan(returns[i])
        later, both = later[both.any(axis=1)], both[both.any(axis=1)]
        if not len(later):
            continue
        n = both.sum(axis=1)
        off, varies = [], np.ones(len(later), bool)
        for x in (np.broadcast_to(returns[i], both.shape), returns[later]):
            varies &= np.where(both, x, np.inf).min(axis=1) < np.where(both, x, -np.inf).max(axis=1)
            mean = np.where(both, x, 0).sum(axis=1) / n
            off.append(np.where(both, x - mean[:, None], 0))
        scale = np.sqrt((off[0] ** 2).sum(axis=1) * (off[1] ** 2).sum(axis=1))
        r = np.clip((off[0] * off[1]).sum(axis=1) / np.where(varies, scale, 1), -1, 1)
        found += zip([code] * len(later), codes[later], n, np.where(varies, r, np.nan))
    return pd.DataFrame(found, columns=["code_a", "code_b", "samples", "correlation"]).astype({"code_a": object, "code_b": object})


def return_correlations(returns: DataFrame, tile_size: int = TILE) -> DataFrame:
    """Correlation of the returns of every two instruments that share any.

    The matrix is worked out in tiles: each instrument's returns travel as one
    row to the tasks of its tile, which need not list pairs at every tick.
    """
    slot = F.struct((F.unix_date("session_date").cast("bigint") * 2**32 + F.col("k")).alias("slot"), "return")
    packed = returns.groupBy("security_code").agg(F.collect_list(slot).alias("r")).checkpoint()
    tiles = max(1, math.ceil(packed.count() / tile_size))
    tile = F.pmod(F.xxhash64("security_code"), F.lit(tiles)).alias("tile")
    rows = packed.select("security_code", tile, F.col("r.slot").alias("slots"), F.col("r.return").alias("returns"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    rows = rows.withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")}).drop("other")
    return rows.groupBy("first", "second").applyInPandas(_correlate, "code_a string, code_b string, samples bigint, correlation double")


def mid_return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Which instruments move together: correlation of their five-minute mid-price returns."""
    return return_correlations(mid_returns(session_spread_series(spark, folder)))


def mid_moves(log: DataFrame) -> DataFrame:
    """Every move of a book's mid price, with the state it left the book in and the direction of the next move.

    The state is what is known at that time: the direction of the move, whether it
    widened the quotes, and the bid's share of the volume at the best prices, in
    fifths. ``next`` is 1 or -1, and NULL for a book's last move. Moves are numbered
    in slices of the day and meet the next one by number, so a busy book spreads
    over many tasks.
    """
    bid, ask = F.col("b.price").cast("double"), F.col("a.price").cast("double")
    state = F.struct(
        "k", ((bid + ask) / 2).alias("mid"), (ask - bid).alias("gap"), bid.alias("bid"), ask.alias("ask"),
        F.least(F.floor(5 * F.col("b.volume") / (F.col("b.volume") + F.col("a.volume"))), F.lit(4)).alias("bid_share"),
    )
    pairs = grid.with_previous(quotes.best_quotes(log), BOOK, state).where("now.mid != old.mid")
    moves = pairs.select(
        *BOOK, *grid.GRID_COLUMNS, F.col("now.k").alias("t_us"), F.lit(1).alias("one"),
        F.struct(
            "now.*", F.sign(F.col("now.mid") - F.col("old.mid")).cast("int").alias("direction"),
            F.sign(F.col("now.gap") - F.col("old.gap")).cast("int").alias("widened"),
        ).alias("move"),
    )
    numbered = sums_before(moves, BOOK, ["one"]).withColumn("rank", -F.col("one_before"))
    pairs = grid.with_previous(numbered, BOOK, F.col("move"))
    following = F.sign(F.col("old.mid") - F.col("now.mid")).cast("int")
    return pairs.select(*BOOK, "now.*", F.when(following != 0, following).alias("next"))


def next_mid_move(spark: SparkSession, folder: str) -> DataFrame:
    """After every move of a mid price, the chance that the next one goes up, learned from earlier trading days.

    ``up_chance`` is the share of upward moves that followed the same state on all
    earlier days, drawn towards one half where there were few; it is NULL on the
    first day. ``next_move`` is what happened (1 up, -1 down), for comparison.
    """
    state = ["direction", "widened", "bid_share"]
    moves = mid_moves(Tables(spark, folder).order_log()).checkpoint()
    days = moves.select("session_date").distinct().select(F.col("session_date").alias("day"))
    counts = moves.where("next is not null").groupBy("session_date", *state).agg(F.count("*").alias("n"), F.count_if(F.col("next") == 1).alias("up"))
    learned = counts.join(F.broadcast(days), F.col("session_date") < F.col("day")).groupBy("day", *state).agg(
        ((F.sum("up") + 1) / (F.sum("n") + 2)).alias("seen")
    )
    first_day = F.broadcast(days.agg(F.min("day").alias("first_day")))
    chance = F.when(F.col("session_date") > F.col("first_day"), F.coalesce("seen", F.lit(0.5)))
    moves = moves.join(F.broadcast(learned.withColumnRenamed("day", "session_date")), ["session_date", *state], "left")
    return moves.join(first_day).select(*BOOK, F.col("k").alias("t_us"), "bid", "ask", chance.alias("up_chance"), F.col("next").alias("next_move"))
