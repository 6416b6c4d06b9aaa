"""Order book operators: from per-order remainders to ladders and quotes.

An order rests in the book when its side is exactly ``B`` or ``S``, its price
is known and its remainder is positive. Positivity is tested per order before
summing by price, so an over-cancelled order never drains the others on its
level. All of these aggregate remainders, which are one row per live order
key, never raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookdepth.functions.quotes import relative_spread
from bookdepth.schema import BOOK, BUY, SELL


def live_orders(remainders: DataFrame, side: str | None = None) -> DataFrame:
    """Order keys that rest in the book: side B or S, a price, volume left."""
    sides = [side] if side else [BUY, SELL]
    return remainders.where(
        F.col("buysell").isin(*sides)
        & (F.col("remaining_volume") > 0)
        & F.col("price").isNotNull()
    )


def level_depth(live: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Volume and order count per (book, side, price) level."""
    key = key or BOOK
    return live.groupBy(*key, "buysell", "price").agg(
        F.sum("remaining_volume").alias("volume"),
        F.count(F.lit(1)).alias("orders"),
    )


def price_ladder(live: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Buy and sell volume per price, highest price first (``level_rank`` 1).

    One conditional sum per side in a single aggregation, which is the outer
    join of the two sides with zero filling. The rank window is partitioned by
    book and holds one row per live price, never per event.
    """
    key = key or BOOK
    ladder = live.groupBy(*key, "price").agg(
        F.coalesce(F.sum(F.when(F.col("buysell") == BUY, F.col("remaining_volume"))), F.lit(0)).alias("buy"),
        F.coalesce(F.sum(F.when(F.col("buysell") == SELL, F.col("remaining_volume"))), F.lit(0)).alias("sell"),
    )
    return with_level_rank(ladder, key)


def with_level_rank(ladder: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.col("price").desc())
    return ladder.withColumn("level_rank", F.row_number().over(w))


def best_quotes(live: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Highest live buy price and lowest live sell price per book, as doubles."""
    key = key or BOOK
    return live.groupBy(*key).agg(
        F.max(F.when(F.col("buysell") == BUY, F.col("price"))).cast("double").alias("bid"),
        F.min(F.when(F.col("buysell") == SELL, F.col("price"))).cast("double").alias("ask"),
    )


def with_spread(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("spread", relative_spread("bid", "ask"))


def best_levels(levels: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Best bid and ask per book with the volume and order count resting there.

    ``levels`` is :func:`level_depth` output. The best level of a side is the
    ``max`` (bids) or ``min`` (asks) of a (price, volume, orders) struct, so it
    is one partial aggregation, with no join back to the levels.
    """
    key = key or BOOK
    lvl = F.struct("price", "volume", "orders")
    agg = levels.groupBy(*key).agg(
        F.max(F.when(F.col("buysell") == BUY, lvl)).alias("b"),
        F.min(F.when(F.col("buysell") == SELL, lvl)).alias("a"),
    )
    return agg.select(*key, *top_of_book_columns(F.col("b"), F.col("a")))


def top_of_book_columns(b: Column, a: Column) -> list[Column]:
    """bid, bid_volume, bid_orders, ask, ask_volume, ask_orders, spread from
    two (price, volume, orders) structs; an empty side has a NULL price and 0s."""
    bid = b["price"].cast("double")
    ask = a["price"].cast("double")
    return [
        bid.alias("bid"),
        F.coalesce(b["volume"], F.lit(0)).cast("bigint").alias("bid_volume"),
        F.coalesce(b["orders"], F.lit(0)).cast("bigint").alias("bid_orders"),
        ask.alias("ask"),
        F.coalesce(a["volume"], F.lit(0)).cast("bigint").alias("ask_volume"),
        F.coalesce(a["orders"], F.lit(0)).cast("bigint").alias("ask_orders"),
        relative_spread(bid, ask).alias("spread"),
    ]


def ranked_levels(levels: DataFrame, key: list[str] | None = None, depth: int | None = None) -> DataFrame:
    """Levels per side numbered from the best price outward (level 1 is best).

    With ``depth`` only the first ``depth`` levels are kept; Spark plans the
    rank filter as a per-partition group limit before the shuffle.
    """
    key = key or BOOK
    order = F.when(F.col("buysell") == BUY, -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy(*key, "buysell").orderBy(order)
    out = levels.withColumn("level", F.row_number().over(w))
    if depth is not None:
        out = out.where(F.col("level") <= depth)
    return out


def books_of(log: DataFrame) -> DataFrame:
    """Every book with at least one record in the log, whatever its content."""
    return log.select(*BOOK).distinct()
