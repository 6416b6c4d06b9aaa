"""Quote arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_spread(bid: Column | str, ask: Column | str) -> Column:
    """Bid-ask spread as a fraction of the mid price: ``2 (ask - bid) / (ask + bid)``.

    Computed on doubles. NULL when either side is NULL or ``ask + bid = 0``;
    negative when the book is crossed. Zero is a valid price.
    """
    b = (F.col(bid) if isinstance(bid, str) else bid).cast("double")
    a = (F.col(ask) if isinstance(ask, str) else ask).cast("double")
    return F.when(a + b != 0, F.lit(2.0) * (a - b) / (a + b))


def imbalance(bid_volume: Column | str, ask_volume: Column | str) -> Column:
    """``(bid - ask) / (bid + ask)`` of two volumes; NULL if either side is empty."""
    b = (F.col(bid_volume) if isinstance(bid_volume, str) else bid_volume).cast("double")
    a = (F.col(ask_volume) if isinstance(ask_volume, str) else ask_volume).cast("double")
    return F.when((b > 0) & (a > 0), (b - a) / (b + a))
