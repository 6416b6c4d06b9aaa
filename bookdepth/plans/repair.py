"""Repairs wrong tickers, days and sides in the order log from each order's other records."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.operators.validation import TRADING_KINDS
from bookdepth.schema import BUY, SELL
from bookdepth.sources.tables import Tables

REPAIRED = ["security_code", "session_date", "buysell"]


def folded(text: str) -> Column:
    """``text`` without outer spaces and with A-Z in lower case; other letters stay."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def repaired_log(log: DataFrame, instruments: DataFrame, trading_days: DataFrame) -> DataFrame:
    """The log, one row per record, with ``repairs``: how many of its ticker, day and side were restored.

    A misspelt ticker or side becomes the one valid value it can stand for. What is
    still wrong takes the value of the order's other records, if these agree. Valid
    values never change, and a record beyond repair is kept as it is. The log is
    shuffled once, by order. The calendar (a row per day) is bounded and broadcast.
    """
    codes = instruments.where(F.col("security_code").isNotNull()).groupBy(folded("security_code").alias("_folded"))
    codes = codes.agg(F.collect_set("security_code").alias("_codes"))
    days = F.broadcast(trading_days.where(F.col("day_kind").isin(*TRADING_KINDS)).select(F.col("session_date").alias("_day")).distinct())
    rows = log.repartition("order_no").distinct()
    rows = rows.join(codes, folded("security_code") == F.col("_folded"), "left")
    rows = rows.join(days, F.col("session_date") == F.col("_day"), "left")

    code, side = F.col("security_code"), folded("buysell")
    valid = {
        "security_code": F.when(F.array_contains("_codes", code), code).when(F.size("_codes") == 1, F.col("_codes")[0]),
        "session_date": F.col("_day"),
        "buysell": F.when(side == BUY.lower(), BUY).when(side == SELL.lower(), SELL),
    }
    rows = rows.withColumns({f"_valid_{c}": v for c, v in valid.items()})
    of_order = Window.partitionBy("order_no")
    repaired = {}
    for c in REPAIRED:
        least, most = F.min(f"_valid_{c}").over(of_order), F.max(f"_valid_{c}").over(of_order)
        repaired[f"_new_{c}"] = F.coalesce(f"_valid_{c}", F.when(least == most, least), c)
    rows = rows.withColumns(repaired)
    changed = sum((~F.col(f"_new_{c}").eqNullSafe(F.col(c))).cast("int") for c in REPAIRED)
    return rows.select(*(F.col(f"_new_{c}").alias(c) if c in REPAIRED else c for c in log.columns), changed.alias("repairs"))


def order_log_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The order log with wrong tickers, days and sides restored."""
    t = Tables(spark, folder)
    return repaired_log(t.order_log(), t.instruments(), t.trading_days())
