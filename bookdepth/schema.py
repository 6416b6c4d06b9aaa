"""Declared schemas and the column names shared by every job.

The raw feed is always read with these schemas, never an inferred one, so a
changed upstream file fails loudly at the scan instead of silently changing
types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

ORDER_LOG_SCHEMA = T.StructType(
    [
        T.StructField("record_no", T.LongType()),
        T.StructField("security_code", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("order_time", T.StringType()),
        T.StructField("buysell", T.StringType()),
        T.StructField("order_no", T.LongType()),
        T.StructField("action", T.IntegerType()),
        T.StructField("price", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("trade_no", T.LongType()),
        T.StructField("trade_price", PRICE),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("security_code", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("lot_size", T.IntegerType()),
        T.StructField("price_step", PRICE),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

TRADING_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("session_date", T.DateType()),
        T.StructField("day_kind", T.StringType()),
        T.StructField("open_time", T.StringType()),
        T.StructField("close_time", T.StringType()),
    ]
)

SPREAD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("security_code", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("freq_ms", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("desk", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# The clean, typed log: the raw columns with the parsed time of day (t_us,
# microseconds since midnight) in place of the order_time text.
CLEAN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("record_no", T.LongType()),
        T.StructField("security_code", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("t_us", T.LongType()),
        T.StructField("buysell", T.StringType()),
        T.StructField("order_no", T.LongType()),
        T.StructField("action", T.IntegerType()),
        T.StructField("price", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("trade_no", T.LongType()),
        T.StructField("trade_price", PRICE),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# A book is one instrument on one trading day, exactly as stored.
BOOK = ["security_code", "session_date"]
# An order key: side and price are part of it, so a fill logged at another
# price is a different key and never reduces the resting order.
ORDER = BOOK + ["buysell", "order_no", "price"]
# Rows of one order share these columns, whatever their side or price; the
# event view is hash-partitioned on them so that deduplication and every
# per-order aggregate share a single shuffle.
ORDER_PARTITION = BOOK + ["order_no"]
LEVEL = BOOK + ["buysell", "price"]

PLACE, CANCEL, EXECUTE = 1, 0, 2
BUY, SELL = "B", "S"

US_PER_SECOND = 1_000_000
US_PER_DAY = 86_400 * US_PER_SECOND
