"""How likely limit orders are to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookdepth.operators import events
from bookdepth.operators.running import sums_before
from bookdepth.plans.snapshots import session_times
from bookdepth.schema import CANCEL, EXECUTE, ORDER_PARTITION, PLACE, US_PER_SECOND
from bookdepth.sources.tables import Tables

HORIZONS_S = (1, 10, 60, 600, 3600)


def order_lives(log: DataFrame, close: DataFrame) -> DataFrame:
    """Every limit order placed before its day's close, with its ``life`` in microseconds and whether it was ``filled``.

    A life ends at the first execution, cancellation or close. ``close`` has the
    closing time ``at_us`` of each day. Copies of a record change nothing, as only
    the earliest times count; the log is shuffled once, by order.
    """
    ev = events.with_event_time(log.select(*ORDER_PARTITION, "order_time", "action", "price")).where("t_us > 0")
    placed = F.when((F.col("action") == PLACE) & (F.col("price") > 0), F.col("t_us"))
    ev = ev.withColumn("start", F.min(placed).over(Window.partitionBy(*ORDER_PARTITION))).where("t_us >= start")
    first = lambda action: F.min(F.when(F.col("action") == action, F.col("t_us")))
    orders = ev.groupBy(*ORDER_PARTITION, "start").agg(first(EXECUTE).alias("executed"), first(CANCEL).alias("cancelled"))
    end = F.least("executed", "cancelled", "at_us")
    return orders.join(close, "session_date").where("start < at_us").select(
        *ORDER_PARTITION, (end - F.col("start")).alias("life"), F.coalesce(F.col("executed") == end, F.lit(False)).alias("filled")
    )


def fill_curves(lives: DataFrame, horizons_s: tuple[int, ...] = HORIZONS_S) -> DataFrame:
    """Per instrument, the Kaplan-Meier estimate of the chance to start filling within each horizon.

    Orders are counted per length of life first. Those at risk at a length are all
    but the shorter-lived, whose running count splits busy instruments into slices
    of a second.
    """
    counts = lives.groupBy("security_code", F.col("life").alias("t_us")).agg(
        F.count("*").alias("ended"), F.count_if("filled").alias("filled")
    )
    orders = counts.groupBy("security_code").agg(F.sum("ended").alias("orders"))
    within = sums_before(counts.where(F.col("t_us") <= max(horizons_s) * US_PER_SECOND), ["security_code"], ["ended"], US_PER_SECOND)
    steps = within.where("filled > 0").join(orders, "security_code")
    survive = 1 - F.col("filled") / (F.col("orders") - F.col("ended_before"))
    sums, rows = [], []
    for h in horizons_s:
        reached = F.col("t_us") <= h * US_PER_SECOND
        sums += [
            F.sum(F.when(reached, F.col("filled"))).alias(f"filled_{h}"),
            F.sum(F.when(reached & (survive > 0), F.log(survive))).alias(f"log_{h}"),
            F.max(reached & (survive <= 0)).alias(f"all_{h}"),
        ]
        chance = F.when(F.col(f"all_{h}"), 1.0).otherwise(1 - F.exp(F.coalesce(f"log_{h}", F.lit(0.0))))
        rows.append(F.struct(
            F.lit(h).alias("horizon_s"), "orders", F.coalesce(f"filled_{h}", F.lit(0)).alias("filled"), chance.alias("fill_probability")
        ))
    return orders.join(steps.groupBy("security_code").agg(*sums), "security_code", "left").select("security_code", F.inline(F.array(*rows)))


def order_fill_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a limit order is to start filling within a second, ten, a minute, ten and an hour, per instrument."""
    return fill_curves(order_lives(Tables(spark, folder).order_log(), session_times(spark, folder, "close_time")))
