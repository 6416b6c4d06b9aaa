"""Running sums over time that split keys with many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key are summed in slices of the day this long (microseconds).
SLICE_US = 300_000_000


def sums_before(rows: DataFrame, key: list[str], values: list[str], slice_us: int = SLICE_US) -> DataFrame:
    """Adds ``<value>_before``: the sum of ``value`` over the key's rows with a smaller ``t_us``.

    Rows of the same time don't count for each other. Each slice of time is
    summed apart from the others and the slices' totals are added up, so a busy
    key spreads over many tasks. Key columns must not be NULL.
    """
    rows = rows.withColumn("slice", F.floor(F.col("t_us") / slice_us))
    within = Window.partitionBy(*key, "slice").orderBy("t_us").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*key, "slice").agg(*(F.sum(v).alias(v) for v in values))
    slices = slices.select(*key, "slice", *(F.sum(v).over(earlier).alias(f"{v}_earlier") for v in values))
    sums = {f"{v}_before": F.coalesce(F.sum(v).over(within), F.lit(0)) + F.coalesce(f"{v}_earlier", F.lit(0)) for v in values}
    return rows.join(slices, [*key, "slice"]).withColumns(sums).drop("slice", *(f"{v}_earlier" for v in values))
