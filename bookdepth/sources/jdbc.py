"""Read the order log straight from the exchange's relational database.

Spark's JDBC source splits the read into ``num_partitions`` parallel range
queries on a numeric column (the feed's ``record_no`` rises with event time,
so ranges of it are even and disjoint), and pushes simple filters and the
column list down into each query's ``WHERE`` and ``SELECT``. The result is
cast to the declared schema, so every later job sees the same types whether
the log came from Parquet or from the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.schema import ORDER_LOG_SCHEMA


def read_order_log_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    partition_column: str = "record_no",
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The order log table read in ``num_partitions`` parallel ranges.

    ``lower_bound`` and ``upper_bound`` only set the stride of the ranges;
    rows outside them still land in the first or last range. Credentials go
    in ``properties`` (user, password, driver), never in the URL text.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .option("pushDownPredicate", "true")
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_LOG_SCHEMA.fields])
