"""Readers for the order log and its reference tables.

Every reader declares its schema, so Parquet footers are checked against it
instead of being trusted, and column pruning and filter pushdown reach the
scan. A folder of tables holds one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookdepth.schema import (
    INSTRUMENTS_SCHEMA,
    ORDER_LOG_SCHEMA,
    SPREAD_REQUESTS_SCHEMA,
    TRADING_DAYS_SCHEMA,
)


def read_order_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw order log as the feed delivered it, with the declared schema."""
    return spark.read.schema(ORDER_LOG_SCHEMA).parquet(path)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INSTRUMENTS_SCHEMA).parquet(path)


def read_trading_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRADING_DAYS_SCHEMA).parquet(path)


def read_spread_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SPREAD_REQUESTS_SCHEMA).parquet(path)


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from, 0 if there are none. Each folder is listed once."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    folders: dict[str, set[str]] = {}
    for file in df.inputFiles():
        folder, _, name = file.rpartition("/")
        folders.setdefault(folder, set()).add(name)
    total = 0
    for folder, names in folders.items():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f"{folder}/"))
        for status in path.getFileSystem(conf).listStatus(path):
            if status.getPath().toUri().getRawPath().rpartition("/")[2] in names:
                total += status.getLen()
    return total


@dataclass(frozen=True)
class Tables:
    """A folder with ``order_log``, ``instruments``, ``trading_days`` and
    ``spread_requests`` tables stored as Parquet."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def order_log(self) -> DataFrame:
        return read_order_log(self.spark, self.path("order_log"))

    def instruments(self) -> DataFrame:
        return read_instruments(self.spark, self.path("instruments"))

    def trading_days(self) -> DataFrame:
        return read_trading_days(self.spark, self.path("trading_days"))

    def spread_requests(self) -> DataFrame:
        return read_spread_requests(self.spark, self.path("spread_requests"))
