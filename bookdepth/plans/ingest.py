"""Ingest the raw feed into a clean, typed, deduplicated log.

The clean log is written partitioned by ``session_date`` and range-clustered
by (day, instrument, time): later scans prune whole days and, through
Parquet row-group statistics, time ranges, which the raw ``order_time`` text
cannot offer. Invalid records go to a quarantine table with the first check
they failed.

The incremental form runs in rounds keyed by ``received_at``. Each round
writes its rows under its own ``round=<n>`` folder (overwriting any partial
output of an earlier attempt at the same round) and only then records a
commit file holding the round's high-water mark. Readers see committed rounds
only, so a stopped round is invisible and is simply redone; records already
committed are anti-joined away, so reruns add nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.operators.validation import CLEAN_COLUMNS, QUARANTINE_COLUMNS, with_validation, saved_schema
from bookdepth.session import run_folder
from bookdepth.sources.commits import Commits
from bookdepth.sources.tables import Tables


def validated_records(t: Tables, log: DataFrame | None = None) -> DataFrame:
    """Distinct records of the raw log with ``t_us`` and a quarantine ``reason``."""
    raw = t.order_log() if log is None else log
    return with_validation(raw.distinct(), t.instruments(), t.trading_days())


def of_same_days(known: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``known`` from the sessions in ``batch``, of which there are a few; others aren't read."""
    days = [r["session_date"] for r in batch.select("session_date").distinct().collect()]
    return known.where(F.col("session_date").isin([d for d in days if d]) | F.col("session_date").isNull())


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, how many distinct records failed validation and why,
    with their share of that day's records."""
    v = validated_records(Tables(spark, folder))
    per = v.groupBy("session_date", "reason").agg(F.count(F.lit(1)).alias("records"))
    totals = per.groupBy("session_date").agg(F.sum("records").alias("_all"))
    return (
        per.where(F.col("reason").isNotNull())
        .join(totals, "session_date")
        .select("session_date", "reason", "records", (F.col("records") / F.col("_all")).alias("share"))
    )


def _clustered(clean: DataFrame) -> DataFrame:
    """Range-partition by day, instrument and time so files are sorted and a
    hot instrument-day is split by time across tasks."""
    return clean.repartitionByRange("session_date", "security_code", "t_us").sortWithinPartitions(
        "session_date", "security_code", "t_us"
    )


def write_clean_log(validated: DataFrame, clean_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Writes valid records as the clean log and the rest to the quarantine.

    The validated records are kept on the executors' disks for both, and for
    finding the ranges to sort by, so the feed is read and shuffled once.
    """
    validated = validated.persist(StorageLevel.DISK_ONLY)
    valid = validated.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    _clustered(valid).write.mode(mode).partitionBy("session_date").parquet(clean_path)
    bad = validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    bad.write.mode(mode).partitionBy("session_date").parquet(quarantine_path)
    validated.unpersist()


def order_log_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validates the raw feed, writes the clean log and quarantine under
    ``out`` (a new folder under the shared folder by default) and returns
    the clean log as written."""
    root = out or run_folder(spark, "order-log-ingest")
    t = Tables(spark, folder)
    write_clean_log(validated_records(t), f"{root}/clean", f"{root}/quarantine")
    return read_table(spark, f"{root}/clean", CLEAN_COLUMNS)


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.schema(saved_schema(columns)).option("basePath", path).parquet(path).select(*columns)


# ---------------------------------------------------------------------------
# Incremental ingest


class IncrementalLog(Commits):
    """A clean log kept current by rounds of newly received feed rows.

    Layout under ``root``: ``clean/round=<n>/session_date=<d>/``,
    ``quarantine/round=<n>/session_date=<d>/`` and ``commits/<n>.json``
    holding the round's high-water mark of ``received_at``.
    """

    def high_water_mark(self):
        c = self.commits()
        marks = [v["high_water_us"] for v in c.values() if v.get("high_water_us") is not None]
        return max(marks) if marks else None

    # -- tables -------------------------------------------------------------
    def _committed(self, name: str, columns: list[str]) -> DataFrame | None:
        rounds = sorted(self.commits())
        fs, p = self._fs(f"{self.root}/{name}")
        if not rounds or not fs.exists(p):
            return None
        reader = self.spark.read.schema(saved_schema(columns, "round")).option("basePath", f"{self.root}/{name}")
        df = reader.parquet(f"{self.root}/{name}")
        return df.where(F.col("round").isin(rounds)).select(*columns)

    def clean(self) -> DataFrame | None:
        return self._committed("clean", CLEAN_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        return self._committed("quarantine", QUARANTINE_COLUMNS)

    # -- one round ----------------------------------------------------------
    def run_round(self, t: Tables, until_us: int | None = None) -> int | None:
        """Merges feed rows received after the last commit (and up to
        ``until_us`` µs since the epoch, if given) into the log. Returns the
        committed round number, or None when there was nothing new. A round
        that stopped before its commit is not read and is written anew.
        """
        hwm = self.high_water_mark()
        raw = t.order_log()
        if hwm is not None:
            raw = raw.where(F.col("received_at") > F.timestamp_micros(F.lit(hwm)))
        if until_us is not None:
            raw = raw.where(F.col("received_at") <= F.timestamp_micros(F.lit(until_us)))
        batch = validated_records(t, raw)
        for written in (self.clean(), self.quarantine()):
            if written is not None:
                batch = batch.join(of_same_days(written, raw).select("record_no"), "record_no", "left_anti")
        batch = batch.persist(StorageLevel.DISK_ONLY)
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("received_at")).alias("mark")).first()
        if stats["n"] == 0:
            return None
        round_no = max(self.commits(), default=0) + 1
        write_clean_log(
            batch,
            f"{self.root}/clean/round={round_no}",
            f"{self.root}/quarantine/round={round_no}",
            mode="overwrite",
        )
        self._commit(round_no, {"high_water_us": stats["mark"], "rows": stats["n"]})
        return round_no


def received_day_ends(t: Tables) -> list[int]:
    """End (µs since the epoch) of each calendar day on which rows were received.

    The list has one entry per day, so it is small whatever the log size.
    """
    days = (
        t.order_log()
        .select(F.to_date("received_at").alias("d"))
        .distinct()
        .select(((F.unix_date("d").cast("bigint") + 1) * 86_400_000_000 - 1).alias("end_us"))
        .orderBy("end_us")
    )
    return [r["end_us"] for r in days.collect()]


def order_log_incremental_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merges the feed in daily rounds by ``received_at`` into an incremental
    clean log and returns it."""
    root = out or run_folder(spark, "order-log-incremental")
    t = Tables(spark, folder)
    log = IncrementalLog(spark, root)
    for end in received_day_ends(t):
        log.run_round(t, end)
    log.run_round(t)
    return log.clean()
