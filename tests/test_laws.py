"""Laws that tie the jobs together, and the approximate jobs' error bounds."""

from __future__ import annotations

import datetime
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from bookdepth.functions.timeofday import parse_time_of_day, parse_time_value
from bookdepth.operators import events
from bookdepth.plans import series, snapshots
from bookdepth.schema import ORDER
from bookdepth.sources.tables import Tables
from conftest import table_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merging_slices_equals_the_longer_range(spark):
    folder = table_folder("odd")
    log = Tables(spark, folder).order_log()
    a, b = 12 * 3600 * 10**6, 13 * 3600 * 10**6
    left = events.remaining_volumes(events.order_events(log, 0, a))
    right = events.remaining_volumes(events.order_events(log, a, b))
    whole = events.remaining_volumes(events.order_events(log, 0, b))
    merged = events.merge_remainders(left, right)
    assert merged.select(*ORDER, "remaining_volume").exceptAll(whole).count() == 0
    assert whole.exceptAll(merged.select(*ORDER, "remaining_volume")).count() == 0


def test_every_sample_equals_the_snapshot_at_its_tick(spark):
    folder = table_folder("sf0.001")
    s = series.spread_series(spark, folder, "11:00:00", "15:00:00", 1_800_000)
    for k, tick in [(0, "11:00:00"), (3, "12:30:00"), (8, "15:00:00")]:
        snap = snapshots.spread_snapshot(spark, folder, tick)
        sample = s.where(F.col("k") == k).select("security_code", "session_date", "bid", "ask", "spread")
        assert _rows(sample) == _rows(snap)


def test_time_parser_matches_its_driver_side_twin(spark):
    # Made-up time strings, valid and malformed.
    cases = ["10:00:00", " 9:5:7 ", "12:00:00.5", "12:00:00.1234567", "24:00:00", "10-15-30", "", None,
             "00:00:00", "12:60:00", "+1:00:00", "1:00:00.", "12:00:00x"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(parse_time_of_day("s")).collect()]
    assert got == [parse_time_value(c) for c in cases]
    assert got[0] == 36_000_000_000 and got[2] == 43_200_500_000


def test_time_parser_is_short_enough_to_repeat():
    # Spark copies the expression into every filter and column that uses a time.
    assert str(parse_time_of_day("s")).count("trim(") <= 2


def test_log_is_dealt_out_to_all_partitions(spark):
    # A few made-up rows, which Spark would put into one partition if left to itself.
    rows = [(i, "A", datetime.date(2031, 3, 3), i // 2) for i in range(100)]
    log = spark.createDataFrame(rows, "record_no long, security_code string, session_date date, order_no long")
    used = events.distinct_records(log).select(F.spark_partition_id().alias("p")).distinct().count()
    assert used == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _exact(sql, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_log AS SELECT * FROM read_parquet('{folder}/order_log.parquet')")
    return con.sql(sql).fetchall()


def _rank_ok(values, v, q):
    n = len(values)
    lo, hi = q * n - (0.01 * n + 1), q * n + (0.01 * n + 1)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return any(lo <= r <= hi for r in ranks)


def test_spread_quantiles_within_rank_bounds(spark):
    folder = table_folder("sf0.001")
    s = series.session_minute_series(Tables(spark, folder).order_log()).where(F.col("spread").isNotNull())
    samples = {}
    for r in s.collect():
        samples.setdefault((r["security_code"], r["session_date"]), []).append(r["spread"])
    got = series.spread_quantiles_approx(spark, folder).collect()
    assert len(got) == len(samples)
    for r in got:
        vals = samples[(r["security_code"], r["session_date"])]
        assert r["samples"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q)


def test_log_preview_is_one_real_row(spark):
    folder = table_folder("sf0.001")
    row = snapshots.log_preview(spark, folder).collect()
    assert len(row) == 1
    log = Tables(spark, folder).order_log()
    assert log.where(F.col("record_no") == row[0]["record_no"]).count() >= 1
    assert math.isfinite(float(row[0]["record_no"]))
