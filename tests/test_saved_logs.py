"""Saved logs and streams: rounds without rows, stops, restarts, records dated ahead. All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bookdepth.plans import ingest, series
from bookdepth.schema import BOOK, ORDER_LOG_SCHEMA
from bookdepth.session import run_folder
from bookdepth.sources.tables import Tables
from conftest import table_folder

DAY = dt.date(2031, 3, 3)


def record(no, time, received, order=1, side="B", session=DAY, code="AAA"):
    return (no, code, session, time, side, order, 1, 5, 10, None, None, received)


def at(day, hour, minute, second=0):
    return dt.datetime(2031, 3, day, hour, minute, second, tzinfo=dt.timezone.utc)


def write(spark, rows, path):
    from decimal import Decimal

    rows = [(*r[:7], Decimal(r[7]), *r[8:]) for r in rows]
    spark.createDataFrame(rows, ORDER_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.fixture()
def folder(spark):
    root = run_folder(spark, "made-up-log")
    spark.createDataFrame([("AAA",)], "security_code string").write.parquet(f"{root}/instruments.parquet")
    spark.createDataFrame([(DAY, "regular")], "session_date date, day_kind string").write.parquet(f"{root}/trading_days.parquet")
    return root


@pytest.mark.parametrize("sides", [("B", "X", "B"), ("X", "B", "X")])
def test_rounds_without_good_or_bad_rows_and_a_stop(spark, folder, sides, monkeypatch):
    log = ingest.IncrementalLog(spark, f"{folder}/log")
    for i, side in enumerate(sides):
        write(spark, [record(i, "12:00:00", at(3, 12, i), side=side)], f"{folder}/order_log.parquet")
        if i == 1:
            with monkeypatch.context() as stop, pytest.raises(KeyboardInterrupt):
                stop.setattr(log, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
                log.run_round(Tables(spark, folder))
        assert log.run_round(Tables(spark, folder)) == i + 1
        assert log.run_round(Tables(spark, folder)) is None
    kept = lambda good: [i for i, s in enumerate(sides) if (s == "B") == good]
    assert sorted(r.record_no for r in log.clean().collect()) == kept(True)
    assert sorted((r.record_no, r.reason) for r in log.quarantine().collect()) == [(i, "bad_side") for i in kept(False)]


def test_ticker_series_equals_the_series_of_all(spark):
    tables = table_folder()
    every = series.spread_series(spark, tables)
    days = Tables(spark, tables).trading_days().where("day_kind in ('regular', 'short')")
    code = every.groupBy("security_code").count().orderBy(F.desc("count"), "security_code").first()[0]
    found, ladder = series.ticker_series(spark, tables, [code, code, "no such ticker"])
    assert found.count() == 2 * 61 * days.count()
    assert found.where("security_code = 'no such ticker' and (bid is not null or ask is not null or spread is not null)").count() == 0
    same = every.where(F.col("security_code") == code).join(days.select("session_date"), "session_date", "left_semi").select(found.columns)
    assert same.exceptAll(found).count() == 0
    closing = series.closing_book(spark, tables).where(F.col("security_code") == code).join(days.select("session_date"), "session_date", "left_semi").select(ladder.columns)
    assert closing.exceptAll(ladder).count() == 0 and ladder.exceptAll(closing).count() == 0
    assert set(BOOK) <= set(ladder.columns)


def land(spark, folder, log, part):
    """Adds one half of the log to the landing folder, or a record without an order, received long after all others."""
    early = F.col("received_at") < F.lit("2031-03-06 12:30:00").cast("timestamp")
    if part < 2:
        log.where(~early if part else early).coalesce(1).write.parquet(f"{folder}/landing/{part}")
    else:
        write(spark, [record(None, "00:00:01", at(30, 12, 0), order=None, session=dt.date(2031, 3, 30))], f"{folder}/landing/2")
