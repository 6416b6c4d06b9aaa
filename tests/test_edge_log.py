"""A hand-built log whose answers were worked out by hand.

Every row exercises one rule: midnight, an orphan cancel, an unknown side, a
NULL price, fills at another price, an unknown action, exact tick boundaries,
a crossed book and an empty side. The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bookdepth.operators.grid import Grid
from bookdepth.plans import requests, series, snapshots
from bookdepth.schema import INSTRUMENTS_SCHEMA, ORDER_LOG_SCHEMA, SPREAD_REQUESTS_SCHEMA, TRADING_DAYS_SCHEMA

DAY = dt.date(2024, 1, 2)
ROWS = [
    # code, time, side, order, price, volume, action
    ("AAA", "00:00:00", "B", 1, "105.00", 9, 1),
    ("AAA", "10:00:00", "B", 2, "99.00", 10, 1),
    ("AAA", "10:00:01", "B", 3, "99.00", 5, 1),
    ("AAA", "10:00:02", "B", 4, "98.00", 7, 1),
    ("AAA", "10:00:03", "S", 5, "101.00", 8, 1),
    ("AAA", "10:30:00", "X", 13, "104.00", 1, 1),
    ("AAA", "10:30:00", "S", 14, None, 1, 1),
    ("AAA", "11:00:00", "B", 7, "99.00", 20, 0),
    ("AAA", "12:00:00", "S", 6, "102.00", 4, 1),
    ("AAA", "12:00:30", "S", 5, "101.00", 3, 2),
    ("AAA", "12:01:00", "S", 5, "101.00", 5, 2),
    ("AAA", "12:02:00.001", "S", 6, "102.00", 4, 0),
    ("AAA", "12:03:10", "S", 8, "100.00", 2, 1),
    ("AAA", "12:03:20", "S", 8, "100.00", 2, 0),
    ("AAA", "12:04:10", "S", 9, "98.00", 6, 1),
    ("AAA", "12:04:20", "B", 2, "98.50", 10, 2),
    ("AAA", "12:04:30", "B", 10, "103.00", 1, 3),
    ("AAA", "12:05:10", "B", 7, "99.00", 25, 1),
    ("AAA", "12:05:20", "S", 9, "98.00", 6, 0),
    ("AAA", "12:05:30", "S", 11, "100.00", 3, 1),
    ("AAA", "12:05:31", "S", 12, "99.50", 1, 1),
    ("BBB", "10:00:00", "B", 2, "50.00", 1, 1),
]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="bookdepth-edge-")
    recv = dt.datetime(2024, 1, 2, 20, 0, 0)
    log = [
        (i + 1, c, DAY, t, s, o, a, None if p is None else Decimal(p), v, None, None, recv)
        for i, (c, t, s, o, p, v, a) in enumerate(ROWS)
    ]
    # One record delivered twice, as the feed does: it must count once.
    log.append(log[2])
    spark.createDataFrame(log, ORDER_LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "order_log.parquet"))
    spark.createDataFrame(
        [("AAA", "QZ0000000001", "A", "MAIN", "XXX", 1, Decimal("0.5"), dt.date(2000, 1, 1), None)],
        INSTRUMENTS_SCHEMA,
    ).write.parquet(os.path.join(root, "instruments.parquet"))
    spark.createDataFrame([(DAY, "regular", "10:00:00", "18:45:00")], TRADING_DAYS_SCHEMA).write.parquet(
        os.path.join(root, "trading_days.parquet")
    )
    req = [
        (1, "AAA", DAY, "12:05:30", "12:00:00", 60_000, recv, "desk-01", None),
        (2, "AAA", DAY, "12:05:30", "12:00:00", 0, recv, "desk-01", None),
        (3, "AAA", DAY, "12:00:00", "12:00:00", 60_000, recv, "desk-01", None),
        (4, "AAA", DAY, "25:00:00", None, None, recv, "desk-01", None),
        (5, "AAA", DAY, "12:00:00", "12:05:00", 1000, recv, "desk-01", None),
        (6, "aaa", DAY, "12:00:00", None, None, recv, "desk-01", None),
    ]
    spark.createDataFrame(req, SPREAD_REQUESTS_SCHEMA).write.parquet(os.path.join(root, "spread_requests.parquet"))
    return root


def _series_rows(df):
    return {(r["security_code"], r["k"]): (r["time"], r["bid"], r["ask"], r["spread"]) for r in df.collect()}


def test_series_follows_every_rule(spark, folder):
    got = _series_rows(series.spread_series(spark, folder, "12:00:00", "12:05:30", 60_000))
    expected = {
        0: ("12:00:00.000000", 99.0, 101.0, 4 / 200),
        1: ("12:01:00.000000", 99.0, 102.0, 6 / 201),
        2: ("12:02:00.000000", 99.0, 102.0, 6 / 201),
        3: ("12:03:00.000000", 99.0, None, None),
        4: ("12:04:00.000000", 99.0, None, None),
        5: ("12:05:00.000000", 99.0, 98.0, -2 / 197),
        6: ("12:05:30.000000", 99.0, 100.0, 2 / 199),
    }
    for k, (time, bid, ask, spread) in expected.items():
        g = got[("AAA", k)]
        assert g[:3] == (time, bid, ask)
        assert (g[3] is None and spread is None) or g[3] == pytest.approx(spread, rel=1e-12)
        assert got[("BBB", k)][1:] == (50.0, None, None)
    assert len(got) == 14


def test_start_equal_to_end_gives_two_samples(spark, folder):
    got = _series_rows(series.spread_series(spark, folder, "12:00:00", "12:00:00", 60_000))
    assert got[("AAA", 0)][1:3] == got[("AAA", 1)][1:3] == (99.0, 101.0)
    assert got[("AAA", 0)][0] == got[("AAA", 1)][0] == "12:00:00.000000"


def _ladder(df, code="AAA"):
    return sorted(
        ((float(r["price"]), r["buy"], r["sell"]) for r in df.where(F.col("security_code") == code).collect()),
        reverse=True,
    )


def test_ladders_as_of_instants(spark, folder):
    assert _ladder(snapshots.order_book(spark, folder, "12:00:00")) == [
        (102.0, 0, 4), (101.0, 0, 8), (99.0, 15, 0), (98.0, 7, 0)
    ]
    assert _ladder(snapshots.order_book(spark, folder, "12:05:00")) == [(99.0, 15, 0), (98.0, 7, 6)]
    closing = series.closing_book(spark, folder, "12:00:00", "12:05:30", 60_000)
    assert _ladder(closing) == [(100.0, 0, 3), (99.0, 20, 0), (98.0, 7, 0)]


def test_remainders_keep_negatives_and_odd_keys(spark, folder):
    rows = snapshots.remaining_volumes(spark, folder, 0, "12:05:00").where(F.col("security_code") == "AAA")
    got = sorted(
        (r["buysell"], r["order_no"], None if r["price"] is None else float(r["price"]), r["remaining_volume"])
        for r in rows.collect()
    )
    expected = sorted([
        ("B", 2, 98.5, -10), ("B", 2, 99.0, 10), ("B", 3, 99.0, 5), ("B", 4, 98.0, 7),
        ("B", 7, 99.0, -20), ("S", 9, 98.0, 6), ("X", 13, 104.0, 1), ("S", 14, None, 1),
    ], key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))
    got.sort(key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))
    assert got == expected


def test_requests_choose_snapshot_or_series(spark, folder):
    rep = requests.spread_report(spark, folder)
    by_req = {}
    for r in rep.collect():
        by_req.setdefault(r["request_id"], []).append((r["k"], r["bid"], r["ask"]))
    assert sorted(by_req[1])[-1] == (6, 99.0, 100.0) and len(by_req[1]) == 7
    assert by_req[2] == [(0, 99.0, 100.0)]
    assert sorted(by_req[3]) == [(0, 99.0, 101.0), (1, 99.0, 101.0)]
    assert by_req[6] == [(0, None, None)]
    assert 4 not in by_req and 5 not in by_req
    rej = {r["request_id"]: r["reason"] for r in requests.spread_request_rejections(spark, folder).collect()}
    assert rej == {4: "bad_end_time", 5: "start_after_end"}


def test_grid_arguments_are_validated():
    with pytest.raises(ValueError):
        Grid.of("13:00:00", "12:00:00", 60_000)
    with pytest.raises(ValueError):
        Grid.of("12:00:00", "13:00:00", -5)
    with pytest.raises(ValueError):
        Grid.of("12:00", "13:00:00", 1000)
    assert Grid.of("12:00:00", "12:05:30", 60_000).n == 6
