"""Laws of the level feed, the repaired log, quote recovery and price forecasts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bookdepth.operators import grid
from bookdepth.plans import depth, prices, repair, snapshots
from bookdepth.sources.tables import Tables
from conftest import table_folder

GAPS = "security_code string, session_date date, rank bigint, k bigint, gap bigint, wanted bigint, found bigint"


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_feed_gives_the_ladder_of_any_time(spark):
    folder = table_folder("sf0.001")
    feed = depth.depth_updates(spark, folder)
    for at in ("10:00:00", "13:00:00", "18:45:00"):
        assert rows_of(depth.ladder_at(feed, at)) == rows_of(snapshots.order_book(spark, folder, at))


def test_repaired_log_stays_as_it_is(spark):
    t = Tables(spark, table_folder("sf0.001"))
    once = repair.repaired_log(t.order_log(), t.instruments(), t.trading_days()).checkpoint()
    assert once.where("repairs > 0").count() > 0
    again = repair.repaired_log(once.drop("repairs"), t.instruments(), t.trading_days())
    assert again.where("repairs > 0").count() == 0 and rows_of(again.drop("repairs")) == rows_of(once.drop("repairs"))


@pytest.mark.parametrize("bits", [(1, 3, 62), (2, 4, 62), (14, 28, 62)])
def test_recovery_is_the_same_however_a_book_is_cut(spark, monkeypatch, bits):
    monkeypatch.setattr(depth, "RUN_BITS", bits)
    rnd = random.Random(7)
    rows, expected = [], []
    for code in ("A", "B"):
        gaps = [rnd.choice([-1, 0, 1, 2, 3, 4, 5, 6, depth.WIDEST]) for _ in range(120)]
        gaps = [g for i, g in enumerate(gaps) if not i or g != gaps[i - 1]]
        for i, gap in enumerate(gaps):
            wanted = gaps[i - 1] if i and 0 < gaps[i - 1] < gap else 0
            rows.append((code, None, i, 10 * i, gap, wanted, -1))
            if wanted:
                expected.append((code, i, next((10 * j for j in range(i + 1, len(gaps)) if gaps[j] <= wanted), -1)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = depth.recoveries(spark.createDataFrame(rows, GAPS)).select("security_code", "rank", "found")
        assert rows_of(found) == sorted(expected, key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_correlations_do_not_depend_on_tiles(spark):
    rnd = random.Random(3)
    rows = [(f"c{i}", d, k, rnd.choice([0.0, 0.1, -0.2, 0.3])) for i in range(9) for d in (1, 2) for k in range(8) if rnd.random() < 0.6]
    rows += [("flat", 1, k, 0.1) for k in range(8)] + [("alone", 3, 1, 0.5)]
    returns = spark.createDataFrame(rows, "security_code string, d int, k bigint, return double")
    returns = returns.withColumn("session_date", F.date_from_unix_date("d")).drop("d")
    whole = {(r.code_a, r.code_b): r for r in prices.return_correlations(returns).collect()}
    tiled = prices.return_correlations(returns, tile_size=2).collect()
    assert len(tiled) == len(whole) == 45
    for r in tiled:
        same = whole[r.code_a, r.code_b]
        assert r.samples == same.samples and r.correlation == pytest.approx(same.correlation, abs=1e-12)
        assert (r.correlation is None) or "flat" not in (r.code_a, r.code_b)


def test_forecast_beats_a_constant_guess_on_later_days(spark):
    rows = prices.next_mid_move(spark, table_folder("sf0.01")).where("up_chance is not null and next_move is not null").collect()
    up = sum(r.next_move == 1 for r in rows) / len(rows)
    right = sum((r.up_chance >= 0.5) == (r.next_move == 1) for r in rows) / len(rows)
    assert right > max(up, 1 - up) + 0.15


def test_forecast_learns_from_earlier_days_only(spark):
    log = Tables(spark, table_folder("sf0.001")).order_log()
    moves = [r.asDict() for r in prices.mid_moves(log).collect()]
    days = sorted({m["session_date"] for m in moves})
    state = lambda m: (m["direction"], m["widened"], m["bid_share"])
    expected = []
    for m in moves:
        seen = [o["next"] for o in moves if o["session_date"] < m["session_date"] and o["next"] and state(o) == state(m)]
        chance = None if m["session_date"] == days[0] else (seen.count(1) + 1) / (len(seen) + 2)
        expected.append((m["security_code"], m["session_date"], m["k"], chance))
    got = prices.next_mid_move(spark, table_folder("sf0.001")).select("security_code", "session_date", "t_us", "up_chance")
    assert rows_of(got) == sorted(expected, key=repr)


def test_best_levels_are_the_same_however_ticks_are_cut(spark, monkeypatch):
    monkeypatch.setattr(grid, "REGION_BITS", 2)
    rnd, key = random.Random(5), ["code"]
    changes = {}  # (side, price) -> {tick: depth}
    for side in "BS":
        for price in range(6):
            ticks = sorted(rnd.sample(range(80), 9))
            changes[side, price] = {k: rnd.choice([0, 3, 7]) for k in ticks}
    schema = "code string, buysell string, price bigint, k bigint, depth bigint, orders bigint"
    rows = [("A", s, p, k, d, 1) for (s, p), at in changes.items() for k, d in at.items()]
    g = grid.Grid(0, 79, 1)
    levels = grid.with_grid(spark.createDataFrame(rows, schema), g)
    series = grid.with_grid(spark.createDataFrame([("A",), ("quiet",)], "code string"), g)
    expected, moved = [("quiet", 0, 80, None, None)], sorted({0, *(k for at in changes.values() for k in at)})
    for k, following in zip(moved, [*moved[1:], 80]):
        now = {level: next((d for t, d in sorted(at.items(), reverse=True) if t <= k), 0) for level, at in changes.items()}
        bids, asks = ([p for (s, p), d in now.items() if s == side and d] for side in "BS")
        expected.append(("A", k, following, max(bids, default=None), min(asks, default=None)))
    best = grid.best_level_changes(levels, series, key)
    assert rows_of(best.select("code", "k", "next_k", "b.price", "a.price")) == sorted(expected, key=repr)
