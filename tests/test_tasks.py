"""Tasks stay small as the log grows."""

import math

from bookdepth.operators import events, grid
from bookdepth.sources.tables import input_bytes


def test_a_larger_log_is_dealt_out_to_more_tasks(spark, tmp_path, monkeypatch):
    folder = tmp_path / "order log"
    spark.range(50_000).repartition(3).write.parquet(str(folder))
    stored = sum(f.stat().st_size for f in folder.glob("*.parquet"))
    log = spark.read.parquet(str(folder))
    assert input_bytes(log.where("id > 5")) == stored

    monkeypatch.setattr(events, "TASK_BYTES", stored // 20)
    assert events.spread_by(log, ["id"]).rdd.getNumPartitions() == math.ceil(stored / (stored // 20))
    monkeypatch.setattr(events, "TASK_BYTES", stored)
    assert events.spread_by(log, ["id"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rows_without_files_take_the_sessions_partitions(spark):
    assert input_bytes(spark.range(5)) == 0


def test_levels_are_summed_and_followed_in_one_shuffle(spark, capsys):
    # Two made-up orders at one price: the second joins at tick 3, the first leaves at tick 5.
    rows = [("A", "B", 10, 0, 7, 7), ("A", "B", 10, 3, 5, 5), ("A", "B", 10, 5, -7, 0)]
    running = spark.createDataFrame(rows, "code string, buysell string, price int, k long, d long, remaining_volume long")
    levels = grid.level_changes(grid.with_grid(running, grid.Grid(0, 9, 1)), ["code"])
    assert [(r.k, r.depth, r.orders, r.next_k) for r in levels.orderBy("k").collect()] == [(0, 7, 1, 3), (3, 12, 2, 5), (5, 5, 1, 10)]
    levels.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
