"""Running sums split by time against plain sums, on rows made up for the tests."""

from __future__ import annotations

import random

from bookdepth.operators.running import sums_before


def test_sums_of_earlier_rows_across_slices(spark):
    rnd = random.Random(1)
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", rnd.randint(0, 400), rnd.choice([None, -2, 5, 9])) for i in range(600)]
    found = sums_before(spark.createDataFrame(rows, "i int, key string, t_us long, v long"), ["key"], ["v"], slice_us=50)
    assert found.count() == len(rows)
    for r in found.collect():
        assert r.v_before == sum(v or 0 for _, key, t, v in rows if key == r.key and t < r.t_us)
