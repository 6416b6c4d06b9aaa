"""Complete answers to spread requests, for a whole table and for requests made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from bookdepth.plans import requests, requests_sql
from bookdepth.sources.tables import Tables
from conftest import table_folder
from oracle import duckdb_rows


def plain(value):
    """Rows and dictionaries as tuples, and floats rounded, so that answers of both engines compare."""
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return round(value, 9) if isinstance(value, float) else value


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_answers_of_a_table(spark, scale):
    folder = table_folder(scale)
    found = requests.spread_request_answers(spark, folder)
    columns, expected = duckdb_rows(requests_sql.SPREAD_REQUEST_ANSWERS_SQL, folder)
    assert found.columns == columns
    assert sorted(map(plain, found.collect()), key=lambda r: r[0]) == sorted(map(plain, expected), key=lambda r: r[0])


def test_one_request_gets_the_answer_it_gets_in_a_table(spark):
    t = Tables(spark, table_folder("sf0.001"))
    every = {r.request_id: r for r in requests.answers(t.order_log(), t.spread_requests()).collect()}
    for row in t.spread_requests().dropDuplicates(["request_id"]).orderBy("request_id").limit(3).collect():
        assert requests.answers(t.order_log(), [row.asDict()]).collect() == [every[row.request_id]]
    unknown = {"request_id": 1, "security_code": "no such", "session_date": dt.date(2031, 3, 3), "end_time": "13:00:00"}
    bad = unknown | {"request_id": 2, "end_time": "25:00:00"}
    known, rejected = sorted(requests.answers(t.order_log(), [unknown, bad]).collect())
    assert (known.reason, known.ladder, len(known.samples), known.samples[0].bid) == (None, [], 1, None)
    assert (rejected.reason, rejected.samples, rejected.ladder) == ("bad_end_time", None, None)
