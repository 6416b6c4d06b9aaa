"""Compare a Spark result with an independent DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("order_log", "instruments", "trading_days", "spread_requests")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, rel_tol: float = 1e-9) -> int:
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    dcols, exp = duckdb_rows(sql, folder)
    assert dcols == cols, f"columns differ: spark {cols} duckdb {dcols}"
    exp = [tuple(_norm(v) for v in r) for r in exp]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} duckdb {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (c, g, e)
            else:
                assert a == b, (c, g, e)
    return len(got)
