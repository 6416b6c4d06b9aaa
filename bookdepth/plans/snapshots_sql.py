"""Independent DuckDB statements of the results of the snapshot jobs, used as
checks: each statement states a job's result directly over the raw tables,
registered as views under their table names, with no shared algorithm.
"""

# The raw log with copies collapsed, the parsed time of day (t_us) and the
# signed volume: the log rules every statement below starts from.
EVENTS_CTE = r"""
raw AS (SELECT DISTINCT * FROM order_log),
parsed AS (
  SELECT *, regexp_extract(order_time,
      '^\s*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?\s*$',
      ['h', 'm', 's', 'x', 'f']) AS p
  FROM raw
),
ev AS (
  SELECT * EXCLUDE (p),
    CASE WHEN TRY_CAST(p.h AS BIGINT) < 24 AND TRY_CAST(p.m AS BIGINT) < 60
              AND TRY_CAST(p.s AS BIGINT) < 60
         THEN ((TRY_CAST(p.h AS BIGINT) * 60 + TRY_CAST(p.m AS BIGINT)) * 60
               + TRY_CAST(p.s AS BIGINT)) * 1000000
              + TRY_CAST(rpad(p.f, 6, '0') AS BIGINT) END AS t_us,
    CASE WHEN action = 1 THEN volume WHEN action IN (0, 2) THEN -volume END AS signed_volume
  FROM parsed
)"""


def remainders_cte(t1_us: int, t2_us: int) -> str:
    return f"""
rem AS (
  SELECT security_code, session_date, buysell, order_no, price,
         CAST(sum(signed_volume) AS BIGINT) AS remaining_volume
  FROM ev WHERE t_us > {t1_us} AND t_us <= {t2_us}
  GROUP BY ALL HAVING sum(signed_volume) <> 0
),
live AS (
  SELECT * FROM rem
  WHERE buysell IN ('B', 'S') AND remaining_volume > 0 AND price IS NOT NULL
)"""


ONE_PM_US = 13 * 3600 * 1_000_000
NOON_US = 12 * 3600 * 1_000_000

SIGNED_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT record_no, security_code, session_date, t_us, buysell, order_no, price,
       signed_volume
FROM ev WHERE t_us > 0 AND t_us <= {ONE_PM_US}
"""

REMAINING_VOLUMES_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)}
SELECT * FROM rem
"""

NEGATIVE_REMAINDERS_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)}
SELECT * FROM rem WHERE remaining_volume < 0
"""

ORDER_BOOK_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)},
lad AS (
  SELECT security_code, session_date, price,
         CAST(coalesce(sum(remaining_volume) FILTER (WHERE buysell = 'B'), 0) AS BIGINT) AS buy,
         CAST(coalesce(sum(remaining_volume) FILTER (WHERE buysell = 'S'), 0) AS BIGINT) AS sell
  FROM live GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY security_code, session_date
                                  ORDER BY price DESC) AS INT) AS level_rank
FROM lad
"""

SPREAD_SNAPSHOT_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)},
books AS (SELECT DISTINCT security_code, session_date FROM order_log),
q AS (
  SELECT security_code, session_date,
         CAST(max(price) FILTER (WHERE buysell = 'B') AS DOUBLE) AS bid,
         CAST(min(price) FILTER (WHERE buysell = 'S') AS DOUBLE) AS ask
  FROM live GROUP BY ALL
)
SELECT security_code, session_date, bid, ask,
       2 * (ask - bid) / nullif(ask + bid, 0) AS spread
FROM books LEFT JOIN q USING (security_code, session_date)
"""

TOP_OF_BOOK_SNAPSHOT_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)},
books AS (SELECT DISTINCT security_code, session_date FROM order_log),
lv AS (
  SELECT security_code, session_date, buysell, price,
         sum(remaining_volume) AS volume, count(*) AS orders
  FROM live GROUP BY ALL
),
q AS (
  SELECT security_code, session_date,
         max(price) FILTER (WHERE buysell = 'B') AS bid,
         min(price) FILTER (WHERE buysell = 'S') AS ask
  FROM lv GROUP BY ALL
)
SELECT b.security_code, b.session_date,
       CAST(q.bid AS DOUBLE) AS bid,
       CAST(coalesce(bl.volume, 0) AS BIGINT) AS bid_volume,
       CAST(coalesce(bl.orders, 0) AS BIGINT) AS bid_orders,
       CAST(q.ask AS DOUBLE) AS ask,
       CAST(coalesce(al.volume, 0) AS BIGINT) AS ask_volume,
       CAST(coalesce(al.orders, 0) AS BIGINT) AS ask_orders,
       2 * (CAST(q.ask AS DOUBLE) - CAST(q.bid AS DOUBLE))
         / nullif(CAST(q.ask AS DOUBLE) + CAST(q.bid AS DOUBLE), 0) AS spread
FROM books b
LEFT JOIN q USING (security_code, session_date)
LEFT JOIN lv bl ON bl.security_code = b.security_code AND bl.session_date = b.session_date
               AND bl.buysell = 'B' AND bl.price = q.bid
LEFT JOIN lv al ON al.security_code = b.security_code AND al.session_date = b.session_date
               AND al.buysell = 'S' AND al.price = q.ask
"""

BOOK_DEPTH_TOP_LEVELS_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)},
lv AS (
  SELECT security_code, session_date, buysell, price,
         CAST(sum(remaining_volume) AS BIGINT) AS volume, count(*) AS orders
  FROM live GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY security_code, session_date, buysell
        ORDER BY CASE WHEN buysell = 'B' THEN -price ELSE price END) AS INT) AS level
  FROM lv
)
SELECT security_code, session_date, buysell, level, price, volume, orders
FROM r WHERE level <= 5
"""

CUMULATIVE_DEPTH_SNAPSHOT_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)},
lv AS (
  SELECT security_code, session_date, buysell, price,
         CAST(sum(remaining_volume) AS BIGINT) AS volume
  FROM live GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY security_code, session_date, buysell
        ORDER BY CASE WHEN buysell = 'B' THEN -price ELSE price END) AS INT) AS level
  FROM lv
)
SELECT security_code, session_date, buysell, level, price, volume,
       CAST(sum(volume) OVER (PARTITION BY security_code, session_date, buysell
            ORDER BY level ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS cumulative_volume
FROM r
"""

LADDER_DIFF_SQL = f"""
WITH {EVENTS_CTE},
r AS (
  SELECT security_code, session_date, buysell, order_no, price,
         sum(signed_volume) FILTER (WHERE t_us <= {NOON_US}) AS r1,
         sum(signed_volume) AS r2
  FROM ev WHERE t_us > 0 AND t_us <= {ONE_PM_US} GROUP BY ALL
),
l AS (
  SELECT security_code, session_date, price,
    sum(CASE WHEN buysell = 'B' AND r2 > 0 THEN r2 ELSE 0 END)
      - sum(CASE WHEN buysell = 'B' AND r1 > 0 THEN r1 ELSE 0 END) AS buy_change,
    sum(CASE WHEN buysell = 'S' AND r2 > 0 THEN r2 ELSE 0 END)
      - sum(CASE WHEN buysell = 'S' AND r1 > 0 THEN r1 ELSE 0 END) AS sell_change
  FROM r WHERE buysell IN ('B', 'S') AND price IS NOT NULL GROUP BY ALL
)
SELECT security_code, session_date, price,
       CAST(buy_change AS BIGINT) AS buy_change, CAST(sell_change AS BIGINT) AS sell_change
FROM l WHERE buy_change <> 0 OR sell_change <> 0
"""


def _session_time_sql(column: str) -> str:
    return f"""
cal AS (
  SELECT session_date,
    (CAST(split_part({column}, ':', 1) AS BIGINT) * 3600
     + CAST(split_part({column}, ':', 2) AS BIGINT) * 60
     + CAST(split_part({column}, ':', 3) AS BIGINT)) * 1000000 AS at_us
  FROM trading_days WHERE {column} IS NOT NULL
),
rem AS (
  SELECT security_code, session_date, buysell, order_no, price,
         CAST(sum(signed_volume) AS BIGINT) AS remaining_volume
  FROM ev JOIN cal USING (session_date) WHERE t_us > 0 AND t_us <= at_us
  GROUP BY ALL HAVING sum(signed_volume) <> 0
),
live AS (
  SELECT * FROM rem
  WHERE buysell IN ('B', 'S') AND remaining_volume > 0 AND price IS NOT NULL
)"""


def _ladder_of_live() -> str:
    return """
lad AS (
  SELECT security_code, session_date, price,
         CAST(coalesce(sum(remaining_volume) FILTER (WHERE buysell = 'B'), 0) AS BIGINT) AS buy,
         CAST(coalesce(sum(remaining_volume) FILTER (WHERE buysell = 'S'), 0) AS BIGINT) AS sell
  FROM live GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY security_code, session_date
                                  ORDER BY price DESC) AS INT) AS level_rank
FROM lad"""


SESSION_CLOSE_BOOK_SQL = f"WITH {EVENTS_CTE}, {_session_time_sql('close_time')}, {_ladder_of_live()}"
SESSION_OPEN_BOOK_SQL = f"WITH {EVENTS_CTE}, {_session_time_sql('open_time')}, {_ladder_of_live()}"
SESSION_CLOSE_REMAINDERS_SQL = f"WITH {EVENTS_CTE}, {_session_time_sql('close_time')} SELECT * FROM live"

SESSION_CLOSE_SPREAD_SQL = f"""
WITH {EVENTS_CTE}, {_session_time_sql('close_time')},
books AS (SELECT DISTINCT security_code, session_date FROM order_log),
q AS (
  SELECT security_code, session_date,
         CAST(max(price) FILTER (WHERE buysell = 'B') AS DOUBLE) AS bid,
         CAST(min(price) FILTER (WHERE buysell = 'S') AS DOUBLE) AS ask
  FROM live GROUP BY ALL
)
SELECT security_code, session_date, cal.at_us AS close_us, bid, ask,
       2 * (ask - bid) / nullif(ask + bid, 0) AS spread
FROM books JOIN cal USING (session_date) LEFT JOIN q USING (security_code, session_date)
"""

LISTED_SPREAD_SNAPSHOT_SQL = f"""
WITH {EVENTS_CTE}, {remainders_cte(0, ONE_PM_US)},
books AS (
  SELECT i.security_code, d.session_date FROM instruments i, trading_days d
  WHERE d.day_kind IN ('regular', 'short')
),
q AS (
  SELECT security_code, session_date,
         CAST(max(price) FILTER (WHERE buysell = 'B') AS DOUBLE) AS bid,
         CAST(min(price) FILTER (WHERE buysell = 'S') AS DOUBLE) AS ask
  FROM live GROUP BY ALL
)
SELECT security_code, session_date, bid, ask,
       2 * (ask - bid) / nullif(ask + bid, 0) AS spread
FROM books LEFT JOIN q USING (security_code, session_date)
"""
