"""Independent DuckDB statements of the results of the level feed and of quote recovery. Both
rebuild the level or book in question from midnight at every time it has an event."""

from bookdepth.plans.snapshots_sql import EVENTS_CTE

DEPTH_UPDATES_SQL = f"""
WITH {EVENTS_CTE},
resting AS (SELECT * FROM ev WHERE t_us > 0 AND buysell IN ('B', 'S') AND price IS NOT NULL),
times AS (SELECT DISTINCT security_code, session_date, buysell, price, t_us AS t FROM resting),
orders_at AS (
  SELECT tm.*, e.order_no, sum(e.signed_volume) AS rv
  FROM times tm JOIN resting e ON e.security_code = tm.security_code AND e.session_date = tm.session_date
    AND e.buysell = tm.buysell AND e.price = tm.price AND e.t_us <= tm.t
  GROUP BY ALL
),
states AS (
  SELECT security_code, session_date, buysell, price, t, CAST(coalesce(sum(rv) FILTER (WHERE rv > 0), 0) AS BIGINT) AS volume,
         count(*) FILTER (WHERE rv > 0) AS orders
  FROM orders_at GROUP BY ALL
),
steps AS (
  SELECT *, coalesce(lag(volume) OVER w, 0) AS volume_before, coalesce(lag(orders) OVER w, 0) AS orders_before
  FROM states WINDOW w AS (PARTITION BY security_code, session_date, buysell, price ORDER BY t)
)
SELECT security_code, session_date, buysell, price, t AS t_us, volume, orders, volume - volume_before AS volume_change
FROM steps WHERE volume <> volume_before OR orders <> orders_before
"""

QUOTE_RECOVERY_SQL = f"""
WITH {EVENTS_CTE},
times AS (
  SELECT security_code, session_date, t_us AS t, CAST(coalesce(sum(volume) FILTER (WHERE action = 2), 0) AS BIGINT) AS executed
  FROM ev WHERE t_us > 0 GROUP BY ALL
),
orders_at AS (
  SELECT tm.security_code, tm.session_date, tm.t, e.buysell, e.order_no, e.price, sum(e.signed_volume) AS rv
  FROM times tm JOIN ev e ON e.security_code = tm.security_code AND e.session_date = tm.session_date
    AND e.t_us > 0 AND e.t_us <= tm.t
  GROUP BY ALL
),
gaps AS (
  SELECT security_code, session_date, t,
         min(price) FILTER (WHERE buysell = 'S') - max(price) FILTER (WHERE buysell = 'B') AS gap
  FROM orders_at WHERE rv > 0 GROUP BY ALL
),
steps AS (
  SELECT *, lag(gap) OVER (PARTITION BY security_code, session_date ORDER BY t) AS gap_before
  FROM times LEFT JOIN gaps USING (security_code, session_date, t)
),
widened AS (SELECT * FROM steps WHERE gap_before > 0 AND (gap IS NULL OR gap > gap_before)),
recovered AS (
  SELECT w.security_code, w.session_date, w.t, min(g.t) AS recovered_us
  FROM widened w JOIN gaps g ON g.security_code = w.security_code AND g.session_date = w.session_date
    AND g.t > w.t AND g.gap <= w.gap_before
  GROUP BY ALL
)
SELECT security_code, session_date, t AS t_us, gap_before, gap AS gap_after, executed, recovered_us - t AS recovery_us
FROM widened LEFT JOIN recovered USING (security_code, session_date, t)
"""
