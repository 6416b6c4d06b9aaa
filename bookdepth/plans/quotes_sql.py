"""Independent DuckDB statements of the results of the tick-by-tick quote jobs: the book
is rebuilt from midnight at every distinct event time of every book."""

from bookdepth.plans.snapshots_sql import EVENTS_CTE

QUOTES_AT_EVENT_TIMES_CTE = f"""{EVENTS_CTE},
times AS (SELECT DISTINCT security_code, session_date, t_us AS t FROM ev WHERE t_us > 0),
ord AS (
  SELECT tm.security_code, tm.session_date, tm.t, e.buysell, e.order_no, e.price,
         sum(e.signed_volume) AS rv
  FROM times tm JOIN ev e ON e.security_code = tm.security_code
    AND e.session_date = tm.session_date AND e.t_us > 0 AND e.t_us <= tm.t
  GROUP BY ALL
),
q AS (
  SELECT security_code, session_date, t,
    CAST(max(price) FILTER (WHERE buysell = 'B') AS DOUBLE) AS bid,
    CAST(min(price) FILTER (WHERE buysell = 'S') AS DOUBLE) AS ask
  FROM ord WHERE rv > 0 AND buysell IN ('B', 'S') AND price IS NOT NULL GROUP BY ALL
),
qt AS (SELECT tm.security_code, tm.session_date, tm.t, q.bid, q.ask
       FROM times tm LEFT JOIN q USING (security_code, session_date, t)),
m AS (
  SELECT *, lag(bid) OVER w AS pb, lag(ask) OVER w AS pa, row_number() OVER w AS rn
  FROM qt WINDOW w AS (PARTITION BY security_code, session_date ORDER BY t)
),
chg AS (
  SELECT security_code, session_date, t AS t_us, bid, ask FROM m
  WHERE (rn = 1 AND (bid IS NOT NULL OR ask IS NOT NULL))
     OR (rn > 1 AND (bid IS DISTINCT FROM pb OR ask IS DISTINCT FROM pa))
)"""

QUOTE_CHANGE_EVENTS_SQL = f"""
WITH {QUOTES_AT_EVENT_TIMES_CTE}
SELECT * FROM chg
"""

TIME_WEIGHTED_SPREAD_SQL = f"""
WITH {QUOTES_AT_EVENT_TIMES_CTE},
books AS (SELECT DISTINCT security_code, session_date FROM order_log),
seg AS (
  SELECT security_code, session_date, 2 * (ask - bid) / nullif(ask + bid, 0) AS spread,
    least(coalesce(lead(t_us) OVER (PARTITION BY security_code, session_date ORDER BY t_us), 86400000000),
          67500000000) - greatest(t_us, 36000000000) AS len
  FROM chg
),
agg AS (
  SELECT security_code, session_date, sum(spread * len) AS area, sum(len) AS defined
  FROM seg WHERE len > 0 AND spread IS NOT NULL GROUP BY ALL
)
SELECT security_code, session_date, area / defined AS avg_spread,
       coalesce(defined / 31500000000.0, 0.0) AS defined_share
FROM books LEFT JOIN agg USING (security_code, session_date)
"""
