"""Independent DuckDB statements of the results of the trade jobs. The quotes before an
execution, or at an event, come from a book rebuilt from midnight for it."""

from bookdepth.plans.series_sql import CLOSE_US, OPEN_US, _grid_cte
from bookdepth.plans.snapshots_sql import EVENTS_CTE, SESSION_CLOSE_SPREAD_SQL

EXECUTION_COSTS_SQL = f"""
WITH {EVENTS_CTE},
executed AS (
  SELECT * FROM ev WHERE action = 2 AND t_us > 0 AND buysell IN ('B', 'S') AND trade_price > 0
),
before AS (
  SELECT x.record_no, e.buysell, e.order_no, e.price, sum(e.signed_volume) AS rv
  FROM executed x JOIN ev e ON e.security_code = x.security_code AND e.session_date = x.session_date
    AND e.t_us > 0 AND e.t_us < x.t_us
  GROUP BY ALL
),
q AS (
  SELECT record_no, CAST(max(price) FILTER (WHERE buysell = 'B') AS DOUBLE) AS bid,
         CAST(min(price) FILTER (WHERE buysell = 'S') AS DOUBLE) AS ask
  FROM before WHERE rv > 0 GROUP BY ALL
)
SELECT record_no, security_code, session_date, t_us, buysell, order_no, trade_price, volume, bid, ask,
       CASE WHEN buysell = 'B' THEN 1 ELSE -1 END * (CAST(trade_price AS DOUBLE) - (bid + ask) / 2)
         / nullif((bid + ask) / 2, 0) AS cost
FROM executed LEFT JOIN q USING (record_no)
"""

DAILY_MARKET_REPORT_SQL = f"""
WITH {EVENTS_CTE},
traded AS (
  SELECT security_code, session_date, arg_min(trade_price, (t_us, record_no)) AS open_price,
         max(trade_price) AS high_price, min(trade_price) AS low_price,
         arg_max(trade_price, (t_us, record_no)) AS close_price, count(*) AS trades,
         CAST(sum(volume) AS BIGINT) AS volume, CAST(sum(trade_price * volume) AS DOUBLE) AS turnover
  FROM ev WHERE action = 2 AND t_us > 0 AND trade_price > 0 AND volume > 0 GROUP BY ALL
),
closing AS ({SESSION_CLOSE_SPREAD_SQL})
SELECT security_code, session_date, currency, open_price, high_price, low_price, close_price,
       coalesce(trades, 0) AS trades, coalesce(volume, 0) AS volume, coalesce(turnover, 0) AS turnover,
       turnover / volume AS vwap, bid, ask, spread
FROM instruments
CROSS JOIN (SELECT session_date FROM trading_days WHERE day_kind IN ('regular', 'short'))
LEFT JOIN traded USING (security_code, session_date)
LEFT JOIN closing USING (security_code, session_date)
"""

ORDER_FLOW_IMPACT_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(OPEN_US, CLOSE_US, 60_000_000)},
times AS (SELECT DISTINCT security_code, session_date, t_us AS t FROM ev WHERE t_us > 0),
orders_at AS (
  SELECT tm.security_code, tm.session_date, tm.t, e.buysell, e.order_no, e.price, sum(e.signed_volume) AS rv
  FROM times tm JOIN ev e ON e.security_code = tm.security_code AND e.session_date = tm.session_date
    AND e.t_us > 0 AND e.t_us <= tm.t
  GROUP BY ALL
),
levels_at AS (
  SELECT security_code, session_date, t, buysell, price, sum(rv) AS volume
  FROM orders_at WHERE rv > 0 AND buysell IN ('B', 'S') AND price IS NOT NULL GROUP BY ALL
),
tops AS (
  SELECT security_code, session_date, t,
    max(price) FILTER (WHERE buysell = 'B') AS b, arg_max(volume, price) FILTER (WHERE buysell = 'B') AS bv,
    min(price) FILTER (WHERE buysell = 'S') AS a, arg_min(volume, price) FILTER (WHERE buysell = 'S') AS av
  FROM levels_at GROUP BY ALL
),
steps AS (
  SELECT security_code, session_date, t, b, bv, a, av,
    lag(b) OVER w AS b0, lag(bv) OVER w AS bv0, lag(a) OVER w AS a0, lag(av) OVER w AS av0
  FROM times LEFT JOIN tops USING (security_code, session_date, t)
  WINDOW w AS (PARTITION BY security_code, session_date ORDER BY t)
),
flows AS (
  SELECT security_code, session_date, (t - {OPEN_US} + 59999999) // 60000000 AS k,
    sum(CASE WHEN b >= b0 THEN bv ELSE 0 END - CASE WHEN b <= b0 THEN bv0 ELSE 0 END
        - CASE WHEN a <= a0 THEN av ELSE 0 END + CASE WHEN a >= a0 THEN av0 ELSE 0 END) AS flow
  FROM steps
  WHERE t > {OPEN_US} AND b IS NOT NULL AND a IS NOT NULL AND b0 IS NOT NULL AND a0 IS NOT NULL
  GROUP BY ALL
),
mids AS (SELECT security_code, session_date, k, (bid + ask) / 2 AS mid FROM series),
bars AS (
  SELECT m.security_code, CAST(coalesce(flow, 0) AS DOUBLE) AS flow, m.mid / s.mid - 1 AS ret
  FROM mids m JOIN mids s ON s.security_code = m.security_code AND s.session_date = m.session_date AND s.k = m.k - 1
  LEFT JOIN flows f ON f.security_code = m.security_code AND f.session_date = m.session_date AND f.k = m.k
  WHERE m.mid IS NOT NULL AND s.mid <> 0
)
SELECT security_code, count(*) AS samples,
       CASE WHEN min(flow) <> max(flow) THEN regr_slope(ret, flow) END AS slope,
       CASE WHEN min(flow) <> max(flow) AND min(ret) <> max(ret) THEN regr_r2(ret, flow) END AS r2
FROM bars GROUP BY ALL
"""
