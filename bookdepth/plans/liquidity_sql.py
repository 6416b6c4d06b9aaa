"""Independent DuckDB statements of the results of the liquidity jobs. Each rebuilds the
queue, level or ladder in question from midnight for every row."""

from bookdepth.plans.series_sql import CLOSE_US, NOON_US, ONE_PM_US, OPEN_US, _grid_cte
from bookdepth.plans.snapshots_sql import EVENTS_CTE, _session_time_sql

ORDER_QUEUE_AHEAD_SQL = f"""
WITH {EVENTS_CTE},
placed AS (
  SELECT * FROM ev WHERE action = 1 AND t_us > 0 AND buysell IN ('B', 'S') AND volume > 0 AND price > 0
),
ahead AS (
  SELECT p.record_no, e.order_no, sum(e.signed_volume) AS rv
  FROM placed p JOIN ev e ON e.security_code = p.security_code AND e.session_date = p.session_date
    AND e.buysell = p.buysell AND e.price = p.price AND e.order_no <> p.order_no
    AND e.t_us > 0 AND e.t_us < p.t_us
  GROUP BY ALL HAVING sum(e.signed_volume) > 0
),
queue AS (SELECT record_no, sum(rv) AS volume, count(*) AS orders FROM ahead GROUP BY ALL),
done AS (
  SELECT p.record_no, sum(e.volume) AS executed
  FROM placed p JOIN ev e ON e.security_code = p.security_code AND e.session_date = p.session_date
    AND e.buysell = p.buysell AND e.price = p.price AND e.order_no = p.order_no
    AND e.action = 2 AND e.t_us >= p.t_us
  GROUP BY ALL
)
SELECT p.record_no, security_code, session_date, t_us, buysell, order_no, price, p.volume,
       CAST(coalesce(queue.volume, 0) AS BIGINT) AS queue_volume, coalesce(queue.orders, 0) AS queue_orders,
       CAST(coalesce(executed, 0) AS BIGINT) AS executed
FROM placed p LEFT JOIN queue USING (record_no) LEFT JOIN done USING (record_no)
"""

LEVEL_LIFETIMES_SQL = f"""
WITH {EVENTS_CTE}, {_session_time_sql('close_time')},
until_close AS (
  SELECT ev.*, at_us FROM ev JOIN cal USING (session_date)
  WHERE t_us > 0 AND t_us <= at_us AND buysell IN ('B', 'S') AND price IS NOT NULL
),
times AS (SELECT DISTINCT security_code, session_date, buysell, price, at_us, t_us AS t FROM until_close),
orders AS (
  SELECT tm.*, e.order_no, sum(e.signed_volume) AS rv
  FROM times tm JOIN until_close e ON e.security_code = tm.security_code AND e.session_date = tm.session_date
    AND e.buysell = tm.buysell AND e.price = tm.price AND e.t_us <= tm.t
  GROUP BY ALL
),
states AS (
  SELECT security_code, session_date, buysell, price, at_us, t, coalesce(max(rv), 0) > 0 AS live FROM orders GROUP BY ALL
),
spans AS (
  SELECT *, coalesce(lead(t) OVER w, at_us) - t AS us, coalesce(lag(live) OVER w, false) AS was
  FROM states WINDOW w AS (PARTITION BY security_code, session_date, buysell, price ORDER BY t)
),
numbered AS (
  SELECT *, sum(CAST(live AND NOT was AS INT))
            OVER (PARTITION BY security_code, session_date, buysell, price ORDER BY t) AS life
  FROM spans
),
lives AS (
  SELECT security_code, session_date, buysell, price, life, sum(us) FILTER (WHERE live) AS us,
         count(*) FILTER (WHERE was AND NOT live) AS emptied
  FROM numbered WHERE life > 0 GROUP BY ALL
)
SELECT security_code, session_date, buysell, price, count(*) AS lives, CAST(sum(emptied) AS BIGINT) AS times_emptied,
       CAST(sum(us) AS BIGINT) AS live_us, CAST(max(us) AS BIGINT) AS longest_us
FROM lives GROUP BY ALL
"""

SPREAD_REGIMES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(OPEN_US, CLOSE_US, 60_000_000)},
states AS (
  SELECT security_code, session_date, k, tick_us,
    CASE WHEN bid >= ask THEN 'crossed' WHEN bid < ask THEN 'normal'
         WHEN bid IS NULL AND ask IS NULL THEN 'empty' ELSE 'one_sided' END AS regime
  FROM series
),
numbered AS (
  SELECT *, k - row_number() OVER (PARTITION BY security_code, session_date, regime ORDER BY k) AS run FROM states
)
SELECT security_code, session_date, min(k) AS start_k, max(k) AS end_k, min(tick_us) AS start_us,
       max(tick_us) AS end_us, regime, count(*) AS ticks
FROM numbered GROUP BY security_code, session_date, regime, run
"""

SWEEP_COST_SERIES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, ONE_PM_US, 60_000_000)},
asked AS (SELECT * FROM (VALUES ('buy', 'S', 1), ('sell', 'B', -1)) AS d(direction, side, sign), (VALUES (100), (1000)) AS v(quantity)),
taken AS (
  SELECT security_code, session_date, k, direction, quantity, price,
    least(volume, quantity - coalesce(sum(volume) OVER (
      PARTITION BY security_code, session_date, k, direction, quantity ORDER BY sign * price
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS volume
  FROM lv JOIN asked ON lv.buysell = asked.side
),
fills AS (
  SELECT security_code, session_date, k, direction, quantity, sum(volume) AS filled,
         CAST(sum(volume * price) AS DOUBLE) / sum(volume) AS avg_price
  FROM taken WHERE volume > 0 GROUP BY ALL
)
SELECT s.security_code, s.session_date, s.k, s.tick_us, a.direction, CAST(a.quantity AS BIGINT) AS quantity,
       CAST(coalesce(filled, 0) AS BIGINT) AS filled, avg_price, (s.bid + s.ask) / 2 AS mid
FROM series s CROSS JOIN asked a LEFT JOIN fills USING (security_code, session_date, k, direction, quantity)
"""
