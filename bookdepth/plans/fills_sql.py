"""Independent DuckDB statement of the fill curves: orders at risk are counted anew for every
length of life."""

from bookdepth.plans.snapshots_sql import EVENTS_CTE, _session_time_sql

ORDER_FILL_CURVES_SQL = f"""
WITH {EVENTS_CTE}, {_session_time_sql('close_time')},
placed AS (
  SELECT security_code, session_date, order_no, min(t_us) AS start
  FROM ev WHERE action = 1 AND t_us > 0 AND price > 0 GROUP BY ALL
),
ends AS (
  SELECT p.*, at_us, min(t_us) FILTER (WHERE action = 2) AS executed, min(t_us) FILTER (WHERE action = 0) AS cancelled
  FROM placed p JOIN cal USING (session_date) JOIN ev e ON e.security_code = p.security_code
    AND e.session_date = p.session_date AND e.order_no = p.order_no AND e.t_us >= p.start
  WHERE p.start < at_us GROUP BY ALL
),
lives AS (
  SELECT security_code, least(executed, cancelled, at_us) - start AS life,
         coalesce(executed = least(executed, cancelled, at_us), false) AS filled
  FROM ends
),
risk AS (
  SELECT a.security_code, a.life, count(*) AS n, (SELECT count(*) FROM lives f
    WHERE f.security_code = a.security_code AND f.life = a.life AND f.filled) AS f
  FROM (SELECT DISTINCT security_code, life FROM lives WHERE filled) a
  JOIN lives l ON l.security_code = a.security_code AND l.life >= a.life
  GROUP BY ALL
),
asked AS (
  SELECT security_code, horizon_s, orders
  FROM (SELECT security_code, count(*) AS orders FROM lives GROUP BY ALL), (VALUES (1), (10), (60), (600), (3600)) AS h(horizon_s)
)
SELECT a.security_code, horizon_s, orders, CAST(coalesce(sum(f), 0) AS BIGINT) AS filled,
       coalesce(1 - product(1 - f / n), 0.0) AS fill_probability
FROM asked a LEFT JOIN risk r ON r.security_code = a.security_code AND r.life <= CAST(horizon_s AS BIGINT) * 1000000
GROUP BY ALL
"""
