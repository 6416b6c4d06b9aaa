"""Independent DuckDB statements of the results of the activity and feed-quality jobs."""

from bookdepth.plans.snapshots_sql import EVENTS_CTE

ORDER_LIFECYCLE_CTE = """
lc AS (
  SELECT security_code, session_date, order_no,
    CAST(coalesce(sum(volume) FILTER (WHERE action = 1), 0) AS BIGINT) AS placed,
    CAST(coalesce(sum(volume) FILTER (WHERE action = 0), 0) AS BIGINT) AS cancelled,
    CAST(coalesce(sum(volume) FILTER (WHERE action = 2), 0) AS BIGINT) AS executed,
    count(*) AS events,
    count(*) FILTER (WHERE action IS NULL OR action NOT IN (0, 1, 2)) AS other_events,
    min(t_us) AS first_us, max(t_us) AS last_us
  FROM ev GROUP BY ALL
)"""

ORDER_LIFECYCLE_SQL = f"""
WITH {EVENTS_CTE}, {ORDER_LIFECYCLE_CTE}
SELECT security_code, session_date, order_no, placed, cancelled, executed,
       placed - cancelled - executed AS net_volume, events, other_events, first_us, last_us
FROM lc
"""

ORDER_OUTCOMES_SQL = f"""
WITH {EVENTS_CTE}, {ORDER_LIFECYCLE_CTE}
SELECT security_code, session_date, order_no,
  CASE WHEN placed = 0 THEN 'orphan'
       WHEN cancelled + executed > placed THEN 'overdrawn'
       WHEN executed = placed THEN 'filled'
       WHEN executed = 0 AND cancelled > 0 THEN 'cancelled'
       WHEN executed > 0 AND cancelled > 0 THEN 'partly_filled_cancelled'
       WHEN executed > 0 THEN 'partly_filled_open'
       ELSE 'open' END AS outcome
FROM lc
"""

CANCEL_FILL_RATIOS_SQL = f"""
WITH {EVENTS_CTE}, {ORDER_LIFECYCLE_CTE},
b AS (
  SELECT security_code, session_date, CAST(sum(placed) AS BIGINT) AS placed,
         CAST(sum(cancelled) AS BIGINT) AS cancelled, CAST(sum(executed) AS BIGINT) AS executed
  FROM lc GROUP BY ALL
)
SELECT *, CAST(cancelled AS DOUBLE) / nullif(placed, 0) AS cancel_ratio,
          CAST(executed AS DOUBLE) / nullif(placed, 0) AS fill_ratio
FROM b
"""

ORPHAN_EVENTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT e.record_no, e.security_code, e.session_date, e.buysell, e.order_no, e.price, e.action, e.volume
FROM ev e
WHERE e.action IN (0, 2) AND NOT EXISTS (
  SELECT 1 FROM ev p
  WHERE p.action = 1 AND p.security_code = e.security_code AND p.session_date = e.session_date
    AND p.buysell IS NOT DISTINCT FROM e.buysell AND p.order_no = e.order_no
    AND p.price IS NOT DISTINCT FROM e.price)
"""

OFF_PRICE_FILLS_SQL = f"""
WITH {EVENTS_CTE},
pl AS (
  SELECT security_code, session_date, buysell, order_no, min(price) AS placed_price
  FROM ev WHERE action = 1 GROUP BY ALL
)
SELECT e.record_no, e.security_code, e.session_date, e.buysell, e.order_no,
       e.price AS fill_price, pl.placed_price, e.volume
FROM ev e JOIN pl ON pl.security_code = e.security_code AND pl.session_date = e.session_date
  AND pl.buysell IS NOT DISTINCT FROM e.buysell AND pl.order_no = e.order_no
WHERE e.action = 2 AND NOT EXISTS (
  SELECT 1 FROM ev p
  WHERE p.action = 1 AND p.security_code = e.security_code AND p.session_date = e.session_date
    AND p.buysell IS NOT DISTINCT FROM e.buysell AND p.order_no = e.order_no
    AND p.price IS NOT DISTINCT FROM e.price)
"""

DUPLICATE_RECORDS_SQL = """
SELECT record_no, count(*) AS copies FROM order_log GROUP BY record_no HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = f"""
WITH {EVENTS_CTE},
l AS (
  SELECT session_date, t_us,
         epoch_us(received_at) - (CAST(epoch(CAST(session_date AS TIMESTAMP)) AS BIGINT) * 1000000 + t_us)
           AS lag
  FROM ev
)
SELECT session_date,
  CASE WHEN t_us IS NULL THEN 'unknown' WHEN lag <= 1000000 THEN 'le_1s'
       WHEN lag <= 60000000 THEN 'le_1m' WHEN lag <= 600000000 THEN 'le_10m'
       WHEN lag <= 3600000000 THEN 'le_1h' ELSE 'gt_1h' END AS lag_bucket,
  count(*) AS records
FROM l GROUP BY ALL
"""

EVENT_COUNTS_BY_ACTION_SQL = f"""
WITH {EVENTS_CTE}
SELECT security_code, session_date, action, count(*) AS events,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS total_volume
FROM ev GROUP BY ALL
"""

BOOK_ACTIVITY_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}
SELECT security_code, session_date, count(*) AS events, count(DISTINCT order_no) AS orders,
       min(t_us) AS first_us, max(t_us) AS last_us,
       count(*) FILTER (WHERE t_us IS NULL) AS unparsed
FROM ev GROUP BY ALL
"""

EXECUTION_VOLUME_BARS_SQL = f"""
WITH {EVENTS_CTE}
SELECT security_code, session_date, ((t_us + 299999999) // 300000000) * 300000000 AS bar_end_us,
       count(*) AS executions, CAST(sum(volume) AS BIGINT) AS volume,
       min(price) AS min_price, max(price) AS max_price
FROM ev WHERE action = 2 AND t_us > 0 AND volume IS NOT NULL GROUP BY ALL
"""

EVENT_RATE_BARS_SQL = f"""
WITH {EVENTS_CTE}
SELECT security_code, session_date, ((t_us + 59999999) // 60000000) * 60000000 AS bar_end_us,
       count(*) AS events,
       count(*) FILTER (WHERE action = 1) AS places,
       count(*) FILTER (WHERE action = 0) AS cancels,
       count(*) FILTER (WHERE action = 2) AS executions,
       count(*) FILTER (WHERE action IS NULL OR action NOT IN (0, 1, 2)) AS others
FROM ev WHERE t_us > 0 GROUP BY ALL
"""

QUARANTINE_REPORT_SQL = f"""
WITH {EVENTS_CTE},
v AS (
  SELECT session_date,
    CASE WHEN t_us IS NULL THEN 'bad_time'
         WHEN buysell IS NULL OR buysell NOT IN ('B', 'S') THEN 'bad_side'
         WHEN action IS NULL OR action NOT IN (0, 1, 2) THEN 'bad_action'
         WHEN volume IS NULL OR volume <= 0 THEN 'bad_volume'
         WHEN price IS NULL OR price < 0 THEN 'bad_price'
         WHEN security_code NOT IN (SELECT security_code FROM instruments) THEN 'unknown_code'
         WHEN session_date NOT IN (SELECT session_date FROM trading_days
                                   WHERE day_kind IN ('regular', 'short')) THEN 'closed_day'
    END AS reason
  FROM ev
),
c AS (SELECT session_date, reason, count(*) AS records FROM v GROUP BY ALL)
SELECT session_date, reason, records,
       CAST(records AS DOUBLE) / sum(records) OVER (PARTITION BY session_date) AS share
FROM c QUALIFY reason IS NOT NULL
"""

ORDER_LOG_INGEST_SQL = f"""
WITH {EVENTS_CTE}
SELECT record_no, security_code, session_date, t_us, buysell, order_no, action, price, volume,
       trade_no, trade_price, received_at
FROM ev
WHERE t_us IS NOT NULL AND buysell IN ('B', 'S') AND action IN (0, 1, 2) AND volume > 0
  AND price >= 0 AND security_code IN (SELECT security_code FROM instruments)
  AND session_date IN (SELECT session_date FROM trading_days WHERE day_kind IN ('regular', 'short'))
"""
