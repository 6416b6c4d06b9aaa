"""Independent DuckDB statements of the results of the spread-request jobs: each
request's book is rebuilt from midnight at every one of its ticks."""

from bookdepth.plans.series_sql import TIME_LABEL
from bookdepth.plans.snapshots_sql import EVENTS_CTE

REQUESTS_CTE = r"""
rq AS (SELECT DISTINCT * FROM spread_requests),
rp AS (
  SELECT *,
    regexp_extract(end_time, '^\s*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?\s*$',
                   ['h', 'm', 's', 'x', 'f']) AS pe,
    regexp_extract(start_time, '^\s*([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.([0-9]{1,6}))?\s*$',
                   ['h', 'm', 's', 'x', 'f']) AS ps
  FROM rq
),
rt AS (
  SELECT request_id, security_code, session_date, start_time, freq_ms,
    CASE WHEN TRY_CAST(pe.h AS BIGINT) < 24 AND TRY_CAST(pe.m AS BIGINT) < 60 AND TRY_CAST(pe.s AS BIGINT) < 60
      THEN ((TRY_CAST(pe.h AS BIGINT) * 60 + TRY_CAST(pe.m AS BIGINT)) * 60 + TRY_CAST(pe.s AS BIGINT)) * 1000000
           + TRY_CAST(rpad(pe.f, 6, '0') AS BIGINT) END AS end_us,
    CASE WHEN TRY_CAST(ps.h AS BIGINT) < 24 AND TRY_CAST(ps.m AS BIGINT) < 60 AND TRY_CAST(ps.s AS BIGINT) < 60
      THEN ((TRY_CAST(ps.h AS BIGINT) * 60 + TRY_CAST(ps.m AS BIGINT)) * 60 + TRY_CAST(ps.s AS BIGINT)) * 1000000
           + TRY_CAST(rpad(ps.f, 6, '0') AS BIGINT) END AS start_us
  FROM rp
),
rr AS (
  SELECT *,
    CASE WHEN end_us IS NULL THEN 'bad_end_time'
         WHEN start_time IS NOT NULL AND start_us IS NULL THEN 'bad_start_time'
         WHEN start_time IS NOT NULL AND freq_ms < 0 THEN 'negative_freq'
         WHEN start_time IS NOT NULL AND freq_ms > 0 AND start_us > end_us THEN 'start_after_end'
    END AS reason,
    start_time IS NOT NULL AND coalesce(freq_ms, 0) > 0 AS is_series
  FROM rt
)"""

SPREAD_REQUEST_REJECTIONS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT request_id, reason FROM rr WHERE reason IS NOT NULL
"""

SPREAD_REPORT_SQL = f"""
WITH {EVENTS_CTE}, {REQUESTS_CTE},
acc AS (
  SELECT request_id, security_code, session_date, end_us,
    CASE WHEN is_series THEN start_us ELSE end_us END AS g0,
    CASE WHEN is_series THEN freq_ms * 1000 ELSE 1 END AS st,
    CASE WHEN is_series THEN greatest(1, (end_us - start_us + freq_ms * 1000 - 1) // (freq_ms * 1000))
         ELSE 0 END AS n
  FROM rr WHERE reason IS NULL
),
ticks AS (
  SELECT request_id, security_code, session_date, r.k, least(g0 + r.k * st, end_us) AS tick_us
  FROM acc, LATERAL (SELECT unnest(range(0, n + 1)) AS k) r
),
ord AS (
  SELECT t.request_id, t.k, e.buysell, e.order_no, e.price, sum(e.signed_volume) AS rv
  FROM ticks t JOIN ev e ON e.security_code = t.security_code AND e.session_date = t.session_date
    AND e.t_us > 0 AND e.t_us <= t.tick_us
  GROUP BY ALL
),
q AS (
  SELECT request_id, k,
    CAST(max(price) FILTER (WHERE buysell = 'B') AS DOUBLE) AS bid,
    CAST(min(price) FILTER (WHERE buysell = 'S') AS DOUBLE) AS ask
  FROM ord WHERE rv > 0 AND buysell IN ('B', 'S') AND price IS NOT NULL GROUP BY ALL
)
SELECT t.request_id, t.k, t.tick_us, {TIME_LABEL} AS time, q.bid, q.ask,
       2 * (q.ask - q.bid) / nullif(q.ask + q.bid, 0) AS spread
FROM ticks t LEFT JOIN q USING (request_id, k)
"""

SPREAD_REPORT_LADDERS_SQL = f"""
WITH {EVENTS_CTE}, {REQUESTS_CTE},
ord AS (
  SELECT r.request_id, e.buysell, e.order_no, e.price, sum(e.signed_volume) AS rv
  FROM rr r JOIN ev e ON e.security_code = r.security_code AND e.session_date = r.session_date
    AND e.t_us > 0 AND e.t_us <= r.end_us
  WHERE r.reason IS NULL
  GROUP BY ALL
),
lad AS (
  SELECT request_id, price,
    CAST(coalesce(sum(rv) FILTER (WHERE buysell = 'B'), 0) AS BIGINT) AS buy,
    CAST(coalesce(sum(rv) FILTER (WHERE buysell = 'S'), 0) AS BIGINT) AS sell
  FROM ord WHERE rv > 0 AND buysell IN ('B', 'S') AND price IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY price DESC) AS INT) AS level_rank
FROM lad
"""

SPREAD_REQUEST_ANSWERS_SQL = f"""
WITH samples AS (
  SELECT request_id, list({{'k': k, 'tick_us': tick_us, 'time': time, 'bid': bid, 'ask': ask, 'spread': spread}} ORDER BY k) AS samples
  FROM ({SPREAD_REPORT_SQL}) GROUP BY ALL
),
ladders AS (
  SELECT request_id, list({{'price': price, 'buy': buy, 'sell': sell, 'level_rank': level_rank}} ORDER BY level_rank) AS ladder
  FROM ({SPREAD_REPORT_LADDERS_SQL}) GROUP BY ALL
)
SELECT request_id, reason, samples, CASE WHEN reason IS NULL THEN coalesce(ladder, []) END AS ladder
FROM (SELECT DISTINCT request_id FROM spread_requests)
LEFT JOIN ({SPREAD_REQUEST_REJECTIONS_SQL}) USING (request_id)
LEFT JOIN samples USING (request_id) LEFT JOIN ladders USING (request_id)
"""
