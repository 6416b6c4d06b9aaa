"""Independent DuckDB statement of the correlations of mid-price returns: all pairs at every tick."""

from bookdepth.plans.series_sql import SESSION_SPREAD_SERIES_SQL

MID_RETURN_CORRELATIONS_SQL = f"""
WITH series AS ({SESSION_SPREAD_SERIES_SQL}),
mids AS (SELECT security_code, session_date, k, (bid + ask) / 2 AS mid FROM series),
moves AS (
  SELECT m.security_code, m.session_date, m.k, m.mid / b.mid - 1 AS r
  FROM mids m JOIN mids b ON b.security_code = m.security_code AND b.session_date = m.session_date AND b.k = m.k - 1
  WHERE m.mid IS NOT NULL AND b.mid <> 0
)
SELECT a.security_code AS code_a, b.security_code AS code_b, count(*) AS samples,
       CASE WHEN min(a.r) <> max(a.r) AND min(b.r) <> max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM moves a JOIN moves b ON b.session_date = a.session_date AND b.k = a.k AND a.security_code < b.security_code
GROUP BY ALL
"""
