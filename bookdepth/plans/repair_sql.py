"""Independent DuckDB statement of the repaired log: each order's valid values are listed, and
used where the list has one entry."""

# Upper and lower case of A-Z, for folding these letters only.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ORDER_LOG_REPAIR_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM order_log),
days AS (SELECT session_date FROM trading_days WHERE day_kind IN ('regular', 'short')),
spelt AS (
  SELECT r.record_no,
    (SELECT CASE WHEN bool_or(i.security_code = r.security_code) THEN r.security_code
                 WHEN count(DISTINCT i.security_code) = 1 THEN min(i.security_code) END
     FROM instruments i
     WHERE translate(trim(i.security_code, ' '), '{UPPER}', '{LOWER}') = translate(trim(r.security_code, ' '), '{UPPER}', '{LOWER}')) AS code,
    CASE WHEN r.session_date IN (FROM days) THEN r.session_date END AS day,
    CASE trim(r.buysell, ' ') WHEN 'B' THEN 'B' WHEN 'b' THEN 'B' WHEN 'S' THEN 'S' WHEN 's' THEN 'S' END AS side
  FROM raw r
),
known AS (
  SELECT order_no, list(DISTINCT code) FILTER (WHERE code IS NOT NULL) AS codes,
         list(DISTINCT day) FILTER (WHERE day IS NOT NULL) AS days,
         list(DISTINCT side) FILTER (WHERE side IS NOT NULL) AS sides
  FROM raw JOIN spelt USING (record_no) GROUP BY ALL
),
new AS (
  SELECT raw.*, coalesce(code, CASE WHEN len(codes) = 1 THEN codes[1] END, security_code) AS c,
         coalesce(day, CASE WHEN len(known.days) = 1 THEN known.days[1] END, session_date) AS d,
         coalesce(side, CASE WHEN len(sides) = 1 THEN sides[1] END, buysell) AS s
  FROM raw JOIN spelt USING (record_no) JOIN known USING (order_no)
)
SELECT record_no, c AS security_code, d AS session_date, order_time, s AS buysell, order_no, action, price, volume,
       trade_no, trade_price, received_at,
       CAST(c IS DISTINCT FROM security_code AS INT) + CAST(d IS DISTINCT FROM session_date AS INT)
         + CAST(s IS DISTINCT FROM buysell AS INT) AS repairs
FROM new
"""
