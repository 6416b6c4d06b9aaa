"""Independent DuckDB statements of the results of the grid jobs.

These statements define a series the slow, obvious way: every tick's book is
rebuilt from midnight by joining the events to all later ticks. They share no
algorithm with the Spark plans; their cost is events times ticks, so they are
meant for small table sets.
"""

from bookdepth.plans.snapshots_sql import EVENTS_CTE

H = 3600 * 1_000_000
NOON_US, ONE_PM_US, TWO_PM_US = 12 * H, 13 * H, 14 * H
OPEN_US, CLOSE_US = 10 * H, 18 * H + 45 * 60 * 1_000_000

TIME_LABEL = (
    "printf('%02d:%02d:%02d.%06d', tick_us // 3600000000, (tick_us // 60000000) % 60, "
    "(tick_us // 1000000) % 60, tick_us % 1000000)"
)


def _grid_cte(start_us: int, stop_us: int, step_us: int) -> str:
    n = max(1, -(-(stop_us - start_us) // step_us))
    return f"""
grid AS (
  SELECT k, least({start_us} + k * {step_us}, {stop_us}) AS tick_us
  FROM range(0, {n + 1}) AS r(k)
),
books AS (SELECT DISTINCT security_code, session_date FROM order_log),
ord AS (
  SELECT security_code, session_date, k, buysell, order_no, price,
         sum(signed_volume) AS rv
  FROM ev JOIN grid ON ev.t_us > 0 AND ev.t_us <= grid.tick_us
  GROUP BY ALL
),
live AS (
  SELECT * FROM ord WHERE rv > 0 AND buysell IN ('B', 'S') AND price IS NOT NULL
),
lv AS (
  SELECT security_code, session_date, k, buysell, price,
         sum(rv) AS volume, count(*) AS orders
  FROM live GROUP BY ALL
),
q AS (
  SELECT security_code, session_date, k,
         max(price) FILTER (WHERE buysell = 'B') AS bidp,
         min(price) FILTER (WHERE buysell = 'S') AS askp
  FROM lv GROUP BY ALL
),
series AS (
  SELECT security_code, session_date, k, tick_us, {TIME_LABEL} AS time,
         CAST(bidp AS DOUBLE) AS bid, CAST(askp AS DOUBLE) AS ask,
         2 * (CAST(askp AS DOUBLE) - CAST(bidp AS DOUBLE))
           / nullif(CAST(askp AS DOUBLE) + CAST(bidp AS DOUBLE), 0) AS spread,
         bidp, askp
  FROM books CROSS JOIN grid LEFT JOIN q USING (security_code, session_date, k)
)"""


def series_sql(start_us: int, stop_us: int, step_us: int) -> str:
    return f"""
WITH {EVENTS_CTE}, {_grid_cte(start_us, stop_us, step_us)}
SELECT security_code, session_date, k, tick_us, time, bid, ask, spread FROM series
"""


SPREAD_SERIES_SQL = series_sql(NOON_US, ONE_PM_US, 60_000_000)
SPREAD_SERIES_1S_SQL = series_sql(NOON_US, TWO_PM_US, 1_000_000)

SPREAD_SERIES_CHANGES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, TWO_PM_US, 1_000_000)},
marked AS (
  SELECT *, lag(bid) OVER w AS pb, lag(ask) OVER w AS pa
  FROM series WINDOW w AS (PARTITION BY security_code, session_date ORDER BY k)
)
SELECT security_code, session_date, k, tick_us, time, bid, ask, spread FROM marked
WHERE k = 0 OR bid IS DISTINCT FROM pb OR ask IS DISTINCT FROM pa
"""

TOP_OF_BOOK_SERIES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, ONE_PM_US, 60_000_000)}
SELECT s.security_code, s.session_date, s.k, s.tick_us, s.bid,
       CAST(coalesce(bl.volume, 0) AS BIGINT) AS bid_volume, s.ask,
       CAST(coalesce(al.volume, 0) AS BIGINT) AS ask_volume, s.spread
FROM series s
LEFT JOIN lv bl ON bl.security_code = s.security_code AND bl.session_date = s.session_date
               AND bl.k = s.k AND bl.buysell = 'B' AND bl.price = s.bidp
LEFT JOIN lv al ON al.security_code = s.security_code AND al.session_date = s.session_date
               AND al.k = s.k AND al.buysell = 'S' AND al.price = s.askp
"""

BOOK_IMBALANCE_SERIES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, ONE_PM_US, 60_000_000)},
t AS (
  SELECT s.security_code, s.session_date, s.k, s.tick_us,
         CAST(bl.volume AS DOUBLE) AS bv, CAST(al.volume AS DOUBLE) AS av
  FROM series s
  LEFT JOIN lv bl ON bl.security_code = s.security_code AND bl.session_date = s.session_date
                 AND bl.k = s.k AND bl.buysell = 'B' AND bl.price = s.bidp
  LEFT JOIN lv al ON al.security_code = s.security_code AND al.session_date = s.session_date
                 AND al.k = s.k AND al.buysell = 'S' AND al.price = s.askp
)
SELECT security_code, session_date, k, tick_us, (bv - av) / (bv + av) AS imbalance FROM t
"""

RESTING_VOLUME_SERIES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, ONE_PM_US, 60_000_000)},
agg AS (
  SELECT security_code, session_date, k,
    sum(volume) FILTER (WHERE buysell = 'B') AS bv, sum(orders) FILTER (WHERE buysell = 'B') AS bo,
    count(*) FILTER (WHERE buysell = 'B') AS bl,
    sum(volume) FILTER (WHERE buysell = 'S') AS av, sum(orders) FILTER (WHERE buysell = 'S') AS ao,
    count(*) FILTER (WHERE buysell = 'S') AS al
  FROM lv GROUP BY ALL
)
SELECT s.security_code, s.session_date, s.k, s.tick_us,
  CAST(coalesce(bv, 0) AS BIGINT) AS bid_volume, CAST(coalesce(bo, 0) AS BIGINT) AS bid_orders,
  CAST(coalesce(bl, 0) AS BIGINT) AS bid_levels, CAST(coalesce(av, 0) AS BIGINT) AS ask_volume,
  CAST(coalesce(ao, 0) AS BIGINT) AS ask_orders, CAST(coalesce(al, 0) AS BIGINT) AS ask_levels
FROM series s LEFT JOIN agg USING (security_code, session_date, k)
"""

LADDER_SERIES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, TWO_PM_US, 900_000_000)},
lad AS (
  SELECT security_code, session_date, k, price,
    CAST(coalesce(sum(volume) FILTER (WHERE buysell = 'B'), 0) AS BIGINT) AS buy,
    CAST(coalesce(sum(volume) FILTER (WHERE buysell = 'S'), 0) AS BIGINT) AS sell
  FROM lv GROUP BY ALL
)
SELECT security_code, session_date, k, tick_us, price, buy, sell,
  CAST(row_number() OVER (PARTITION BY security_code, session_date, k ORDER BY price DESC) AS INT)
    AS level_rank
FROM lad JOIN grid USING (k)
"""

DEPTH_NEAR_MID_SERIES_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, ONE_PM_US, 60_000_000)},
m AS (SELECT security_code, session_date, k, tick_us, (bid + ask) / 2 AS mid FROM series),
d AS (
  SELECT m.security_code, m.session_date, m.k,
    sum(lv.volume) FILTER (WHERE lv.buysell = 'B' AND CAST(lv.price AS DOUBLE) >= m.mid * (1 - 0.01)) AS bd,
    sum(lv.volume) FILTER (WHERE lv.buysell = 'S' AND CAST(lv.price AS DOUBLE) <= m.mid * (1 + 0.01)) AS ad
  FROM m JOIN lv USING (security_code, session_date, k) WHERE m.mid IS NOT NULL GROUP BY ALL
)
SELECT m.security_code, m.session_date, m.k, m.tick_us, m.mid,
  CAST(CASE WHEN m.mid IS NOT NULL THEN coalesce(bd, 0) END AS BIGINT) AS bid_depth,
  CAST(CASE WHEN m.mid IS NOT NULL THEN coalesce(ad, 0) END AS BIGINT) AS ask_depth
FROM m LEFT JOIN d USING (security_code, session_date, k)
"""

RUNNING_REMAINDERS_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, ONE_PM_US, 60_000_000)},
g2 AS (SELECT k, tick_us, coalesce(lag(tick_us) OVER (ORDER BY k), 0) AS prev_us FROM grid),
slices AS (
  SELECT e.security_code, e.session_date, e.buysell, e.order_no, e.price, g.k, g.tick_us,
         sum(e.signed_volume) AS d
  FROM ev e JOIN g2 g ON e.t_us > g.prev_us AND e.t_us <= g.tick_us
  GROUP BY ALL HAVING sum(e.signed_volume) <> 0
)
SELECT security_code, session_date, buysell, order_no, price, k, tick_us,
  CAST(sum(d) OVER (PARTITION BY security_code, session_date, buysell, order_no, price ORDER BY k)
       AS BIGINT) AS remaining_volume
FROM slices
"""

REMAINDER_STATE_FOLD_SQL = f"""
WITH {EVENTS_CTE}, {_grid_cte(NOON_US, ONE_PM_US, 60_000_000)},
st AS (
  SELECT security_code, session_date, k, count(*) AS n,
    count(*) FILTER (WHERE rv > 0 AND buysell = 'B' AND price IS NOT NULL) AS nb,
    count(*) FILTER (WHERE rv > 0 AND buysell = 'S' AND price IS NOT NULL) AS ns
  FROM ord WHERE rv <> 0 GROUP BY ALL
)
SELECT s.security_code, s.session_date, s.k, s.tick_us,
  CAST(coalesce(n, 0) AS BIGINT) AS state_orders, CAST(coalesce(nb, 0) AS BIGINT) AS live_bid_orders,
  CAST(coalesce(ns, 0) AS BIGINT) AS live_ask_orders
FROM series s LEFT JOIN st USING (security_code, session_date, k)
"""

_SESSION = f"WITH {EVENTS_CTE}, {_grid_cte(OPEN_US, CLOSE_US, 60_000_000)}"

DAILY_SPREAD_SUMMARY_SQL = f"""
{_SESSION}
SELECT security_code, session_date, count(*) AS samples,
       count(*) FILTER (WHERE spread IS NULL) AS null_samples,
       avg(spread) AS mean_spread, min(spread) AS min_spread, max(spread) AS max_spread,
       max(spread) FILTER (WHERE k = (SELECT max(k) FROM grid)) AS last_spread
FROM series GROUP BY ALL
"""

CROSSED_BOOK_TICKS_SQL = f"""
{_SESSION}
SELECT security_code, session_date, k, tick_us, bid, ask, spread FROM series
WHERE bid IS NOT NULL AND ask IS NOT NULL AND bid >= ask
"""

EMPTY_SIDE_TICKS_SQL = f"""
{_SESSION}
SELECT security_code, session_date,
       count(*) FILTER (WHERE bid IS NULL) AS no_bid,
       count(*) FILTER (WHERE ask IS NULL) AS no_ask,
       count(*) FILTER (WHERE bid IS NULL AND ask IS NULL) AS no_quote
FROM series GROUP BY ALL
"""

SPREAD_BY_HOUR_PROFILE_SQL = f"""
{_SESSION}
SELECT security_code, CAST(tick_us // 3600000000 AS INT) AS hour, count(*) AS samples,
       avg(spread) AS mean_spread
FROM series WHERE spread IS NOT NULL GROUP BY ALL
"""

SPREAD_RANKING_SQL = f"""
{_SESSION},
m AS (SELECT security_code, session_date, avg(spread) AS mean_spread FROM series GROUP BY ALL),
r AS (
  SELECT session_date,
         CAST(row_number() OVER (PARTITION BY session_date
              ORDER BY mean_spread DESC, security_code) AS INT) AS rank,
         security_code, mean_spread
  FROM m WHERE mean_spread IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""

SESSION_SPREAD_SERIES_SQL = f"""
WITH {EVENTS_CTE},
cal AS (
  SELECT session_date,
    (CAST(split_part(open_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(open_time, ':', 2) AS BIGINT) * 60
     + CAST(split_part(open_time, ':', 3) AS BIGINT)) * 1000000 AS o,
    (CAST(split_part(close_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(close_time, ':', 2) AS BIGINT) * 60
     + CAST(split_part(close_time, ':', 3) AS BIGINT)) * 1000000 AS c
  FROM trading_days WHERE open_time IS NOT NULL AND close_time IS NOT NULL
),
books AS (SELECT DISTINCT security_code, session_date FROM order_log JOIN cal USING (session_date)),
ticks AS (
  SELECT b.security_code, b.session_date, r.k, least(o + r.k * 300000000, c) AS tick_us
  FROM books b JOIN cal USING (session_date),
       LATERAL (SELECT unnest(range(0, greatest(1, (c - o + 299999999) // 300000000) + 1)) AS k) r
),
ord AS (
  SELECT t.security_code, t.session_date, t.k, e.buysell, e.order_no, e.price, sum(e.signed_volume) AS rv
  FROM ticks t JOIN ev e ON e.security_code = t.security_code AND e.session_date = t.session_date
    AND e.t_us > 0 AND e.t_us <= t.tick_us
  GROUP BY ALL
),
q AS (
  SELECT security_code, session_date, k,
    CAST(max(price) FILTER (WHERE buysell = 'B') AS DOUBLE) AS bid,
    CAST(min(price) FILTER (WHERE buysell = 'S') AS DOUBLE) AS ask
  FROM ord WHERE rv > 0 AND buysell IN ('B', 'S') AND price IS NOT NULL GROUP BY ALL
)
SELECT t.security_code, t.session_date, t.k, t.tick_us, {TIME_LABEL} AS time, q.bid, q.ask,
       2 * (q.ask - q.bid) / nullif(q.ask + q.bid, 0) AS spread
FROM ticks t LEFT JOIN q USING (security_code, session_date, k)
"""
