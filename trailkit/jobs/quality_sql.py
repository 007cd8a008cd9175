"""DuckDB statements stating what the quality-profile jobs return (tests only)."""

from __future__ import annotations

from trailkit.jobs.trips_sql import TRIP_VERDICTS_CTE

VALIDATION_COUNTS_SQL = f"""WITH {TRIP_VERDICTS_CTE},
grid AS (SELECT * FROM (VALUES (true), (false)) f(missing_data),
  (VALUES ('valid'), ('empty'), ('malformed'), ('too_short'), ('too_long'), ('out_of_bounds')) r(reason)),
cells AS (SELECT coalesce(MISSING_DATA, true) AS missing_data, reason, count(*) AS trips FROM trip_verdicts GROUP BY ALL)
SELECT g.missing_data, g.reason, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips
FROM grid g LEFT JOIN cells c USING (missing_data, reason)"""

VALIDATION_SUMMARY_SQL = f"""WITH {TRIP_VERDICTS_CTE},
v AS (SELECT coalesce(MISSING_DATA, true) AS m, reason FROM trip_verdicts),
scopes AS (SELECT * FROM (VALUES ('all'), ('missing'), ('present')) s(scope)),
metrics AS (SELECT * FROM (VALUES ('total', 'overall'), ('valid', 'overall'), ('invalid', 'overall'),
  ('empty', 'length'), ('too_short', 'length'), ('too_long', 'length'), ('out_of_bounds', 'geographic'),
  ('malformed', 'data_quality')) x(metric, heading))
SELECT scope, metric, heading, trips, 100.0 * trips / nullif(total, 0) AS pct FROM (
  SELECT scope, metric, heading,
    (SELECT count(*) FROM v WHERE (scope = 'all' OR (scope = 'missing') = m)
       AND (metric = 'total' OR (metric = 'valid' AND reason = 'valid') OR (metric = 'invalid' AND reason <> 'valid') OR metric = reason)) AS trips,
    (SELECT count(*) FROM v) AS total
  FROM scopes, metrics)"""

LENGTHS_CTE = f"""{TRIP_VERDICTS_CTE},
lengths AS (SELECT CAST(n AS DOUBLE) AS v FROM trip_verdicts WHERE MISSING_DATA = false AND n >= 1)"""

LENGTH_STATS_SQL = f"""WITH {LENGTHS_CTE}
SELECT count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
  quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max,
  avg(v) * 15 / 60 AS mean_minutes, quantile_cont(v, 0.5) * 15 / 60 AS median_minutes
FROM lengths"""

BOUNDS_IMPACT_SQL = f"""WITH {LENGTHS_CTE}
SELECT count(*) FILTER (WHERE v < 8) AS below, 100.0 * count(*) FILTER (WHERE v < 8) / nullif(count(*), 0) AS below_pct,
  count(*) FILTER (WHERE v > 480) AS above, 100.0 * count(*) FILTER (WHERE v > 480) / nullif(count(*), 0) AS above_pct,
  count(*) FILTER (WHERE v BETWEEN 8 AND 480) AS within,
  100.0 * count(*) FILTER (WHERE v BETWEEN 8 AND 480) / nullif(count(*), 0) AS within_pct,
  quantile_cont(v, 0.99) AS p99
FROM lengths"""

THRESHOLD_SWEEP_SQL = f"""WITH {LENGTHS_CTE},
pairs AS (SELECT * FROM (VALUES (5, 360), (8, 480), (10, 400), (8, 200)) p(lower, upper))
SELECT lower, upper, kept, 100.0 * kept / nullif(total, 0) AS pct,
  lower * 15 / 60.0 AS min_minutes, upper * 15 / 60.0 AS max_minutes
FROM (SELECT lower, upper, (SELECT count(*) FROM lengths WHERE v BETWEEN lower AND upper) AS kept,
        (SELECT count(*) FROM lengths) AS total FROM pairs)"""


def histogram_sql(selected: str, bins: int) -> str:
    """Equal-width histogram of ``selected`` (a query with column ``v``): bin, bin_lo, bin_hi, count, n."""
    return f"""(WITH sel AS ({selected}),
    r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
                 CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi, count(*) AS n
          FROM sel HAVING count(*) > 0),
    b AS (SELECT least(greatest(CAST(floor((v - lo) / ((hi - lo) / {bins})) AS INTEGER), 0), {bins - 1}) AS i FROM sel, r),
    g AS (SELECT CAST(unnest(range(0, {bins})) AS INTEGER) AS bin)
    SELECT g.bin, lo + g.bin * ((hi - lo) / {bins}) AS bin_lo, lo + (g.bin + 1) * ((hi - lo) / {bins}) AS bin_hi,
      (SELECT count(*) FROM b WHERE b.i = g.bin) AS count, n
    FROM g, r)"""


LENGTH_HISTOGRAM_SQL = f"""WITH {LENGTHS_CTE}
SELECT 'all' AS preset, bin, bin_lo, bin_hi, count FROM {histogram_sql("SELECT v FROM lengths", 100)}
UNION ALL
SELECT 'upto200' AS preset, bin, bin_lo, bin_hi, count FROM {histogram_sql("SELECT v FROM lengths WHERE v <= 200", 50)}"""

LENGTH_DENSITY_SQL = f"""WITH {LENGTHS_CTE}
SELECT bin, bin_lo, bin_hi, count, count / (n * (bin_hi - bin_lo)) AS density FROM {histogram_sql("SELECT v FROM lengths", 50)}"""

LENGTH_TAIL_HISTOGRAM_SQL = f"""WITH {LENGTHS_CTE}
SELECT bin, bin_lo, bin_hi, count FROM {histogram_sql(
    "SELECT v FROM lengths WHERE v > (SELECT quantile_cont(v, 0.95) FROM lengths)", 30)}"""

LENGTH_KDE_SQL = f"""WITH {LENGTHS_CTE},
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM lengths),
g AS (SELECT CAST(unnest(range(0, 100)) AS INTEGER) AS j),
x AS (SELECT j, lo + j * (hi - lo) / 99 AS x, n, sd * pow(n, -0.2) AS h FROM g, s WHERE n > 0)
SELECT j, x, CASE WHEN h > 0 AND n >= 2 THEN
  (SELECT sum(exp(-pow((x.x - l.v) / x.h, 2) / 2)) FROM lengths l) / (n * h * sqrt(2 * pi())) END AS density
FROM x"""
