"""DuckDB statements stating what the mobility jobs return (tests only)."""

from __future__ import annotations

from trailkit.functions.geo import EARTH_RADIUS_M
from trailkit.jobs.trips_sql import CLEAN_TRIPS_CTE

#: Every fix of every clean trip with its time.
TIMED_FIXES_CTE = f"""{CLEAN_TRIPS_CTE}, fixes AS (
  SELECT src_order, TAXI_ID, TIMESTAMP, i, TIMESTAMP + 15 * (i - 1) AS t, arr[i][1] AS lon, arr[i][2] AS lat, len(arr) AS n
  FROM (SELECT *, unnest(range(1, len(arr) + 1)) AS i FROM clean_trips)
)"""

TAXI_ENCOUNTERS_SQL = f"""
WITH {TIMED_FIXES_CTE}, near AS (
  SELECT a.TAXI_ID AS taxi_a, b.TAXI_ID AS taxi_b, greatest(a.t, b.t) AS t,
    2 * {EARTH_RADIUS_M} * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d
  FROM fixes a JOIN (SELECT *, unnest([t // 15 - 1, t // 15, t // 15 + 1]) AS slot FROM fixes) b
    ON a.t // 15 = b.slot AND a.TAXI_ID < b.TAXI_ID AND abs(a.t - b.t) <= 15
)
SELECT taxi_a, taxi_b, count(*) AS meetings, min(t) AS first_time, max(t) AS last_time, min(d) AS min_distance_m
FROM near WHERE d <= 100 GROUP BY ALL
"""

TAXI_SHIFTS_SQL = f"""
WITH {CLEAN_TRIPS_CTE}, earlier AS (
  SELECT TAXI_ID, TIMESTAMP AS s, END_TIME AS e, max(END_TIME) OVER (
    PARTITION BY TAXI_ID ORDER BY TIMESTAMP, src_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until, src_order
  FROM clean_trips
), numbered AS (
  SELECT *, count(*) FILTER (WHERE busy_until IS NULL OR s - busy_until > 14400) OVER (
    PARTITION BY TAXI_ID ORDER BY s, src_order ROWS UNBOUNDED PRECEDING) AS shift
  FROM earlier
)
SELECT TAXI_ID, shift, min(s) AS start_time, max(e) AS end_time, count(*) AS trips,
  CAST(sum(greatest(0, e - greatest(s, coalesce(busy_until, s)))) AS BIGINT) AS driven_s,
  CAST(max(e) - min(s) - sum(greatest(0, e - greatest(s, coalesce(busy_until, s)))) AS BIGINT) AS idle_s
FROM numbered GROUP BY TAXI_ID, shift
"""

FLEET_POSITIONS_SQL = f"""
WITH {TIMED_FIXES_CTE}, steps AS (
  SELECT a.*, b.lon AS next_lon, b.lat AS next_lat, (a.t + 59) // 60 * 60 AS minute
  FROM fixes a LEFT JOIN fixes b ON a.src_order = b.src_order AND b.i = a.i + 1
), places AS (
  SELECT TAXI_ID, minute, TIMESTAMP, src_order,
    CASE WHEN minute = t THEN lon ELSE lon + (next_lon - lon) * ((minute - t) / 15) END AS lon,
    CASE WHEN minute = t THEN lat ELSE lat + (next_lat - lat) * ((minute - t) / 15) END AS lat
  FROM steps WHERE minute = t OR (minute < t + 15 AND i < n)
)
SELECT TAXI_ID, minute, count(*) AS trips, arg_max(src_order, (TIMESTAMP, src_order)) AS src_order,
  arg_max(lon, (TIMESTAMP, src_order)) AS lon, arg_max(lat, (TIMESTAMP, src_order)) AS lat
FROM places GROUP BY TAXI_ID, minute
"""

FREQUENT_ROUTES_SQL = f"""
WITH {TIMED_FIXES_CTE}, zones AS (
  SELECT src_order, TAXI_ID, i, CAST(floor(CAST(lat AS VARCHAR)::DECIMAL(25,15) * 100) AS INTEGER) || ','
    || CAST(floor(CAST(lon AS VARCHAR)::DECIMAL(25,15) * 100) AS INTEGER) AS zone
  FROM fixes
), changes AS (
  SELECT *, lag(zone) OVER (PARTITION BY src_order ORDER BY i) AS before FROM zones
), paths AS (
  SELECT src_order, TAXI_ID, list(zone ORDER BY i) AS path FROM changes WHERE before IS DISTINCT FROM zone GROUP BY ALL
), starts AS (
  SELECT *, unnest(range(1, len(path))) AS a FROM paths
), runs AS (
  SELECT DISTINCT src_order, TAXI_ID, array_to_string(path[a:b], ' ') AS route, b - a + 1 AS zones
  FROM (SELECT *, unnest(range(a + 1, len(path) + 1)) AS b FROM starts)
)
SELECT route, CAST(zones AS INTEGER) AS zones, count(*) AS trips, count(DISTINCT TAXI_ID) AS taxis FROM runs GROUP BY route, zones
HAVING count(*) >= greatest(2, ceil((SELECT count(*) FROM clean_trips) / 1000))
"""

TRAFFIC_SPEED_SQL = f"""
WITH {TIMED_FIXES_CTE}, steps AS (
  SELECT a.TAXI_ID, a.t, a.lat, a.lon,
    2 * {EARTH_RADIUS_M} * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS metres
  FROM fixes a JOIN fixes b ON a.src_order = b.src_order AND b.i = a.i + 1
)
SELECT CAST(floor(CAST(lat AS VARCHAR)::DECIMAL(25,15) * 1000) AS INTEGER) AS lat_cell,
  CAST(floor(CAST(lon AS VARCHAR)::DECIMAL(25,15) * 1000) AS INTEGER) AS lon_cell,
  CAST(t // 3600 % 24 AS INTEGER) AS hour, count(*) AS steps, count(DISTINCT TAXI_ID) AS taxis, median(metres) * 3.6 / 15 AS median_kmh
FROM steps GROUP BY ALL
"""
