"""DuckDB statements stating what the fleet jobs return over the trip table (tests only)."""

from __future__ import annotations

from trailkit.functions.geo import CITY_HALL_LAT, CITY_HALL_LON, EARTH_RADIUS_M
from trailkit.jobs.trips_sql import CLEAN_TRIPS_CTE

FLEET_COUNTS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT count(DISTINCT TAXI_ID) AS Taxis, count(DISTINCT TRIP_ID) AS Trips FROM trip_table"

TOTAL_POINTS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT count(DISTINCT TAXI_ID) AS Taxis, count(DISTINCT TRIP_ID) AS Trips, CAST(sum(num_points) AS BIGINT) AS Points FROM trip_table"""

AVG_TRIPS_PER_TAXI_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(count(*) // nullif(count(DISTINCT TAXI_ID), 0) AS BIGINT) AS Average_Trips_Per_Taxi FROM trip_table"""

CALL_TYPE_COUNTS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT CALL_TYPE, count(CALL_TYPE) AS AMOUNT FROM trip_table GROUP BY CALL_TYPE"

_HOUR = "((TIMESTAMP // 3600) % 24)"
START_HOUR_BANDS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT count(*) FILTER (WHERE {_HOUR} BETWEEN 0 AND 6) AS Interval_00_06,
  count(*) FILTER (WHERE {_HOUR} BETWEEN 6 AND 12) AS Interval_06_12,
  count(*) FILTER (WHERE {_HOUR} BETWEEN 12 AND 18) AS Interval_12_18,
  count(*) FILTER (WHERE {_HOUR} BETWEEN 18 AND 24) AS Interval_18_24
FROM trip_table"""

TOP_TAXIS_BY_TRIPS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, TAXI_ID) AS INTEGER) AS rank, TAXI_ID, trip_count
FROM (SELECT TAXI_ID, count(*) AS trip_count FROM trip_table WHERE num_points >= 1 GROUP BY TAXI_ID)
ORDER BY rank LIMIT 20"""

TOP_TAXIS_BY_HOURS_SQL = f"""WITH {CLEAN_TRIPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY secs DESC, TAXI_ID) AS INTEGER) AS rank, TAXI_ID, secs / 3600.0 AS Total_hours
FROM (SELECT TAXI_ID, sum(trip_duration_s) AS secs FROM trip_table GROUP BY TAXI_ID)
ORDER BY rank LIMIT 20"""

TOP_CALL_TYPE_PER_TAXI_SQL = f"""WITH {CLEAN_TRIPS_CTE},
per_type AS (SELECT TAXI_ID, CALL_TYPE, count(*) AS trips FROM trip_table GROUP BY ALL),
ranked AS (
  SELECT *, sum(trips) OVER (PARTITION BY TAXI_ID) AS all_trips,
    row_number() OVER (PARTITION BY TAXI_ID ORDER BY trips DESC, CALL_TYPE IS NULL, CALL_TYPE) AS rn
  FROM per_type
)
SELECT TAXI_ID, CALL_TYPE, trips, CAST(all_trips AS BIGINT) AS all_trips FROM ranked WHERE rn = 1"""

_HAV = (
    "2 * {r} * asin(least(1, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
    "cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
)


def _hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return _HAV.format(r=repr(EARTH_RADIUS_M), lon1=lon1, lat1=lat1, lon2=lon2, lat2=lat2)


# Each trip's driven distance: haversine over consecutive fixes.
TRIP_DISTANCES_CTE = f"""{CLEAN_TRIPS_CTE},
legs AS (
  SELECT src_order, {_hav("arr[i][1]", "arr[i][2]", "arr[i+1][1]", "arr[i+1][2]")} AS d
  FROM (SELECT src_order, arr, unnest(range(1, len(arr))) AS i FROM trip_table)
),
trip_dist AS (
  SELECT t.*, coalesce(l.dist, 0) AS dist FROM trip_table t
  LEFT JOIN (SELECT src_order, sum(d) AS dist FROM legs GROUP BY src_order) l USING (src_order)
)"""

CALL_TYPE_PROFILE_SQL = f"""WITH {TRIP_DISTANCES_CTE}
SELECT CALL_TYPE, count(*) AS trips, avg(trip_duration_s) AS mean_duration_s, avg(dist) AS mean_distance_m,
  100.0 * count(*) FILTER (WHERE {_HOUR} // 6 = 0) / count(*) AS share_00_06,
  100.0 * count(*) FILTER (WHERE {_HOUR} // 6 = 1) / count(*) AS share_06_12,
  100.0 * count(*) FILTER (WHERE {_HOUR} // 6 = 2) / count(*) AS share_12_18,
  100.0 * count(*) FILTER (WHERE {_HOUR} // 6 = 3) / count(*) AS share_18_24
FROM trip_dist GROUP BY CALL_TYPE"""

TAXI_DISTANCE_SQL = f"""WITH {TRIP_DISTANCES_CTE}
SELECT TAXI_ID, count(*) AS trips, sum(trip_duration_s) / 3600.0 AS Total_hours, sum(dist) / 1000.0 AS total_km
FROM trip_dist GROUP BY TAXI_ID"""

TRIPS_NEAR_CITY_HALL_SQL = f"""WITH {CLEAN_TRIPS_CTE},
fix_dist AS (
  SELECT src_order, TRIP_ID, TAXI_ID, {_hav("arr[i][1]", "arr[i][2]", repr(CITY_HALL_LON), repr(CITY_HALL_LAT))} AS d
  FROM (SELECT *, unnest(range(1, len(arr) + 1)) AS i FROM trip_table)
)
SELECT src_order, TRIP_ID, TAXI_ID, min(d) AS min_distance_m FROM fix_dist
GROUP BY ALL HAVING min(d) <= 100"""

TRIP_FLOWS_SQL = f"""
WITH {CLEAN_TRIPS_CTE}, ends AS (
  SELECT TAXI_ID, TRIP_DURATION, arr[1] AS a, arr[-1] AS b FROM clean_trips
)
SELECT CAST(floor(CAST(a[2] AS VARCHAR)::DECIMAL(25,15) * 100) AS INTEGER) AS from_lat,
  CAST(floor(CAST(a[1] AS VARCHAR)::DECIMAL(25,15) * 100) AS INTEGER) AS from_lon,
  CAST(floor(CAST(b[2] AS VARCHAR)::DECIMAL(25,15) * 100) AS INTEGER) AS to_lat,
  CAST(floor(CAST(b[1] AS VARCHAR)::DECIMAL(25,15) * 100) AS INTEGER) AS to_lon,
  count(*) AS trips, count(DISTINCT TAXI_ID) AS taxis, median(TRIP_DURATION) AS median_duration_s
FROM ends GROUP BY ALL
"""
