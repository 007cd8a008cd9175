"""DuckDB statements stating what the trip jobs return, used by the tests as an independent check.

They run over the Parquet tables registered as views under their names
(``taxi_trips`` and so on) and re-state each rule in plain SQL: the track
verdict, keep-first de-duplication with window functions, re-keying with
``row_number``, and a brute-force range join for point labels.
"""

from __future__ import annotations

from trailkit.functions.geo import DEFAULT_BOX as B

TRIP_COLUMNS = (
    "TRIP_ID, CALL_TYPE, ORIGIN_CALL, ORIGIN_STAND, TAXI_ID, TIMESTAMP, DAY_TYPE, "
    "MISSING_DATA, POLYLINE, arrived_at, src_order"
)
DEDUP_KEYS = "TRIP_ID, CALL_TYPE, ORIGIN_CALL, ORIGIN_STAND, TAXI_ID, TIMESTAMP, DAY_TYPE, MISSING_DATA"
PAYLOAD = "CALL_TYPE, ORIGIN_CALL, ORIGIN_STAND, TAXI_ID, TIMESTAMP, DAY_TYPE, MISSING_DATA, POLYLINE"

# Track verdict of every trip: is_empty, well_formed, arr (parsed fixes), n and reason.
TRIP_VERDICTS_CTE = rf"""
trip_parse AS (
  SELECT *, try(json_transform_strict(POLYLINE, '[["DOUBLE"]]')) AS arr FROM taxi_trips
),
trip_checks AS (
  SELECT *,
    (POLYLINE IS NULL OR regexp_full_match(POLYLINE,
       '\s*(\[\s*\]|\{{\s*\}}|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?)\s*')) AS is_empty,
    coalesce(json_valid(POLYLINE) AND arr IS NOT NULL AND len(arr) >= 1 AND len(arr[1]) >= 2
      AND list_bool_and(list_transform(arr, lambda f: f IS NOT NULL AND len(f) = len(arr[1])))
      AND NOT regexp_matches(POLYLINE, '["'']')
      AND NOT regexp_matches(POLYLINE, ',\s*\]')
      AND regexp_full_match(regexp_replace(POLYLINE, 'NaN|Infinity|null', '', 'g'), '[\s\[\],.0-9eE+-]*')
      AND NOT regexp_matches(POLYLINE, '(^|[^eE])\+'), false) AS well_formed
  FROM trip_parse
),
trip_verdicts AS (
  SELECT *,
    CASE WHEN is_empty THEN 'empty'
         WHEN NOT well_formed THEN 'malformed'
         WHEN len(arr) < 8 THEN 'too_short'
         WHEN len(arr) > 480 THEN 'too_long'
         WHEN NOT list_bool_and(list_transform(arr, lambda f: coalesce(
                f[1] BETWEEN {B.lon_min!r} AND {B.lon_max!r} AND f[2] BETWEEN {B.lat_min!r} AND {B.lat_max!r}, false)))
           THEN 'out_of_bounds'
         ELSE 'valid' END AS reason,
    CASE WHEN is_empty OR NOT well_formed THEN 0 ELSE len(arr) END AS n
  FROM trip_checks
)"""

CLASSIFIED_TRIPS_SQL = f"""
WITH {TRIP_VERDICTS_CTE}
SELECT {TRIP_COLUMNS}, reason = 'valid' AS valid, reason,
  CAST(CASE WHEN reason = 'empty' THEN 0 WHEN reason = 'malformed' THEN NULL ELSE len(arr) END AS INTEGER) AS point_count
FROM trip_verdicts
"""

PARSED_TRIPS_SQL = f"""
WITH {TRIP_VERDICTS_CTE}
SELECT {TRIP_COLUMNS}, CASE WHEN is_empty OR NOT well_formed THEN CAST([] AS DOUBLE[][]) ELSE arr END AS track,
  CAST(n AS INTEGER) AS num_points
FROM trip_verdicts
"""

TRACK_STORE_SQL = f"""
WITH {TRIP_VERDICTS_CTE}
SELECT {TRIP_COLUMNS.replace("POLYLINE, ", "")},
  CASE WHEN is_empty THEN CAST([] AS DOUBLE[][]) WHEN well_formed THEN arr END AS track,
  CAST(CASE WHEN is_empty THEN 0 WHEN well_formed THEN len(arr) END AS INTEGER) AS num_points
FROM trip_verdicts
"""

NON_EMPTY_TRIPS_SQL = f"SELECT {TRIP_COLUMNS} FROM taxi_trips WHERE POLYLINE IS NOT NULL AND POLYLINE <> '[]'"
NON_EMPTY_TRIPS_REPORT_SQL = (
    "SELECT count(*) AS trips, count(DISTINCT TAXI_ID) AS taxis FROM taxi_trips "
    "WHERE POLYLINE IS NOT NULL AND POLYLINE <> '[]'"
)

GEOFENCED_TRIPS_SQL = f"""
WITH {TRIP_VERDICTS_CTE}
SELECT {TRIP_COLUMNS} FROM trip_verdicts
WHERE n >= 1 AND list_bool_and(list_transform(arr, lambda f: coalesce(
  f[1] BETWEEN {B.lon_min!r} AND {B.lon_max!r} AND f[2] BETWEEN {B.lat_min!r} AND {B.lat_max!r}, false)))
"""

VALID_TRIPS_SQL = f"WITH {TRIP_VERDICTS_CTE} SELECT {TRIP_COLUMNS} FROM trip_verdicts WHERE reason = 'valid'"

TRIP_DURATIONS_SQL = f"""
WITH {TRIP_VERDICTS_CTE}
SELECT {TRIP_COLUMNS}, CAST(n AS INTEGER) AS num_points, CAST(n * 15 AS BIGINT) AS trip_duration_s,
  n * 15 / 60.0 AS trip_duration_min, n * 15 / 60.0 / 60.0 AS trip_duration_hour
FROM trip_verdicts
"""

TRIP_END_TIMES_SQL = f"""
WITH {TRIP_VERDICTS_CTE}
SELECT {TRIP_COLUMNS}, CAST(n * 15 AS BIGINT) AS TRIP_DURATION, CAST(TIMESTAMP + n * 15 AS BIGINT) AS END_TIME
FROM trip_verdicts
"""

TRIP_LENGTHS_SQL = f"""
WITH {TRIP_VERDICTS_CTE}
SELECT src_order, CAST(n AS INTEGER) AS num_points FROM trip_verdicts
WHERE MISSING_DATA = false AND n >= 1
"""

FIRST_TRIPS_SQL = f"SELECT {TRIP_COLUMNS} FROM taxi_trips ORDER BY src_order LIMIT 100000"

DEDUPED_TRIPS_SQL = f"""
SELECT {TRIP_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY {DEDUP_KEYS} ORDER BY src_order) AS rn FROM taxi_trips
) WHERE rn = 1
"""

REKEYED_TRIP_IDS_SQL = """
WITH k AS (
  SELECT src_order, TRIP_ID,
    TRIP_ID + (row_number() OVER (PARTITION BY TRIP_ID ORDER BY src_order) - 1) * 10000000000000 AS new_trip_id
  FROM taxi_trips
)
SELECT src_order, TRIP_ID, new_trip_id, count(*) OVER (PARTITION BY new_trip_id) > 1 AS clash FROM k
"""

DUPLICATE_ID_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, TRIP_ID) AS INTEGER) AS rank, TRIP_ID, rows
FROM (SELECT TRIP_ID, count(*) AS rows FROM taxi_trips GROUP BY TRIP_ID HAVING count(*) > 1)
"""

_PAYLOAD_GROUPS = f"""
payload_groups AS (
  SELECT TRIP_ID, {PAYLOAD}, count(*) AS copies FROM taxi_trips GROUP BY ALL
),
id_groups AS (
  SELECT TRIP_ID, sum(copies) AS rows, count(*) AS payloads, max(copies) AS max_copies
  FROM payload_groups GROUP BY TRIP_ID HAVING sum(copies) > 1
)"""

DUPLICATE_ID_CLASSES_SQL = f"""
WITH {_PAYLOAD_GROUPS}
SELECT TRIP_ID, CAST(rows AS BIGINT) AS rows, CAST(payloads AS BIGINT) AS payloads,
  CASE WHEN payloads = 1 THEN 'identical' WHEN max_copies > 1 THEN 'mixed' ELSE 'all_distinct' END AS class
FROM id_groups
"""

DUPLICATE_GROUP_ROWS_SQL = f"""
SELECT src_order, TRIP_ID, id_rows, payload_copies, payload_copies > 1 AS repeated FROM (
  SELECT src_order, TRIP_ID,
    count(*) OVER (PARTITION BY TRIP_ID) AS id_rows,
    count(*) OVER (PARTITION BY TRIP_ID, {PAYLOAD}) AS payload_copies
  FROM taxi_trips
) WHERE id_rows > 1
"""

DUPLICATE_PAYLOAD_ROWS_SQL = f"""
SELECT src_order, TRIP_ID, first_src_order FROM (
  SELECT src_order, TRIP_ID, min(src_order) OVER (PARTITION BY {PAYLOAD}) AS first_src_order FROM taxi_trips
) WHERE src_order > first_src_order
"""

TRIP_ID_AUDIT_SQL = f"""
WITH {_PAYLOAD_GROUPS},
classes AS (
  SELECT rows, CASE WHEN payloads = 1 THEN 'identical' WHEN max_copies > 1 THEN 'mixed' ELSE 'all_distinct' END AS class
  FROM id_groups
),
repeats AS ({DUPLICATE_PAYLOAD_ROWS_SQL})
SELECT (SELECT count(*) FROM taxi_trips) AS trips,
  (SELECT count(*) FROM classes) AS repeated_ids,
  (SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) FROM classes) AS repeated_id_rows,
  (SELECT count(*) FILTER (WHERE class = 'identical') FROM classes) AS identical,
  (SELECT count(*) FILTER (WHERE class = 'mixed') FROM classes) AS mixed,
  (SELECT count(*) FILTER (WHERE class = 'all_distinct') FROM classes) AS all_distinct,
  (SELECT count(*) FROM repeats) AS payload_repeats
"""

# Clean trips: valid tracks, keep-first de-duplication, re-keyed ids, duration and end time.
CLEAN_TRIPS_CTE = f"""
{TRIP_VERDICTS_CTE},
clean_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY {DEDUP_KEYS} ORDER BY src_order) AS rn
  FROM trip_verdicts WHERE reason = 'valid'
),
clean_trips AS (
  SELECT TRIP_ID + (row_number() OVER (PARTITION BY TRIP_ID ORDER BY src_order) - 1) * 10000000000000 AS TRIP_ID,
    CALL_TYPE, ORIGIN_CALL, ORIGIN_STAND, TAXI_ID, TIMESTAMP, DAY_TYPE, POLYLINE, arrived_at, src_order,
    CAST(n * 15 AS BIGINT) AS TRIP_DURATION, CAST(TIMESTAMP + n * 15 AS BIGINT) AS END_TIME, arr
  FROM clean_firsts WHERE rn = 1
),
trip_table AS (
  SELECT * EXCLUDE (arr), CAST(len(arr) AS INTEGER) AS num_points, CAST(len(arr) * 15 AS BIGINT) AS trip_duration_s,
    len(arr) * 15 / 60.0 AS trip_duration_min, len(arr) * 15 / 60.0 / 60.0 AS trip_duration_hour, arr
  FROM clean_trips
)"""

CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT * EXCLUDE (arr) FROM clean_trips"
TRIP_TABLE_SQL = f"WITH {CLEAN_TRIPS_CTE} SELECT * EXCLUDE (arr) FROM trip_table"

CLEANING_RETENTION_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT (SELECT count(*) FROM taxi_trips) AS rows_in, (SELECT count(*) FROM clean_trips) AS rows_kept,
  100.0 * (SELECT count(*) FROM clean_trips) / nullif((SELECT count(*) FROM taxi_trips), 0) AS pct_kept
"""

CLEAN_TRIPS_REPORT_SQL = f"""
WITH {CLEAN_TRIPS_CTE}
SELECT (SELECT count(*) FROM taxi_trips) AS rows_in, (SELECT count(*) FROM clean_trips) AS rows_kept,
  100.0 * (SELECT count(*) FROM clean_trips) / nullif((SELECT count(*) FROM taxi_trips), 0) AS pct_kept,
  (SELECT count(*) FROM (SELECT TRIP_ID FROM clean_trips GROUP BY TRIP_ID HAVING count(*) > 1)) AS id_clashes
"""

# Points of every trip: one row per usable fix, at 15 s steps from the start.
TRIP_POINTS_CTE = f"""
{TRIP_VERDICTS_CTE},
trip_points AS (
  SELECT src_order, CAST(i - 1 AS INTEGER) AS seq, TRIP_ID, TAXI_ID,
    make_timestamp((TIMESTAMP + (i - 1) * 15) * 1000000) AS time,
    arr[i][2] AS lat, arr[i][1] AS lon, 0.0 AS alt,
    CAST(floor((TIMESTAMP + (i - 1) * 15) / 86400) + 25569 AS INTEGER) AS days,
    TIMESTAMP + (i - 1) * 15 AS secs
  FROM (SELECT *, unnest(range(1, n + 1)) AS i FROM trip_verdicts WHERE n >= 1)
),
trip_intervals AS (
  SELECT src_order AS label_order, TAXI_ID,
    make_timestamp(TIMESTAMP * 1000000) AS start_time,
    make_timestamp((TIMESTAMP + n * 15) * 1000000) AS end_time,
    CASE WHEN CALL_TYPE = 'A' THEN 2 WHEN CALL_TYPE = 'B' THEN 1 ELSE 3 END AS label,
    CASE WHEN CALL_TYPE = 'A' THEN 'taxi_central' WHEN CALL_TYPE = 'B' THEN 'taxi_stand' ELSE 'taxi_street' END AS label_name
  FROM trip_verdicts WHERE n >= 1
)"""

EXPLODED_POINTS_SQL = f"WITH {TRIP_POINTS_CTE} SELECT * EXCLUDE (secs) FROM trip_points"
TRIP_INTERVALS_SQL = f"WITH {TRIP_POINTS_CTE} SELECT * FROM trip_intervals"

LABELLED_TRIP_POINTS_SQL = f"""
WITH {TRIP_POINTS_CTE},
best AS (
  SELECT p.src_order, p.seq, arg_max(i.label, i.label_order) AS label
  FROM trip_points p JOIN trip_intervals i
    ON p.TAXI_ID = i.TAXI_ID AND i.start_time <= p.time AND p.time <= i.end_time
  GROUP BY p.src_order, p.seq
)
SELECT p.src_order, p.seq, p.TAXI_ID, p.time, CAST(coalesce(b.label, 0) AS INTEGER) AS label,
  CASE coalesce(b.label, 0) WHEN 1 THEN 'taxi_stand' WHEN 2 THEN 'taxi_central' WHEN 3 THEN 'taxi_street' ELSE 'unknown' END AS label_name
FROM trip_points p LEFT JOIN best b ON p.src_order = b.src_order AND p.seq = b.seq
"""
