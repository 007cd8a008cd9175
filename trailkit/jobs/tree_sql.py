"""DuckDB statements stating what the trajectory-tree jobs return (tests only)."""

from __future__ import annotations

from trailkit.jobs.trips_sql import TRIP_POINTS_CTE

_TRIM = "trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_DEC = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Point files per taxi: Trajectory/ files, or the taxi folder's own .plt files when Trajectory/ has none.
TREE_POINTS_CTE = rf"""
tf AS (
  SELECT file_path, size_bytes, CAST(regexp_extract(file_path, '^taxi_([0-9]+)/', 1) AS BIGINT) AS taxi,
    regexp_full_match(file_path, 'taxi_[0-9]+/Trajectory/[^/]+\.plt') AS traj,
    regexp_full_match(file_path, 'taxi_[0-9]+/[^/]+\.plt') AS direct
  FROM tree_files WHERE regexp_matches(file_path, '^taxi_[0-9]+/')
),
chosen AS (
  SELECT file_path, taxi FROM tf
  WHERE traj OR (direct AND NOT EXISTS (SELECT 1 FROM tf t2 WHERE t2.taxi = tf.taxi AND t2.traj))
),
fields AS (
  SELECT c.taxi, l.file_path, l.line_no, string_split({_TRIM}, ',') AS f
  FROM track_lines l JOIN chosen c USING (file_path) WHERE l.line_no > 6
),
tree_points AS (
  SELECT taxi,
    try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') AS time,
    CAST(f[1] AS DOUBLE) AS lat, CAST(f[2] AS DOUBLE) AS lon, CAST(f[4] AS DOUBLE) AS alt,
    file_path, CAST(line_no AS INTEGER) AS line_no
  FROM fields
  WHERE len(f) = 7 AND regexp_full_match(f[1], {_DEC}) AND regexp_full_match(f[2], {_DEC})
    AND regexp_full_match(f[4], {_DEC})
    AND regexp_full_match(f[6], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND regexp_full_match(f[7], '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
label_tokens AS (
  SELECT CAST(regexp_extract(l.file_path, '^taxi_([0-9]+)/', 1) AS BIGINT) AS taxi, l.file_path, l.line_no,
    string_split({_TRIM}, ' ') AS t
  FROM label_lines l JOIN tree_files f USING (file_path)
  WHERE regexp_full_match(l.file_path, 'taxi_[0-9]+/labels\.txt')
),
label_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t[1], '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') AND regexp_full_match(t[2], '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
      THEN try_strptime(t[1] || ' ' || t[2], '%Y/%m/%d %H:%M:%S') END AS start_time,
    CASE WHEN regexp_full_match(t[3], '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') AND regexp_full_match(t[4], '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
      THEN try_strptime(t[3] || ' ' || t[4], '%Y/%m/%d %H:%M:%S') END AS end_time
  FROM label_tokens WHERE len(t) >= 5
),
tree_labels AS (
  SELECT taxi, CAST(line_no AS INTEGER) AS label_order, start_time, end_time, t[5] AS mode,
    CASE t[5] WHEN 'taxi_stand' THEN 1 WHEN 'taxi_central' THEN 2 WHEN 'taxi_street' THEN 3 ELSE 0 END AS label,
    CASE t[5] WHEN 'taxi_stand' THEN 'taxi_stand' WHEN 'taxi_central' THEN 'taxi_central'
      WHEN 'taxi_street' THEN 'taxi_street' ELSE 'unknown' END AS label_name,
    file_path
  FROM label_parsed WHERE start_time IS NOT NULL AND end_time IS NOT NULL
),
best_label AS (
  SELECT p.file_path, p.line_no, arg_max(l.label, l.label_order) AS label
  FROM tree_points p JOIN tree_labels l ON p.taxi = l.taxi AND l.start_time <= p.time AND p.time <= l.end_time
  GROUP BY p.file_path, p.line_no
),
points AS (
  SELECT p.taxi, p.time, p.lat, p.lon, p.alt, CAST(coalesce(b.label, 0) AS INTEGER) AS label,
    CASE coalesce(b.label, 0) WHEN 1 THEN 'taxi_stand' WHEN 2 THEN 'taxi_central' WHEN 3 THEN 'taxi_street' ELSE 'unknown' END AS label_name,
    p.file_path, p.line_no
  FROM tree_points p LEFT JOIN best_label b USING (file_path, line_no)
)"""

PLT_TREE_POINTS_SQL = f"WITH {TREE_POINTS_CTE} SELECT * FROM tree_points"
LABEL_FILE_INTERVALS_SQL = f"WITH {TREE_POINTS_CTE} SELECT * FROM tree_labels"
TAXI_LOAD_REPORT_SQL = f"""WITH {TREE_POINTS_CTE}
SELECT (SELECT count(DISTINCT taxi) FROM tf) AS taxis_found, (SELECT count(DISTINCT taxi) FROM tree_points) AS taxis_loaded"""
ENCODED_LABELS_SQL = f"WITH {TREE_POINTS_CTE} SELECT DISTINCT mode, label, label_name FROM tree_labels"
LABELLED_TREE_POINTS_SQL = f"WITH {TREE_POINTS_CTE} SELECT * FROM points"

TRAJECTORY_EXTENT_SQL = f"""WITH {TREE_POINTS_CTE}
SELECT count(*) AS points, count(DISTINCT taxi) AS taxis, min(time) AS min_time, max(time) AS max_time,
  min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon FROM points"""

POINTS_PER_TAXI_STATS_SQL = f"""WITH {TREE_POINTS_CTE},
c AS (SELECT CAST(count(*) AS DOUBLE) AS v FROM points GROUP BY taxi)
SELECT count(*) AS taxis, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q1,
  quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max FROM c"""

LABEL_DISTRIBUTION_SQL = f"""WITH {TREE_POINTS_CTE},
s AS (
  SELECT 'all' AS scope, CAST(NULL AS BIGINT) AS taxi, label_name, count(*) AS points FROM points GROUP BY label_name
  UNION ALL
  SELECT 'taxi', taxi, label_name, count(*) FROM points GROUP BY taxi, label_name
)
SELECT scope, taxi, label_name, points, 100.0 * points / sum(points) OVER (PARTITION BY scope, taxi) AS pct,
  CAST(row_number() OVER (PARTITION BY scope, taxi ORDER BY points DESC, label_name) AS INTEGER) AS rank
FROM s"""

LABELLED_TAXI_COUNT_SQL = f"WITH {TREE_POINTS_CTE} SELECT count(DISTINCT taxi) FILTER (WHERE label <> 0) AS taxis FROM points"

HOURLY_LABEL_COUNTS_SQL = f"""WITH {TREE_POINTS_CTE}
SELECT CAST(hour(time) AS INTEGER) AS hour,
  count(*) FILTER (WHERE label_name = 'unknown') AS unknown,
  count(*) FILTER (WHERE label_name = 'taxi_stand') AS taxi_stand,
  count(*) FILTER (WHERE label_name = 'taxi_central') AS taxi_central,
  count(*) FILTER (WHERE label_name = 'taxi_street') AS taxi_street
FROM points GROUP BY hour(time)"""

HOURLY_LABEL_SHARE_SQL = f"""WITH {TREE_POINTS_CTE},
h AS (SELECT DISTINCT CAST(hour(time) AS INTEGER) AS hour FROM points),
n AS (SELECT * FROM (VALUES ('unknown'), ('taxi_stand'), ('taxi_central'), ('taxi_street')) x(label_name)),
c AS (SELECT CAST(hour(time) AS INTEGER) AS hour, label_name, count(*) AS points FROM points GROUP BY ALL)
SELECT h.hour, n.label_name, coalesce(c.points, 0) AS points,
  100.0 * coalesce(c.points, 0) / sum(coalesce(c.points, 0)) OVER (PARTITION BY h.hour) AS pct
FROM h CROSS JOIN n LEFT JOIN c ON c.hour = h.hour AND c.label_name = n.label_name"""

FIRST_DAYS_TRACKS_SQL = f"""WITH {TREE_POINTS_CTE},
d AS (SELECT taxi, CAST(time AS DATE) AS day, dense_rank() OVER (PARTITION BY taxi ORDER BY CAST(time AS DATE)) AS r FROM points)
SELECT DISTINCT ON (file_path, line_no) p.* FROM points p JOIN d ON p.taxi = d.taxi AND CAST(p.time AS DATE) = d.day
WHERE d.r <= 5"""

TOP_TAXIS_BY_POINTS_SQL = f"""WITH {TREE_POINTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY points DESC, taxi) AS INTEGER) AS rank, taxi, points
FROM (SELECT taxi, count(*) AS points FROM points GROUP BY taxi) ORDER BY rank LIMIT 10"""

FIRST_TAXI_IDS_SQL = f"""WITH {TREE_POINTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY taxi) AS INTEGER) AS rank, taxi
FROM (SELECT DISTINCT taxi FROM points) ORDER BY rank LIMIT 10"""

TAXI_TRACKS_SQL = f"""WITH {TREE_POINTS_CTE}
SELECT taxi, row_number() OVER (PARTITION BY taxi ORDER BY time, file_path, line_no) AS seq,
  time, lat, lon, label_name, file_path, line_no FROM points"""

UNION_TRACKS_SQL = f"""WITH {TREE_POINTS_CTE}, {TRIP_POINTS_CTE.strip()}
SELECT 'tree' AS source, taxi, time, lat, lon, alt FROM tree_points
UNION ALL
SELECT 'trips', TAXI_ID, time, lat, lon, alt FROM trip_points"""

TRACK_FILE_AUDIT_SQL = r"""WITH tf AS (
  SELECT file_path, size_bytes, CAST(regexp_extract(file_path, '^taxi_([0-9]+)/', 1) AS BIGINT) AS taxi
  FROM tree_files WHERE regexp_matches(file_path, '^taxi_[0-9]+/')
),
per_taxi AS (
  SELECT taxi, count(*) FILTER (WHERE regexp_full_match(file_path, 'taxi_[0-9]+/Trajectory/[^/]+\.plt')) AS plt_files,
    max(size_bytes) FILTER (WHERE regexp_full_match(file_path, 'taxi_[0-9]+/labels\.txt')) AS labels_bytes
  FROM tf GROUP BY taxi
),
ranked AS (
  SELECT taxi, file_path, size_bytes, CAST(row_number() OVER (PARTITION BY taxi ORDER BY file_path) AS INTEGER) AS file_rank
  FROM tf WHERE regexp_full_match(file_path, 'taxi_[0-9]+/Trajectory/[^/]+\.plt')
  QUALIFY file_rank <= 3
),
heads AS (
  SELECT r.file_path, list(l.line ORDER BY l.line_no) FILTER (WHERE l.line IS NOT NULL) AS head
  FROM ranked r LEFT JOIN track_lines l ON l.file_path = r.file_path AND l.line_no <= 10 GROUP BY r.file_path
)
SELECT p.taxi, p.plt_files, p.labels_bytes, r.file_rank, r.file_path, r.size_bytes, r.size_bytes = 0 AS is_empty,
  CASE WHEN r.file_path IS NOT NULL THEN coalesce(h.head, []) END AS head
FROM per_taxi p LEFT JOIN ranked r USING (taxi) LEFT JOIN heads h USING (file_path)"""

POINT_DENSITY_SQL = f"""WITH {TREE_POINTS_CTE}
SELECT CAST(floor(CAST(lat AS VARCHAR)::DECIMAL(25,15) * 1000) AS INTEGER) AS lat_cell,
  CAST(floor(CAST(lon AS VARCHAR)::DECIMAL(25,15) * 1000) AS INTEGER) AS lon_cell,
  label_name, count(*) AS points, count(DISTINCT taxi) AS taxis
FROM points GROUP BY ALL"""

AREA_POINTS_SQL = f"""
SELECT * FROM ({LABELLED_TREE_POINTS_SQL})
WHERE lat BETWEEN 41.153 AND 41.163 AND lon BETWEEN -8.634 AND -8.624
"""
