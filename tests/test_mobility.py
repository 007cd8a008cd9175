"""Operators on movement against plain Python; all taxis and places are made up for the test."""

import datetime as dt
import math
import random
import time
import uuid

import numpy as np
from pyspark.sql import functions as F
from tests.helpers import track, trips
from trailkit.operators.hotspots import pickup_hotspots
from trailkit.operators.shifts import taxi_shifts
from trailkit.operators.simplify import _segment_distances, fewest_points
from trailkit.plans.activity import renew_summaries, rolling_activity
from trailkit.session import work_path
from trailkit.sources.area_store import read_area, write_area_store


def _metres(a, b):
    (x1, y1), (x2, y2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(h))


def test_shifts_across_midnight_overlaps_and_exact_breaks(spark):
    day, gap = 86400, 14400
    trips = [
        (1, day - 100, day + 200), (1, day - 50, day - 20), (1, day + 100, day + 300),  # over midnight, overlapping
        (1, day + 300 + gap, day + 400 + gap),  # exactly the gap is no break
        (1, day + 401 + 2 * gap, day + 500 + 2 * gap),  # a second more is one
        (2, 0, 3 * day), (2, 10, 20), (2, 3 * day + gap + 1, 3 * day + gap + 2),
    ]
    rows = spark.createDataFrame(trips, "TAXI_ID long, TIMESTAMP long, END_TIME long")
    assert sorted(tuple(r) for r in taxi_shifts(rows).collect()) == [
        (1, 1, day - 100, day + 400 + gap, 4, 500, gap),
        (1, 2, day + 401 + 2 * gap, day + 500 + 2 * gap, 1, 99, 0),
        (2, 1, 0, 3 * day, 2, 3 * day, 0),
        (2, 2, 3 * day + gap + 1, 3 * day + gap + 2, 1, 1, 0),
    ]
    assert taxi_shifts(rows.limit(0)).count() == 0


def test_hotspots_equal_clustering_start_by_start(spark):
    rng = random.Random(5)
    starts = []
    for i in range(420):
        # A street of dense places, a few busy stands, and starts all over the town.
        lon, lat = rng.choice([(i % 60 * 0.0004, 0.01), (0.05, 0.05), (0.0508, 0.05), (rng.random() / 9, rng.random() / 9)])
        starts.append((1000 - i, i % 7, lon + rng.choice([0, 0, 0.0003]), 41 + lat))
    starts += [(2000 + i, 1, 0.05, 41.05) for i in range(30)]
    share = 0.01
    least = max(2, math.ceil(len(starts) * share))
    near = {a[0]: [b for b in starts if _metres(a[2:], b[2:]) <= 100] for a in starts}
    dense = {i for i, others in near.items() if len(others) >= least}
    cluster = {}
    for i in sorted(dense):
        todo = [i] if i not in cluster else []
        while todo:
            j = todo.pop()
            if j not in cluster:
                cluster[j] = i
                todo += [b[0] for b in near[j] if b[0] in dense]
    for a in starts:
        reach = [(_metres(a[2:], b[2:]), b[0]) for b in near[a[0]] if b[0] in dense]
        if a[0] not in dense and reach:
            cluster[a[0]] = cluster[min(reach)[1]]
    want = {}
    for a in starts:
        if a[0] in cluster:
            want.setdefault(cluster[a[0]], []).append(a)
    rows = spark.createDataFrame(starts, "src_order long, TAXI_ID long, lon double, lat double")
    got = {r.hotspot: r for r in pickup_hotspots(rows, share=share).collect()}
    assert len(want) >= 3 and set(got) == set(want)
    for name, members in want.items():
        r = got[name]
        assert (r.trips, r.taxis) == (len(members), len({m[1] for m in members}))
        assert abs(r.lat - sum(m[3] for m in members) / len(members)) < 1e-9
    assert pickup_hotspots(rows.limit(0)).count() == 0


def test_hotspots_do_not_depend_on_when_places_are_compared(spark):
    rng = random.Random(8)
    stands = [(-8.6 + east, 41.15) for east in (0, 0.0011, 0.0033, 0.0055, 0.009)]
    starts = [(i, i % 11, *(rng.gauss(v, 0.0003) for v in rng.choice(stands))) for i in range(1500)]
    rows = spark.createDataFrame(starts, "src_order long, TAXI_ID long, lon double, lat double")
    one_by_one, by_cells = (
        sorted((r.hotspot, r.trips, r.taxis, round(r.lat, 9), round(r.lon, 9)) for r in pickup_hotspots(rows, share=0.1, place_pairs=n).collect())
        for n in (10**9, 1)
    )
    assert len(one_by_one) > 1 and one_by_one == by_cells


def test_hotspots_of_a_stand_with_very_many_places(spark):
    # Pair by pair, these would be billions of distances, which take many minutes.
    n = 60_000
    rows = spark.range(n).select(
        F.col("id").alias("src_order"), (F.col("id") % 50).alias("TAXI_ID"), (F.col("id") % 300 / 1e6 - 8.6).alias("lon"), (F.col("id") / 300 / 1e6 + 41.15).alias("lat")
    )
    begin = time.monotonic()
    assert [(r.hotspot, r.trips, r.taxis) for r in pickup_hotspots(rows).collect()] == [(0, n, 50)]
    assert time.monotonic() - begin < 120


def test_activity_renews_changed_days_only(spark):
    rows = [{"TAXI_ID": i % 9, "TIMESTAMP": 86400 * (i % 40 + i // 60 * 40), "ORIGIN_CALL": i % 11 or None, "POLYLINE": track(8 + i % 5)} for i in range(90)]
    raw = trips(spark, rows)
    store = work_path(spark, f"activity-test-{uuid.uuid4().hex}")

    def check(rows):
        days = {}
        for r in rows:
            if r["POLYLINE"] != "[]":
                days.setdefault(r["TIMESTAMP"] // 86400, []).append(r)
        got = rolling_activity(spark, store).collect()
        assert [(r.date - dt.date(1970, 1, 1)).days for r in got] == list(range(min(days), max(days) + 1))
        for day, r in zip(range(min(days), max(days) + 1), got):
            own = [t for d in range(day - 27, day + 1) for t in days.get(d, [])]
            lengths = sorted(t["POLYLINE"].count("[-") for t in own)
            median = lengths[(len(own) + 1) // 2 - 1] if own else None
            callers = {t["ORIGIN_CALL"] for t in own} - {None}
            assert (r.trips, r.taxis, r.callers, r.median_points) == (len(own), len({t["TAXI_ID"] for t in own}), len(callers), median)

    assert len(renew_summaries(raw, store)) == 70
    check(rows)
    assert renew_summaries(raw, store) == []
    more = [*rows, {"TAXI_ID": 77, "TIMESTAMP": 86400 * 5 + 7, "ORIGIN_CALL": None, "POLYLINE": track(9)}, {"TAXI_ID": 1, "TIMESTAMP": 0, "ORIGIN_CALL": 1, "POLYLINE": "[]"}]
    assert renew_summaries(trips(spark, more), store) == [dt.date(1970, 1, 1), dt.date(1970, 1, 6)]
    check(more)


def test_area_store_reads_few_files_for_a_small_area(spark):
    rng = random.Random(8)
    rows = [(i, 41 + rng.random() / 3, -8.6 + rng.random() / 3) for i in range(20_000)] + [(-1, 99999999.0, 0.0), (-2, -90.0, 180.0), (-3, 41.1, -8.5), (-3, 41.1, -8.5)]
    points = spark.createDataFrame(rows, "k long, lat double, lon double")
    path = work_path(spark, f"area-test-{uuid.uuid4().hex}")
    for _ in range(2):
        write_area_store(points, path, rows_per_file=200)
    inside = read_area(spark, path, points.schema, (41.1, 41.12), (-8.5, -8.48))
    assert sorted(tuple(r) for r in inside.collect()) == sorted(r for r in rows if 41.1 <= r[1] <= 41.12 and -8.5 <= r[2] <= -8.48)
    assert read_area(spark, path, points.schema, (-math.inf, math.inf), (-math.inf, math.inf)).count() == len(rows)
    assert read_area(spark, path, points.schema, (10, 11), (0, 1)).count() == 0
    files = spark.read.parquet(path).groupBy("_metadata.file_path").agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).collect()
    met = [f for f in files if f[1] <= 41.12 and f[2] >= 41.1 and f[3] <= -8.48 and f[4] >= -8.5]
    assert len(files) > 90 and len(met) <= 4


def test_simplified_line_has_the_fewest_points():
    rng = np.random.default_rng(1)

    def fewest(p):
        best = {0: 1}
        for j in range(1, len(p)):
            ok = [i for i in range(j) if (_segment_distances(p[i + 1 : j], p[i], p[j]) <= 50).all()]
            best[j] = min(best[i] for i in ok) + 1
        return best[len(p) - 1]

    for n in range(1, 80):
        steps = rng.normal(0, rng.choice([0, 10, 40, 100]), (n % 30 + 1, 2)) + [[0, 0], [30, 6]][n % 2]
        p = np.repeat(np.cumsum(steps, axis=0), n % 3 + 1, axis=0)
        kept = fewest_points(p, 50)
        assert kept[0] == 0 and kept[-1] == len(p) - 1 and len(kept) == fewest(p)
        assert all((_segment_distances(p[i + 1 : j], p[i], p[j]) <= 50 + 1e-6).all() for i, j in zip(kept, kept[1:]))
