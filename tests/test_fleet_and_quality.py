"""Fleet aggregates and length statistics on hand-worked cases."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import track, trips
from trailkit.functions.geo import track_length_m
from trailkit.jobs import fleet as fleet_jobs
from trailkit.jobs import quality as quality_jobs
from trailkit.jobs import trips as trip_jobs
from trailkit.operators import fleet, quality
from trailkit.plans import cleaning


def _table(spark, rows):
    return cleaning.trip_table(cleaning.clean_trips(trips(spark, rows)))


def test_average_trips_per_taxi_truncates(spark):
    rows = [{"TAXI_ID": 1 if i < 4 else 2, "POLYLINE": track(8), "TRIP_ID": i} for i in range(7)]
    assert fleet.avg_trips_per_taxi(_table(spark, rows)).first()[0] == 3
    empty = _table(spark, rows).limit(0)
    assert fleet.avg_trips_per_taxi(empty).first()[0] is None


def test_call_type_counts_null_group_counts_zero(spark):
    rows = [{"CALL_TYPE": c, "POLYLINE": track(8), "TRIP_ID": i} for i, c in enumerate(["A", "A", None])]
    got = {r.CALL_TYPE: r.AMOUNT for r in fleet.call_type_counts(_table(spark, rows)).collect()}
    assert got == {"A": 2, None: 0}


def test_start_hour_bands_count_boundaries_twice(spark):
    rows = [{"TIMESTAMP": 1372636800 + h * 3600, "POLYLINE": track(8), "TRIP_ID": h} for h in [0, 6, 12, 18, 23]]
    r = fleet.start_hour_bands(_table(spark, rows)).first()
    assert tuple(r) == (2, 2, 2, 2)


def test_top_call_type_ties_go_to_smallest_and_null_loses(spark):
    rows = [{"TAXI_ID": 1, "CALL_TYPE": c, "POLYLINE": track(8), "TRIP_ID": i} for i, c in enumerate(["B", "A", None])]
    r = fleet.top_call_type_per_taxi(_table(spark, rows)).first()
    assert (r.CALL_TYPE, r.trips, r.all_trips) == ("A", 1, 3)


def test_distance_of_a_one_degree_meridian_step(spark):
    rows = [{"POLYLINE": "[[-8.61,41.0]" + ",[-8.61,41.0]" * 6 + ",[-8.61,41.01]]", "TRIP_ID": 1}]
    clean = cleaning.clean_trips(trips(spark, rows), measures={"distance_m": track_length_m})
    km = fleet.taxi_distance(cleaning.trip_table(clean, verified=True)).first().total_km
    assert math.isclose(km, 6371.0088 * math.radians(0.01), rel_tol=1e-9)


@pytest.mark.parametrize(
    "job",
    [
        fleet_jobs.top_taxis_by_hours,
        fleet_jobs.top_taxis_by_trips,
        fleet_jobs.total_points,
        fleet_jobs.taxi_distance,
        fleet_jobs.call_type_profile,
        fleet_jobs.trips_near_city_hall,
        trip_jobs.duplicate_id_classes,
        trip_jobs.trip_id_audit,
    ],
)
def test_no_track_text_is_shuffled(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan()
    joins = [plan]
    while joins:
        node = joins.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        joins += children
        if node.nodeName() in ("Join", "Aggregate", "Window"):
            for child in children:
                names = [child.output().apply(i) for i in range(child.output().size())]
                # A digest of the text may keep its name; it is binary.
                text = [a for a in names if a.name() == "POLYLINE" and a.dataType().typeName() == "string"]
                assert not text or node.nodeName() == "Aggregate" and "sha2" in node.toString()


def test_fleet_report_keeps_the_order_of_its_lists(spark, sf_dir):
    rows = fleet_jobs.fleet_report(spark, sf_dir).collect()
    lists = {s: [json.loads(r.result) for r in sorted(rows, key=lambda r: r.row_no) if r.statement == s] for s in range(1, 10)}
    top = fleet_jobs.top_taxis_by_trips(spark, sf_dir).orderBy("rank").collect()
    assert [(r["TAXI_ID"], r["trip_count"]) for r in lists[3]] == [(r.TAXI_ID, r.trip_count) for r in top]
    hours = fleet_jobs.top_taxis_by_hours(spark, sf_dir).orderBy("rank").collect()
    assert [r["TAXI_ID"] for r in lists[9]] == [r.TAXI_ID for r in hours]
    assert sorted(r.row_no for r in rows if r.statement == 9) == list(range(1, len(hours) + 1))
    counts = fleet_jobs.fleet_counts(spark, sf_dir).first()
    assert lists[1] == [{"Taxis": counts.Taxis, "Trips": counts.Trips}]


def test_statement_batch_gives_the_single_reports(spark, sf_dir):
    rows = fleet_jobs.sql_batch(spark, sf_dir).collect()
    got = {s: [json.loads(r.result) for r in rows if r.statement == s] for s in range(1, 10)}
    assert got[1] == [fleet_jobs.fleet_counts(spark, sf_dir).first().asDict()]
    types = {r.CALL_TYPE: r.AMOUNT for r in fleet_jobs.call_type_counts(spark, sf_dir).collect()}
    assert {r.get("CALL_TYPE"): r["AMOUNT"] for r in got[4]} == types
    hours = {r.TAXI_ID: r.Total_hours for r in fleet_jobs.top_taxis_by_hours(spark, sf_dir).collect()}
    assert {r["TAXI_ID"]: r["Total_hours"] for r in got[9]} == pytest.approx(hours)


def test_approximate_counts_are_close(spark, sf_dir):
    raw = spark.read.parquet(f"{sf_dir}/taxi_trips.parquet")
    exact = raw.agg(F.count_distinct("TAXI_ID"), F.count_distinct("TRIP_ID"), F.count(F.lit(1))).first()
    got = quality_jobs.approx_fleet_counts(spark, sf_dir).first()
    assert abs(got.taxis - exact[0]) <= 0.02 * exact[0] and abs(got.trips - exact[1]) <= 0.02 * exact[1]
    assert got.rows == exact[2]


def test_quality_profile_holds_the_single_reports(spark, sf_dir):
    rows = quality_jobs.trip_quality_profile(spark, sf_dir).collect()
    got = {(r["section"], r["item"]): json.loads(r["value"]) for r in rows}
    audit = trip_jobs.trip_id_audit(spark, sf_dir).first().asDict()
    assert got["duplicates", "trip_ids"] == audit
    stats = quality_jobs.length_stats(spark, sf_dir).first()
    assert got["length_stats", "all"]["n"] == stats.n and got["length_stats", "all"]["median"] == stats.median
    assert sum(v["trips"] for (section, _), v in got.items() if section == "verdicts") == audit["trips"]


def _lengths(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "src_order long, num_points int")


def test_length_stats(spark):
    r = quality.length_stats(_lengths(spark, [1, 2, 3, 10])).first()
    assert (r.n, r.mean, r.q1, r.median, r.min, r.max) == (4, 4.0, 1.75, 2.5, 1.0, 10.0)
    assert math.isclose(r.p95, 8.95)
    assert math.isclose(r.std, 4.08248290463863)
    empty = quality.length_stats(_lengths(spark, [])).first()
    assert empty.n == 0 and empty.mean is None and empty.median is None


def test_histogram_bins(spark):
    h = quality.histogram_from_frequencies(quality.length_frequencies(_lengths(spark, [1, 2, 3, 10])), 3)
    assert [r["count"] for r in h.orderBy("bin").collect()] == [3, 0, 1]
    one = quality.histogram_from_frequencies(quality.length_frequencies(_lengths(spark, [5, 5])), 2)
    assert [(r.bin_lo, r.bin_hi, r["count"]) for r in one.orderBy("bin").collect()] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_density_has_unit_area(spark):
    d = quality.length_density(_lengths(spark, [1, 2, 2, 3, 10, 40]), bins=5).collect()
    assert math.isclose(sum(r.density * (r.bin_hi - r.bin_lo) for r in d), 1.0)


def test_kde_matches_formula(spark):
    values = [1, 2, 3, 10]
    rows = quality.length_kde(_lengths(spark, values), grid=5).orderBy("j").collect()
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** (-0.2)
    for r in rows:
        want = sum(math.exp(-(((r.x - v) / h) ** 2) / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want)
    flat = quality.length_kde(_lengths(spark, [4, 4]), grid=3).collect()
    assert all(r.density is None for r in flat)


def test_approx_quantiles_within_rank_error(spark):
    values = list(range(1, 1001))
    got = {r.q: r.value for r in quality.approx_length_quantiles(_lengths(spark, values)).collect()}
    for q, v in got.items():
        assert abs(values.index(v) + 1 - q * 1000) <= 0.01 * 1000 + 1


def test_validation_counts_have_twelve_cells(spark):
    df = trips(spark, [{"POLYLINE": track(8), "MISSING_DATA": None}])
    cells = quality.validation_counts(df).collect()
    assert len(cells) == 12
    assert {(r.missing_data, r.reason): r.trips for r in cells if r.trips} == {(True, "valid"): 1}
    summary = quality.validation_summary(df).collect()
    assert len(summary) == 24
