"""Demand forecasts and the speed map; all trips are made up for the test."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailkit.operators.forecast import demand_forecast, fleet_week, forecast_errors, hourly_starts
from trailkit.operators.speeds import speed_map, timed_steps

STARTS = "lat_zone int, lon_zone int, hour long, trips long"


def _seasonal(first_day=15000, days=100):
    """Two busy zones with opposite rush hours and one that is almost never used."""
    draw = np.random.default_rng(4)
    hours = range(first_day * 24, (first_day + days) * 24)
    rows = [(4115, -862, h, int(draw.poisson(9 if h % 24 in (7, 8, 9) else 1))) for h in hours]
    rows += [(4116, -861, h, int(draw.poisson(9 if h % 24 in (17, 18) else 1))) for h in hours]
    rows = [r for r in rows if r[3]] + [(4100, -850, first_day * 24 + 5, 1), (4100, -850, (first_day + days - 1) * 24 + 23, 1)]
    return rows, first_day + days - 28


def test_forecast_covers_every_zone_and_hour_and_follows_the_day(spark):
    rows, test = _seasonal()
    late_zone = (4000, -800, test * 24 + 1, 50)  # has no past trip, so no forecast
    got = demand_forecast(spark.createDataFrame([*rows, late_zone], STARTS))
    assert got.count() == 3 * 28 * 24
    trips = {(r.lat_zone, r.hour_start): r.trips for r in got.collect()}
    for zone, _, hour, n in rows:
        if hour >= test * 24:
            assert trips[zone, dt.datetime(1970, 1, 1) + dt.timedelta(hours=hour)] == n
    assert sum(trips.values()) == sum(r[3] for r in rows if r[2] >= test * 24)
    assert got.where("forecast is null or forecast < 0").count() == 0
    errors = {r.level: r for r in forecast_errors(got).collect()}
    assert errors["zone and hour"]["rows"] == 3 * 28 * 24 and errors["hour"]["rows"] == 28 * 24
    for level in errors.values():
        assert level.forecast_error < 0.5 * level.mean_error


def test_forecast_does_not_see_the_test_dates(spark):
    rows, test = _seasonal(days=60)
    last = max(r[2] for r in rows)
    other = [r if r[2] < test * 24 or r[2] == last else (*r[:3], 500) for r in rows]
    first, second = (
        {(r.lat_zone, r.hour_start): r.forecast for r in demand_forecast(spark.createDataFrame(x, STARTS)).collect()} for x in (rows, other)
    )
    assert first == second


@pytest.mark.parametrize("days", [[], [20000], [20000 - 27, 20000]])
def test_no_past_gives_no_forecast(spark, days):
    assert demand_forecast(spark.createDataFrame([(1, 1, d * 24, 1) for d in days], STARTS)).count() == 0


def test_a_past_of_one_day(spark):
    got = demand_forecast(spark.createDataFrame([(1, 1, 20000 * 24, 48), (1, 1, 20028 * 24, 1)], STARTS))
    assert got.count() == 28 * 24 and got.agg(F.min("forecast"), F.max("mean_trips")).first()[1] == 2.0


def test_even_demand_stays_even():
    assert fleet_week({h: 10 for h in range(168)}, [10] * 7) == pytest.approx([1.0] * 168)


def test_zones_and_hours_of_starts(spark):
    trips = [(3599, [-8.61099, 41.15]), (0, [-8.61099, 41.15]), (3600, [-8.61, 41.14961])]
    rows = hourly_starts(spark.createDataFrame(trips, "TIMESTAMP long, first_fix array<double>")).collect()
    assert sorted(tuple(r) for r in rows) == [(4114, -861, 1, 1), (4115, -862, 0, 2)]


def test_speeds_equal_a_median_over_all_steps(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        # Small and large steps around few places; every third trip stands still for a while.
        lon, lat, fixes = -8.61, 41.15, []
        for _ in range(rng.randint(0, 12)):
            fixes.append([round(lon, 6), round(lat, 6)])
            if i % 3 or rng.random() < 0.5:
                lon, lat = lon + rng.gauss(0, 0.0004), lat + rng.choice([0, 0.000001, 0.0005])
        rows.append((i % 5, 86400 - 60 + rng.randint(0, 100), fixes))
    steps = timed_steps(spark.createDataFrame(rows, "TAXI_ID long, TIMESTAMP long, fixes array<array<double>>"))
    want = {}
    for r in steps.collect():
        want.setdefault((r.lat_cell, r.lon_cell, r.hour), []).append((r.taxi, r.metres))
    got = {(r.lat_cell, r.lon_cell, r.hour): r for r in speed_map(steps).collect()}
    assert sum(r.steps for r in got.values()) == sum(max(0, len(f) - 1) for _, _, f in rows)
    assert set(got) == set(want) and {k[2] for k in want} == {0, 23}
    for key, here in want.items():
        assert (got[key].steps, got[key].taxis) == (len(here), len({t for t, _ in here}))
        assert got[key].median_kmh == pytest.approx(statistics.median(m for _, m in here) * 0.24, abs=1e-12)
    assert speed_map(steps.limit(0)).count() == 0


def test_speeds_of_steps_with_nulls_and_copies(spark):
    steps = [
        (1, 1, 5, 7, 30.0), (1, 1, 5, 7, 30.0), (1, 1, 5, 8, 30.0), (1, 1, 5, None, 90.5), (1, 1, 5, 8, None),
        (1, 2, 5, None, 15.0), (1, 2, 5, None, 45.0),
        (None, 1, 5, 7, 1.0), (1, None, 5, 7, 1.0), (1, 1, None, 7, 1.0), (1, 3, 5, 7, None),
    ]
    got = speed_map(spark.createDataFrame(steps, "lat_cell int, lon_cell int, hour int, taxi long, metres double"))
    assert got.columns == ["lat_cell", "lon_cell", "hour", "steps", "taxis", "median_kmh"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 5, 4, 2, pytest.approx(7.2)), (1, 2, 5, 2, 0, pytest.approx(7.2))]


def test_speeds_compute_the_steps_once(spark):
    steps = spark.range(0, 6000).selectExpr(
        "int(id % 3) lat_cell", "int(id % 5) lon_cell", "int(id % 2) hour", "id % 7 taxi", "double(id % 401) / 3 metres"
    )
    got = speed_map(steps)
    assert got.agg(F.sum("steps")).first()[0] == 6000
    got.collect()
    final = got._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("Range (0, 6000") == 1 and "FileScan" not in final
