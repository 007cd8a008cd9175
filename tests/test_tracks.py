"""Track verdicts, parsing and point expansion on hand-worked cases."""

import pytest

from tests.helpers import P, track, trips
from trailkit.operators import tracks as T

# Track text and the expected (reason, point_count) under the ordered rules.
CASES = [
    (None, "empty", 0),
    ("[]", "empty", 0),
    ("[ ]", "empty", 0),
    ("{}", "empty", 0),
    ("0", "empty", 0),
    ("null", "empty", 0),
    ('""', "empty", 0),
    ("", "malformed", None),
    ("[[-8.6,41.1],", "malformed", None),
    ("5", "malformed", None),
    ("[] x", "malformed", None),
    (track(8) + " x", "malformed", None),
    (track(8)[:-1] + ",[-8.61]]", "malformed", None),
    (track(7)[:-1] + ",null]", "malformed", None),
    ("[1,2,3]", "malformed", None),
    ("[[]]", "malformed", None),
    (track(7)[:-1] + ',["-8.61","41.15"]]', "malformed", None),
    (track(7)[:-1] + ",[+8.61,41.15]]", "malformed", None),
    (track(8) + "]", "malformed", None),
    (track(7), "too_short", 7),
    (track(2)[:-1] + ",[0,0]]", "too_short", 3),
    (track(8), "valid", 8),
    (track(480), "valid", 480),
    (track(8, "[-8.61,41.15,5]"), "valid", 8),
    (track(8) + " \n ", "valid", 8),
    (track(481), "too_long", 481),
    (track(7)[:-1] + ",[0,0]]", "out_of_bounds", 8),
    (track(7)[:-1] + ",[null,41.15]]", "out_of_bounds", 8),
    (track(7)[:-1] + ",[NaN,41.15]]", "out_of_bounds", 8),
    (track(7)[:-1] + ",[-Infinity,41.15]]", "out_of_bounds", 8),
]


def test_verdicts(spark):
    df = trips(spark, [{"POLYLINE": text} for text, _, _ in CASES])
    got = {r.src_order: (r.reason, r.point_count, r.valid) for r in T.classify_trips(df).collect()}
    for i, (text, reason, count) in enumerate(CASES):
        assert got[i] == (reason, count, reason == "valid"), text


def test_box_corner_is_inside(spark):
    from trailkit.functions.geo import DEFAULT_BOX as B

    corner = f"[{B.lon_min!r},{B.lat_min!r}]"
    df = trips(spark, [{"POLYLINE": track(7)[:-1] + "," + corner + "]"}])
    assert T.classify_trips(df).first().reason == "valid"


def test_lenient_and_strict_parse(spark):
    df = trips(spark, [{"POLYLINE": track(2)}, {"POLYLINE": "[[1,2]] x"}, {"POLYLINE": None}])
    rows = {r.src_order: (r.track, r.num_points) for r in T.parse_polylines(df).collect()}
    assert rows[0] == ([[-8.61, 41.15], [-8.61, 41.15]], 2)
    assert rows[1] == ([], 0)
    assert rows[2] == ([], 0)
    with pytest.raises(Exception):
        T.parse_polylines(df, strict=True).collect()
    T.parse_polylines(df.filter("src_order != 1"), strict=True).collect()


def test_parse_keeps_nan_and_null_values(spark):
    df = trips(spark, [{"POLYLINE": "[[NaN,41.15],[null,41.15]]"}])
    fixes = T.parse_polylines(df).first().track
    assert fixes[0][0] != fixes[0][0] and fixes[1][0] is None


def test_drop_empty_keeps_other_spellings(spark):
    df = trips(spark, [{"POLYLINE": None}, {"POLYLINE": "[]"}, {"POLYLINE": "[ ]"}, {"POLYLINE": ""}, {"POLYLINE": "x"}])
    assert sorted(r.src_order for r in T.drop_empty_trips(df).collect()) == [2, 3, 4]


def test_durations_and_end_times(spark):
    df = trips(spark, [{"POLYLINE": track(4)}, {"POLYLINE": "bad"}])
    d = {r.src_order: r for r in T.trip_durations(df).collect()}
    assert (d[0].num_points, d[0].trip_duration_s, d[0].trip_duration_min) == (4, 60, 1.0)
    assert d[1].trip_duration_s == 0
    e = {r.src_order: r for r in T.trip_end_times(df).collect()}
    assert (e[0].TRIP_DURATION, e[0].END_TIME) == (60, 1372636800 + 60)


def test_trip_lengths_skip_flagged_and_empty(spark):
    df = trips(
        spark,
        [
            {"POLYLINE": track(3), "MISSING_DATA": False},
            {"POLYLINE": track(3), "MISSING_DATA": True},
            {"POLYLINE": track(3), "MISSING_DATA": None},
            {"POLYLINE": "[]", "MISSING_DATA": False},
            {"POLYLINE": track(600), "MISSING_DATA": False},
        ],
    )
    assert sorted((r.src_order, r.num_points) for r in T.trip_lengths(df).collect()) == [(0, 3), (4, 600)]


def test_points_and_intervals(spark):
    df = trips(spark, [{"POLYLINE": "[[-8.61,41.15],[-8.611,41.151]]", "CALL_TYPE": "A"}, {"POLYLINE": "[]", "CALL_TYPE": "B"}])
    pts = T.explode_points(df).orderBy("seq").collect()
    assert [(p.seq, str(p.time), p.lat, p.lon, p.days) for p in pts] == [
        (0, "2013-07-01 00:00:00", 41.15, -8.61, 41456),
        (1, "2013-07-01 00:00:15", 41.151, -8.611, 41456),
    ]
    iv = T.trip_label_intervals(df).collect()
    assert len(iv) == 1
    assert (str(iv[0].start_time), str(iv[0].end_time), iv[0].label, iv[0].label_name) == (
        "2013-07-01 00:00:00", "2013-07-01 00:00:30", 2, "taxi_central")


def test_results_do_not_depend_on_session_time_zone(spark):
    df = trips(spark, [{"POLYLINE": track(2)}])
    before = T.explode_points(df).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert T.explode_points(df).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_classify_parses_each_track_once(spark):
    df = trips(spark, [{"POLYLINE": track(8)}])
    plan = T.filter_valid_trips(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_call_type_modes(spark):
    df = trips(spark, [{"POLYLINE": P.join("[]"), "CALL_TYPE": c} for c in ["A", "B", "C", None, "a", "B "]])
    got = {r.label_order: (r.label, r.label_name) for r in T.trip_label_intervals(df).collect()}
    assert got == {0: (2, "taxi_central"), 1: (1, "taxi_stand"), 2: (3, "taxi_street"), 3: (3, "taxi_street"),
                   4: (3, "taxi_street"), 5: (3, "taxi_street")}
