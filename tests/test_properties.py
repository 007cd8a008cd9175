"""Laws that must hold for any input: checked on small generated trip tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import track, trips
from trailkit.operators import dedup, tracks
from trailkit.operators.interval_join import label_points
from trailkit.plans import cleaning

TRACKS = [track(8), track(9), track(3), "[]", None, "bad", track(500), track(7)[:-1] + ",[0,0]]"]

trip_rows = st.lists(
    st.fixed_dictionaries(
        {
            "TRIP_ID": st.integers(1, 4),
            "CALL_TYPE": st.sampled_from(["A", "B", "C", None, "a"]),
            "MISSING_DATA": st.sampled_from([True, False, None]),
            "POLYLINE": st.sampled_from(TRACKS),
            "TIMESTAMP": st.integers(1372636800, 1372636800 + 4),
        }
    ),
    min_size=0,
    max_size=25,
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _keyed(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@SETTINGS
@given(rows=trip_rows)
def test_cleaning_laws(spark, rows):
    df = trips(spark, rows)
    verdicts = tracks.classify_trips(df).groupBy("reason").count().collect()
    assert sum(r["count"] for r in verdicts) == len(rows)

    once = dedup.dedup_trips(df)
    keys = dedup.dedup_key_columns(df)
    assert once.groupBy(*keys).count().filter("count > 1").count() == 0
    assert _keyed(dedup.dedup_trips(once).collect()) == _keyed(once.collect())

    clean = cleaning.clean_trips(df)
    assert clean.groupBy("TRIP_ID").count().filter("count > 1").count() == 0
    assert _keyed(cleaning.clean_trips(df.repartition(1)).collect()) == _keyed(
        cleaning.clean_trips(df.repartition(5)).collect()
    )
    valid = {r.src_order for r in tracks.filter_valid_trips(df).collect()}
    assert {r.src_order for r in clean.collect()} <= valid


T0 = dt.datetime(2013, 7, 1)


@SETTINGS
@given(
    intervals=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 50000), st.integers(0, 90000), st.integers(0, 3)), max_size=15),
    times=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 100000)), min_size=1, max_size=30),
    fanout=st.sampled_from([8, 24, 64]),
)
def test_labelling_matches_brute_force_for_any_block_size(spark, intervals, times, fanout):
    iv = spark.createDataFrame(
        [(taxi, order, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=s + d), lab)
         for order, (taxi, s, d, lab) in enumerate(intervals)],
        "taxi long, label_order long, start_time timestamp_ntz, end_time timestamp_ntz, label int",
    )
    pts = spark.createDataFrame(
        [(taxi, i, T0 + dt.timedelta(seconds=s)) for i, (taxi, s) in enumerate(times)], "taxi long, k long, time timestamp_ntz"
    )
    out = label_points(pts, iv, fanout=fanout)
    got = {r.k: r.label for r in out.collect()}
    assert len(got) == len(times) == out.count()
    for i, (taxi, s) in enumerate(times):
        hits = [(o, lab) for o, (t, a, d, lab) in enumerate(intervals) if t == taxi and a <= s <= a + d]
        assert got[i] == (max(hits)[1] if hits else 0)


def test_histogram_counts_sum_to_n(spark):
    from trailkit.operators import quality

    lengths = spark.range(1, 500).select(F.col("id").alias("src_order"), (F.col("id") * 37 % 613 + 1).cast("int").alias("num_points"))
    for bins in (1, 7, 100):
        h = quality.histogram_from_frequencies(quality.length_frequencies(lengths), bins).collect()
        assert len(h) == bins and sum(r["count"] for r in h) == 499
