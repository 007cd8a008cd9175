"""Keep-first de-duplication, re-keying, cleaning and duplicate audits on hand-worked cases."""

import uuid

from tests.helpers import track, trips
from trailkit.operators import audit, dedup
from trailkit.plans import cleaning
from trailkit.sources.tables import stored


def test_first_of_rows_differing_only_in_track_survives(spark):
    df = trips(spark, [{"TRIP_ID": 1, "POLYLINE": track(8)}, {"TRIP_ID": 1, "POLYLINE": track(9)}])
    out = dedup.dedup_trips(df).collect()
    assert [(r.src_order, r.POLYLINE) for r in out] == [(0, track(8))]


def test_dedup_is_idempotent_and_treats_nulls_as_equal(spark):
    rows = [{"TRIP_ID": 1, "CALL_TYPE": None, "POLYLINE": track(8)}] * 3 + [{"TRIP_ID": 1, "CALL_TYPE": "A"}]
    df = trips(spark, rows)
    once = dedup.dedup_trips(df)
    assert sorted(r.src_order for r in once.collect()) == [0, 3]
    assert sorted(r.src_order for r in dedup.dedup_trips(once).collect()) == [0, 3]


def test_cleaning_validates_before_dedup(spark):
    df = trips(
        spark,
        [
            {"TRIP_ID": 1, "POLYLINE": track(3)},
            {"TRIP_ID": 1, "POLYLINE": track(8)},
            {"TRIP_ID": 2, "POLYLINE": track(8), "MISSING_DATA": True, "TIMESTAMP": 5},
        ],
    )
    out = sorted((r.src_order, r.TRIP_ID, r.TRIP_DURATION, r.END_TIME) for r in cleaning.clean_trips(df).collect())
    assert out == [(1, 1, 120, 1372636800 + 120), (2, 2, 120, 125)]
    assert "MISSING_DATA" not in cleaning.clean_trips(df).columns


def test_rekey_adds_ten_trillion_per_earlier_row(spark):
    df = trips(spark, [{"TRIP_ID": 7, "CALL_TYPE": c} for c in "ABC"]).select("src_order", "TRIP_ID")
    out = sorted((r.src_order, r.new_trip_id) for r in dedup.rekey_trip_ids(df).collect())
    assert out == [(0, 7), (1, 10000000000007), (2, 20000000000007)]


def test_rekey_in_many_slices_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from trailkit.operators.ranking import rank_within_groups

    df = spark.range(0, 3000).select(
        F.col("id").alias("src_order"), (F.col("id") % 3).alias("TRIP_ID")
    )
    skewed = df.withColumn("TRIP_ID", F.when(F.col("src_order") % 10 < 8, F.lit(0)).otherwise(F.col("TRIP_ID")))
    ours = rank_within_groups(skewed, ["TRIP_ID"], "src_order", out="k", chunk=7)
    plain = skewed.withColumn("k", F.row_number().over(Window.partitionBy("TRIP_ID").orderBy("src_order")) - 1)
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_clash_flags(spark):
    df = trips(spark, [{"TRIP_ID": 5}, {"TRIP_ID": 5}, {"TRIP_ID": 10000000000005}]).select("src_order", "TRIP_ID")
    out = dedup.flag_id_clashes(dedup.rekey_trip_ids(df)).collect()
    assert sorted((r.src_order, r.clash) for r in out) == [(0, False), (1, True), (2, True)]


def test_duplicate_classes(spark):
    rows = []
    for tid, payloads in [(1, "aa"), (2, "aab"), (3, "ab"), (4, "a")]:
        for p in payloads:
            rows.append({"TRIP_ID": tid, "POLYLINE": p})
    df = trips(spark, rows)
    got = {r.TRIP_ID: (r.rows, r.payloads, r["class"]) for r in audit.duplicate_id_classes(df).collect()}
    assert got == {1: (2, 1, "identical"), 2: (3, 2, "mixed"), 3: (2, 2, "all_distinct")}


def test_null_against_value_is_a_difference(spark):
    df = trips(spark, [{"TRIP_ID": 1, "CALL_TYPE": None}, {"TRIP_ID": 1, "CALL_TYPE": "A"}])
    assert audit.duplicate_id_classes(df).first()["class"] == "all_distinct"


def test_payload_repeats_under_other_ids(spark):
    df = trips(spark, [{"TRIP_ID": 1, "POLYLINE": "x"}, {"TRIP_ID": 2, "POLYLINE": "x"}, {"TRIP_ID": 3, "POLYLINE": "y"}])
    out = [(r.src_order, r.TRIP_ID, r.first_src_order) for r in audit.duplicate_payload_rows(df).collect()]
    assert out == [(1, 2, 0)]


def test_group_rows_flag_every_copy(spark):
    df = trips(spark, [{"TRIP_ID": 1, "POLYLINE": p} for p in "aab"])
    got = sorted((r.src_order, r.id_rows, r.payload_copies, r.repeated) for r in audit.duplicate_group_rows(df).collect())
    assert got == [(0, 3, 2, True), (1, 3, 2, True), (2, 3, 1, False)]


def test_duplicate_id_counts_rank(spark):
    df = trips(spark, [{"TRIP_ID": t} for t in [3, 3, 1, 1, 2, 2, 2, 9]])
    got = [(r.rank, r.TRIP_ID, r.rows) for r in audit.duplicate_id_counts(df).orderBy("rank").collect()]
    assert got == [(1, 2, 3), (2, 1, 2), (3, 3, 2)]


def test_audit_of_clean_table_is_zero(spark):
    df = trips(spark, [{"TRIP_ID": 1, "POLYLINE": "a"}, {"TRIP_ID": 2, "POLYLINE": "b"}])
    r = audit.trip_id_audit(df).first()
    assert (r.trips, r.repeated_ids, r.repeated_id_rows, r.identical, r.mixed, r.all_distinct, r.payload_repeats) == (
        2, 0, 0, 0, 0, 0, 0)


def test_cleaning_does_not_broadcast_parsed_tracks(spark):
    # Parsed tracks are many times larger than the text that Spark's estimate starts from.
    raw = stored(trips(spark, [{"POLYLINE": track(9), "CALL_TYPE": "A"}]), "trips")
    clean = cleaning.clean_trips(raw, measures={"fixes": lambda fixes: fixes}).select("TAXI_ID", "fixes")
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [src_order" in plan and "BroadcastHashJoin [src_order" not in plan
