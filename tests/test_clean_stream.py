"""The streamed clean table equals batch cleaning, whatever the batches."""

import uuid

import pytest

from tests.helpers import track, trips
from trailkit.plans.cleaning import clean_trips
from trailkit.session import work_path
from trailkit.streaming.clean_stream import CleanStreamPaths, process_batch, read_clean_table


@pytest.fixture
def paths(spark):
    base = work_path(spark, "stream-test", uuid.uuid4().hex)
    return CleanStreamPaths(f"{base}/state", f"{base}/table", f"{base}/checkpoint")


def test_small_batches_with_repeated_ids_equal_batch_cleaning(spark, paths):
    rows = [{"TRIP_ID": 1000 + i, "POLYLINE": track(8 + i % 5)} for i in range(40)]
    # Later rows of a repeated id get new ids, whose hash falls elsewhere.
    rows += [{"TRIP_ID": 1000 + i, "TIMESTAMP": 1372636800 + i, "POLYLINE": track(9)} for i in range(1, 12)]
    rows += [{"TRIP_ID": 1003, "POLYLINE": track(9)}, {"TRIP_ID": 1003, "POLYLINE": "[]"}]
    raw = trips(spark, rows)
    assert read_clean_table(spark, paths).count() == 0
    order = [(7 * i) % len(rows) for i in range(len(rows))]
    for n, start in enumerate(range(0, len(rows), 14)):
        batch = raw.filter(raw.src_order.isin(order[start : start + 14]))
        process_batch(batch, n, paths, buckets=64)
    process_batch(batch, n, paths, buckets=64)
    want = clean_trips(raw)
    assert sorted(read_clean_table(spark, paths).collect(), key=str) == sorted(want.collect(), key=str)
    assert want.count() == 51


def test_a_batch_leaves_earlier_rows_as_they_are(spark, paths):
    raw = trips(spark, [{"TRIP_ID": i % 15, "POLYLINE": track(8 + i)} for i in range(20)])
    process_batch(raw.where("src_order < 10"), 0, paths, buckets=1)
    earlier = set(spark.read.parquet(paths.table).inputFiles())
    process_batch(raw.where("src_order >= 10"), 1, paths, buckets=1)
    table = spark.read.parquet(paths.table)
    assert earlier < set(table.inputFiles()) and table.count() == 20
    assert read_clean_table(spark, paths).count() == 15


def test_rows_without_an_id_are_cleaned_together(spark, paths):
    raw = trips(spark, [{"TRIP_ID": None, "TIMESTAMP": i % 3, "POLYLINE": track(9)} for i in range(6)])
    for n in range(2):
        process_batch(raw.where(f"src_order % 2 = {n}"), n, paths, buckets=4)
    assert sorted(read_clean_table(spark, paths).collect(), key=str) == sorted(clean_trips(raw).collect(), key=str)
