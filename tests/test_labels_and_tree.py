"""Interval labelling, trajectory-tree reading and writing, and point analytics."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import track, trips
from trailkit.operators.interval_join import interval_blocks, label_points
from trailkit.sources import tree
from trailkit.sources.tables import stored

T0 = dt.datetime(2013, 7, 1)


def _iv(spark, rows):
    return spark.createDataFrame(
        [(taxi, order, T0 + dt.timedelta(seconds=s), T0 + dt.timedelta(seconds=e), label)
         for taxi, order, s, e, label in rows],
        "taxi long, label_order long, start_time timestamp_ntz, end_time timestamp_ntz, label int",
    )


def _pts(spark, seconds, taxi=1):
    return spark.createDataFrame(
        [(taxi, i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)], "taxi long, k long, time timestamp_ntz"
    )


def test_last_interval_in_order_wins(spark):
    iv = _iv(spark, [(1, 1, 10, 30, 1), (1, 2, 0, 20, 2)])
    out = label_points(_pts(spark, [0, 15, 15, 30, 31]), iv)
    assert [r.label for r in out.orderBy("k").collect()] == [2, 2, 2, 1, 0]
    assert out.count() == 5


def test_long_intervals_take_coarser_blocks(spark):
    year = 365 * 86400
    iv = _iv(spark, [(1, 1, 0, 3 * year, 3), (1, 2, 100, 200, 1), (1, 3, 50, 40, 2), (2, 1, 0, 10, 1)])
    seconds = [0, 150, 45, 2 * year, 4 * year]
    out = label_points(_pts(spark, seconds), iv)
    assert [r.label for r in out.orderBy("k").collect()] == [3, 1, 3, 3, 0]


def test_label_points_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    ivs = [(rnd.randint(1, 3), o, s, s + rnd.randint(0, 20000), rnd.randint(0, 3))
           for o, s in enumerate(rnd.randint(0, 200000) for _ in range(200))]
    pts = [(rnd.randint(1, 3), rnd.randint(0, 220000)) for _ in range(500)]
    iv = _iv(spark, ivs)
    p = spark.createDataFrame([(t, i, T0 + dt.timedelta(seconds=s)) for i, (t, s) in enumerate(pts)],
                              "taxi long, k long, time timestamp_ntz")
    got = {r.k: r.label for r in label_points(p, iv, fanout=8).collect()}
    for i, (taxi, s) in enumerate(pts):
        hits = [(o, lab) for t, o, a, b, lab in ivs if t == taxi and a <= s <= b]
        assert got[i] == (max(hits)[1] if hits else 0)


def test_overlapping_intervals_leave_one_row_per_block(spark):
    # 3000 intervals of one taxi that all hold second 5000: a pairwise join would emit 3000 rows a point.
    ivs = [(1, order, order, 5000 + order * 7 % 4001, order % 4) for order in range(3000)]
    blocks = interval_blocks(_iv(spark, ivs))
    assert blocks.groupBy("_taxi", "_level", "_block").count().where("count > 1").isEmpty()
    seconds = [0, 1500, 2999, 5000, 6000, 8999, 9001]
    got = [r.label for r in label_points(_pts(spark, seconds), _iv(spark, ivs)).orderBy("k").collect()]
    hits = [[(o, lab) for _, o, a, b, lab in ivs if a <= s <= b] for s in seconds]
    assert got == [max(h)[1] if h else 0 for h in hits]


def test_label_join_plan_has_no_pairwise_join(spark):
    iv = _iv(spark, [(1, 1, 10, 30, 1)])
    plan = label_points(_pts(spark, [0]), iv)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_exported_tracks_are_parsed_before_their_lines_are_built(spark):
    from trailkit.sources.tree_export import tree_lines

    plan = tree_lines(trips(spark, [{"POLYLINE": track(9)}]))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan.lower()


def test_tasks_that_label_trip_points_follow_their_number(spark, monkeypatch):
    from trailkit.operators.tracks import tracks_without_text
    from trailkit.plans import trajectories

    tracks = tracks_without_text(trips(spark, [{"POLYLINE": track(9), "TIMESTAMP": 86400 * i} for i in range(5)]))
    few = trajectories.label_trip_points(tracks)
    monkeypatch.setattr(trajectories, "POINTS_PER_TASK", 2)
    many = trajectories.label_trip_points(tracks)
    # Points and time blocks are dealt to 23 tasks each, and what follows takes them as they are.
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_taxi" in plan.partition("Window")[2].split("Exchange")[1]
    assert plan.count(", 23), REPARTITION_BY_NUM") == 2
    assert sorted(many.collect()) == sorted(few.collect())


def test_file_names_are_not_broadcast(spark):
    files = spark.createDataFrame([("taxi_1/Trajectory/a.plt",), ("taxi_1/labels.txt",)], "file_path string")
    lines = spark.createDataFrame([("taxi_1/labels.txt", 1, "x")], "file_path string, line_no int, line string")
    for read in (tree.read_plt_tree, tree.read_label_files):
        plan = read(files, lines)._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin [file_path" in plan and "BroadcastHashJoin [file_path" not in plan


def test_interval_blocks_are_not_broadcast(spark):
    # A small file of intervals can stand for very many blocks.
    iv = stored(_iv(spark, [(1, 1, 10, 30, 1)]), "intervals")
    plan = label_points(_pts(spark, [0]), iv)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_taxi" in plan and "BroadcastHashJoin [_taxi" not in plan


def _tree(spark, files):
    """files: path -> list of lines (None for a zero-byte file)."""
    listing = spark.createDataFrame(
        [(p, 0 if lines is None else sum(len(x) + 1 for x in lines), T0) for p, lines in files.items()],
        "file_path string, size_bytes long, modified_at timestamp_ntz",
    )
    lines = [(p, i + 1, x) for p, ls in files.items() if ls for i, x in enumerate(ls)]
    tl = spark.createDataFrame([x for x in lines if x[0].endswith(".plt")] or [("x", 1, "x")], "file_path string, line_no int, line string")
    ll = spark.createDataFrame([x for x in lines if x[0].endswith(".txt")] or [("x", 1, "x")], "file_path string, line_no int, line string")
    return tree.TreeTables(listing, tl, ll)


HEADER = ["Geolife trajectory", "WGS 84", "Altitude is in Feet", "Reserved 3", "0,2,255,My Track,0,0,2,8421376", "0"]


def test_plt_reading_rules(spark):
    files = {
        "taxi_1/Trajectory/a.plt": HEADER + ["41.15,-8.61,0,0,41456,2013-07-01,00:00:00", "", "41.15,abc,0,0,1,2013-07-01,00:00:15",
                                             "41.151,-8.611,0", "41.15,-8.61,0,0,1,2013-13-01,00:00:15",
                                             "  41.152,-8.612,0,0,41456,2013-07-01,00:00:30 "],
        "taxi_1/Trajectory/empty.plt": None,
        "taxi_1/Trajectory/header.plt": HEADER,
        "taxi_1/beside.plt": HEADER + ["41.15,-8.61,0,0,41456,2013-07-01,00:00:00"],
        "taxi_2/b.plt": HEADER + ["41.15,-8.61,0,7,41456,2013-07-01,01:00:00"],
        "taxi_3/Trajectory/empty.plt": None,
        "taxi_3/c.plt": HEADER + ["41.15,-8.61,0,0,41456,2013-07-01,01:00:00"],
    }
    t = _tree(spark, files)
    pts = sorted((r.taxi, r.file_path, r.line_no, r.alt) for r in tree.read_plt_tree(t.tree_files, t.track_lines).collect())
    assert pts == [
        (1, "taxi_1/Trajectory/a.plt", 7, 0.0),
        (1, "taxi_1/Trajectory/a.plt", 12, 0.0),
        (2, "taxi_2/b.plt", 7, 7.0),
    ]


def test_label_file_rules(spark):
    files = {
        "taxi_1/labels.txt": [
            "2013/07/01 00:00:00 2013/07/01 00:10:00 taxi_stand",
            "2013/07/01 00:00:00 2013/07/01 00:10:00",
            "2013/13/01 00:00:00 2013/07/01 00:10:00 taxi_stand",
            "2013/07/01 00:00:00 2013/07/01 00:10:00 walk",
            "2013/7/1 0:0:5 2013/07/01 00:10:00 taxi_central extra",
            "  2013/07/01 00:00:00 2013/07/01 00:10:00 taxi_street \t",
            "2013/07/01  00:00:00 2013/07/01 00:10:00 taxi_street",
        ]
    }
    t = _tree(spark, files)
    got = sorted((r.label_order, r.mode, r.label, r.label_name, str(r.start_time))
                 for r in tree.read_label_files(t.tree_files, t.label_lines).collect())
    assert got == [
        (1, "taxi_stand", 1, "taxi_stand", "2013-07-01 00:00:00"),
        (4, "walk", 0, "unknown", "2013-07-01 00:00:00"),
        (5, "taxi_central", 2, "taxi_central", "2013-07-01 00:00:05"),
        (6, "taxi_street", 3, "taxi_street", "2013-07-01 00:00:00"),
    ]


def test_export_and_read_back_round_trip(spark):
    from trailkit.sources.tree_export import tree_lines, write_tree

    df = trips(
        spark,
        [
            {"TAXI_ID": 1, "POLYLINE": "[[-8.61,41.15],[-8.611,41.151]]", "CALL_TYPE": "A", "TIMESTAMP": 1372636800},
            {"TAXI_ID": 1, "POLYLINE": "[[-8.62,41.16]]", "CALL_TYPE": "B", "TIMESTAMP": 1372636800},
            {"TAXI_ID": 2, "POLYLINE": "bad", "CALL_TYPE": "C", "TIMESTAMP": 1372636800},
            {"TAXI_ID": 3, "POLYLINE": "[]", "CALL_TYPE": "C", "TIMESTAMP": 1372636800},
        ],
    )
    root = tempfile.mkdtemp(prefix="tree-")
    written = write_tree(tree_lines(df), root).collect()
    plt = open(os.path.join(root, "taxi_1/Trajectory/20130701000000.plt")).read().splitlines()
    assert plt[:6] == HEADER and plt[6].split(",")[4:] == ["41456", "2013-07-01", "00:00:00"] and len(plt) == 7
    labels = open(os.path.join(root, "taxi_1/labels.txt")).read().splitlines()
    assert labels == ["2013/07/01 00:00:00 2013/07/01 00:00:30 taxi_central", "2013/07/01 00:00:00 2013/07/01 00:00:15 taxi_stand"]
    assert open(os.path.join(root, "taxi_2/labels.txt")).read() == ""
    assert not os.path.exists(os.path.join(root, "taxi_3"))
    assert len(written) == 7 + 2
    write_tree(tree_lines(df), root).collect()
    assert open(os.path.join(root, "taxi_1/labels.txt")).read().splitlines() == labels
    back = tree.tree_tables_from_folder(spark, root)
    pts = tree.read_plt_tree(back.tree_files, back.track_lines).collect()
    assert sorted((p.lat, p.lon) for p in pts) == [(41.16, -8.62)]
    sizes = {r.file_path: r.size_bytes for r in back.tree_files.collect()}
    assert sizes["taxi_2/labels.txt"] == 0


def test_export_reads_the_trips_once(spark, tmp_path):
    from trailkit.sources.tree_export import PLT_HEADER, tree_lines

    rows = [{"POLYLINE": track(2)}] * 2 + [{"TAXI_ID": 5, "POLYLINE": "no track"}, {"TAXI_ID": 6, "POLYLINE": "[]"}]
    rows += [{"TAXI_ID": 7, "POLYLINE": track(1), "src_order": 9}] * 2
    trips(spark, rows).write.parquet(str(tmp_path / "trips"))
    lines = tree_lines(spark.read.parquet(str(tmp_path / "trips")))
    assert lines.inputFiles() and not [f for f in lines.inputFiles() if "/trips/" in f]
    got = sorted((r.file_path, r.line_no, r.line is None) for r in lines.collect())
    first, second = (f"taxi_{t}/Trajectory/20130701000000.plt" for t in (20000001, 7))
    want = [(f, i + 1, False) for f in (first, second) for i in range(len(PLT_HEADER))]
    # A copy of a trip repeats its points and its label, but not the header of its file.
    want += [(first, 7, False), (first, 8, False), (second, 7, False), (second, 7, False)]
    want += [(f"taxi_{t}/labels.txt", n, n == 0) for t, n in ((20000001, 0), (20000001, 1), (20000001, 2), (5, 0), (7, 0), (7, 1), (7, 2))]
    assert got == sorted(want)


def test_tree_files_are_written_by_address(spark):
    from trailkit.sources.tree_export import write_tree

    folder = tempfile.mkdtemp(prefix="tree of trips-")
    lines = spark.createDataFrame([("a/b.txt", 2, "é"), ("a/b.txt", 1, "x"), ("c.txt", 0, None)], "file_path string, line_no int, line string")
    for root in (folder, f"file://{folder}/", f"file:{folder}/new"):
        assert write_tree(lines, root).count() == 2
    for root in (folder, f"{folder}/new"):
        assert open(f"{root}/a/b.txt", encoding="utf-8").read() == "x\né\n"
        assert sorted(os.listdir(f"{root}/a")) == ["b.txt"] and os.path.getsize(f"{root}/c.txt") == 0


def test_csv_round_trip_keeps_track_text(spark):
    from trailkit.sources.tables import TRIPS_SCHEMA
    from trailkit.sources.trips_csv import read_trips_csv, write_trips_csv

    odd = 'a,"b"\nc  '
    df = trips(spark, [{"POLYLINE": odd, "MISSING_DATA": True, "CALL_TYPE": ""}, {"POLYLINE": track(2), "MISSING_DATA": False}])
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_trips_csv(df.select(*reversed(df.columns)), path)
    write_trips_csv(df.select(*reversed(df.columns)), path)
    back = read_trips_csv(spark, path, schema=TRIPS_SCHEMA)
    assert back.columns == df.columns
    got = sorted((r.src_order, r.POLYLINE, r.MISSING_DATA) for r in back.collect())
    assert got == [(0, odd, True), (1, track(2), False)]


def test_csv_files_with_columns_in_different_orders(spark):
    from trailkit.sources.tables import TRIPS_SCHEMA
    from trailkit.sources.trips_csv import read_trips_csv, write_trips_csv

    root = tempfile.mkdtemp(prefix="csv-")
    first = trips(spark, [{"POLYLINE": "a,\nb", "CALL_TYPE": "A"}])
    second = trips(spark, [{"POLYLINE": track(2), "CALL_TYPE": "B", "src_order": 1, "ORIGIN_CALL": 7}])
    write_trips_csv(first, f"{root}/part=1")
    write_trips_csv(second.select(*reversed(second.columns)).drop("DAY_TYPE"), f"{root}/part=2")
    back = read_trips_csv(spark, f"{root}/*", schema=TRIPS_SCHEMA).orderBy("src_order").collect()
    assert back == [*first.collect(), *second.collect()]
    # Without the order column, rows are numbered by file.
    for part, rows in ((3, first), (4, second.select(*reversed(second.columns)))):
        write_trips_csv(rows.drop("src_order"), f"{root}/unordered/{part}")
    back = read_trips_csv(spark, f"{root}/unordered/*").orderBy("src_order").collect()
    assert [(r.CALL_TYPE, r.ORIGIN_CALL) for r in back] == [("A", None), ("B", 7)]


def test_point_analytics(spark):
    from trailkit.operators import points as P

    pts = spark.createDataFrame(
        [(1, T0 + dt.timedelta(days=d, hours=h), 41.0 + d, -8.0, 0.0, lab, name, f"f{d}", h)
         for d in range(7) for h, lab, name in [(0, 0, "unknown"), (1, 2, "taxi_central")]]
        + [(2, T0, 40.0, -9.0, 0.0, 0, "unknown", "g", 1)],
        "taxi long, time timestamp_ntz, lat double, lon double, alt double, label int, label_name string, file_path string, line_no int",
    )
    assert P.first_days_tracks(pts).filter("taxi = 1").count() == 10
    assert P.labelled_taxi_count(pts).first().taxis == 1
    share = {(r.hour, r.label_name): r.pct for r in P.hourly_label_share(pts).collect()}
    assert share[(1, "taxi_central")] == 100.0 and share[(0, "taxi_stand")] == 0.0
    track_rows = P.taxi_track(pts, taxi=1).orderBy("seq").collect()
    assert [r.seq for r in track_rows] == list(range(1, 15))
    assert P.taxi_track(pts, taxi=99).count() == 0
    sample = P.sample_points(pts, n=5, seed=1)
    assert sample.count() == 5 and sorted(sample.collect()) == sorted(P.sample_points(pts, n=5, seed=1).collect())
    assert P.sample_points(pts, n=100).count() == 15


def test_number_within_groups_over_many_slices(spark):
    from pyspark.sql import Window

    from trailkit.operators.ranking import global_row_number, number_within_groups

    df = spark.range(0, 2000).select((F.col("id") % 4 == 0).cast("int").alias("g"), (F.col("id") * 7919 % 2000).alias("v"))
    ours = number_within_groups(df, ["g"], ["v"], F.floor(F.col("v") / 3), out="seq")
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(ours.collect()) == sorted(plain.collect())
    ranked = global_row_number(df, [F.col("g").desc(), F.col("v")], out="r", partitions=5)
    want = df.withColumn("r", F.row_number().over(Window.orderBy(F.col("g").desc(), "v")))
    assert sorted(ranked.collect()) == sorted(want.collect())


def test_number_within_groups_computes_its_input_once(spark):
    from pyspark.sql import Window

    from trailkit.operators.ranking import number_within_groups

    # An aggregate upstream: the slice rows and the slice sizes must share its output.
    base = spark.range(0, 3000).select((F.col("id") % 7).alias("g"), (F.col("id") % 1500).alias("v"))
    df = base.groupBy("g", "v").agg(F.count(F.lit(1)).alias("copies"))
    ours = number_within_groups(df, ["g"], ["v"], F.floor(F.col("v") / 100), out="seq")
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(ours.collect()) == sorted(plain.collect())
    final = ours._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in final


def test_sizes_of_slices_are_not_broadcast(spark):
    from trailkit.operators.ranking import number_within_groups

    ours = number_within_groups(spark.range(100).selectExpr("id % 3 as g", "id as v"), ["g"], ["v"], F.col("v"))
    ours.collect()
    assert "BroadcastHashJoin" not in ours._jdf.queryExecution().executedPlan().toString()


def test_number_within_groups_with_null_keys_and_orders(spark):
    from pyspark.sql import Window

    from trailkit.operators.ranking import number_within_groups

    rows = [(None, None), (None, 3), (1, None), (1, 1), (1, 2), (2, 5), (None, 1)]
    df = spark.createDataFrame(rows, "g int, v int")
    ours = number_within_groups(df, ["g"], ["v"], F.coalesce(F.col("v"), F.lit(-1)), out="seq")
    plain = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(ours.collect(), key=str) == sorted(plain.collect(), key=str)
