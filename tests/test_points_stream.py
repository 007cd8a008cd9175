"""The streamed point table equals loading the whole tree, whatever the order and the batches."""

import random
import uuid

import pytest

from trailkit.plans.trajectories import load_trajectories
from trailkit.session import work_path
from trailkit.sources.tree import TreeTables
from trailkit.streaming.points_stream import PointStreamPaths, _files_to_load, process_batch, read_point_table

# A small tree made up for the test.
HEADER = ["header"] * 6


def _plt(day, n):
    return HEADER + [f"41.15,-8.61,0,0,0,2013-07-{day:02d},00:00:{15 * i:02d}" for i in range(n)] + ["broken"]


FILES = {
    "taxi_1/Trajectory/a.plt": _plt(1, 3),
    "taxi_1/Trajectory/b.plt": _plt(2, 4),
    "taxi_1/labels.txt": ["2013/07/01 00:00:00 2013/07/01 00:00:20 taxi_stand"],
    "taxi_2/c.plt": _plt(1, 2),
    "taxi_2/d.plt": _plt(3, 2),
    "taxi_2/labels.txt": ["2013/07/01 00:00:00 2013/07/04 00:00:00 taxi_street"],
    "taxi_2/Trajectory/e.plt": [],
    "taxi_3/f.plt": _plt(1, 2),
    "taxi_3/Trajectory/g.plt": _plt(2, 2),
    "taxi_4/h.plt": _plt(1, 1),
    "taxi_99999999999999999999/i.plt": _plt(1, 1),
    "readme.tmp": ["x"],
}


@pytest.fixture(scope="module")
def tree(spark):
    lines = [(p, i, text) for p, rows in FILES.items() for i, text in enumerate(rows, 1)]
    lines = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    files = spark.createDataFrame([(p, len(rows), None) for p, rows in FILES.items()], "file_path string, size_bytes long, modified_at timestamp_ntz")
    return TreeTables(files, lines.where("file_path like '%plt'"), lines.where("file_path like '%txt'"))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_gives_the_whole_tree(spark, tree, seed):
    base = work_path(spark, "points-stream-test", uuid.uuid4().hex)
    paths = PointStreamPaths(f"{base}/files", f"{base}/points", f"{base}/notes", f"{base}/checkpoint")
    assert read_point_table(spark, paths).count() == 0
    order = random.Random(seed).sample(sorted(FILES), len(FILES))
    arrived = []
    for n, at in enumerate(range(0, len(order), 4)):
        part = order[at : at + 4]
        if at + 4 >= len(order):
            part.append(order[0])  # listed once more
        arrived += part
        batch = tree.tree_files.where(tree.tree_files.file_path.isin(part))
        process_batch(batch, n, paths, tree.track_lines, tree.label_lines)
        if n == 1:  # repeated after a stop
            process_batch(batch, n, paths, tree.track_lines, tree.label_lines)
        so_far = TreeTables(tree.tree_files.where(tree.tree_files.file_path.isin(arrived)), tree.track_lines, tree.label_lines)
        want = load_trajectories(so_far)
        assert sorted(read_point_table(spark, paths).collect(), key=str) == sorted(want.collect(), key=str)
    assert want.count() == 3 + 4 + 2 + 1


def test_names_of_arrived_files_are_not_broadcast(spark):
    files = spark.createDataFrame(
        [(1, "taxi_1/Trajectory/a.plt", 0, True, False, False)],
        "taxi long, file_path string, batch_id long, in_trajectory boolean, beside boolean, labels boolean",
    )
    plan = _files_to_load(files, files.select("taxi"), 0)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [file_path" in plan and "BroadcastHashJoin [file_path" not in plan
