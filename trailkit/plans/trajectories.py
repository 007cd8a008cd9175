"""Trajectory plans: load a labelled point table from a tree, snapshot it, export trips as a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.operators.interval_join import label_points
from trailkit.operators.tracks import intervals_of_tracks, points_of_tracks
from trailkit.sources.tree import TreeTables, read_label_files, read_plt_tree, taxi_of_path

#: Points that one task sorts at a time, in about 600 MB.
POINTS_PER_TASK = 1_000_000
POINT_COLUMNS = ["taxi", "time", "lat", "lon", "alt", "label", "label_name", "file_path", "line_no"]


def load_trajectories(tree: TreeTables) -> DataFrame:
    """Labelled points of a whole tree: one row per readable fix line.

    Each point takes the label of the last line (largest ``label_order``) of
    its taxi's labels file whose interval contains the point's time, or 0 /
    ``unknown``; a taxi without a labels file has only unknown points.
    """
    return label_tree_points(read_plt_tree(tree.tree_files, tree.track_lines), tree)


def label_tree_points(points: DataFrame, tree: TreeTables) -> DataFrame:
    """Points of a tree, or some of them, with the labels that the tree's labels files give."""
    intervals = read_label_files(tree.tree_files, tree.label_lines)
    labelled = label_points(points, intervals)
    return labelled.select(*POINT_COLUMNS)


def taxi_load_report(tree: TreeTables, points: DataFrame) -> DataFrame:
    """Taxi folders found in the tree and taxis with at least one loaded point."""
    found = tree.tree_files.select(taxi_of_path(F.col("file_path")).alias("taxi")).filter(
        F.col("taxi").isNotNull()
    ).agg(F.count_distinct("taxi").alias("taxis_found"))
    loaded = points.agg(F.count_distinct("taxi").alias("taxis_loaded"))
    return found.crossJoin(loaded)


def label_trip_points(tracks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Points of every trip labelled by the trip intervals of the same taxi (later trips win).

    ``tracks`` is a stored table of parsed tracks (see ``tracks_without_text``):
    points and intervals both read it, the intervals only its small columns.
    """
    points = points_of_tracks(tracks, tz).select("src_order", "seq", "TAXI_ID", "time")
    intervals = intervals_of_tracks(tracks, tz)
    count = tracks.agg(F.sum("num_points")).first()[0] or 0
    return label_points(points, intervals, taxi_col="TAXI_ID", partitions=-(-count // POINTS_PER_TASK))


def write_points_snapshot(points: DataFrame, path: str) -> None:
    """Save a point table as Parquet sorted by taxi then time, replacing an earlier snapshot.

    Range partitioning on ``(taxi, time)`` makes each file cover a narrow
    taxi range, so later filters on a taxi skip most files by their statistics.
    """
    points.repartitionByRange("taxi", "time").sortWithinPartitions("taxi", "time").write.mode(
        "overwrite"
    ).parquet(path)


def read_points_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Reload a point snapshot; the tree is not read again."""
    return spark.read.parquet(path)
