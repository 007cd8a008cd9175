"""Jobs over a trajectory tree given as tables (``tree_files``, ``track_lines``, ``label_lines``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trailkit.operators import points as pts
from trailkit.operators.simplify import simplify_tracks
from trailkit.operators.tracks import explode_points
from trailkit.plans import trajectories
from trailkit.session import work_path
from trailkit.sources import tree
from trailkit.sources.area_store import read_area, write_area_store
from trailkit.sources.tables import read_table, read_trips, stored


def tree_tables(spark: SparkSession, data_dir: str) -> tree.TreeTables:
    return tree.TreeTables(
        read_table(spark, data_dir, "tree_files"),
        read_table(spark, data_dir, "track_lines"),
        read_table(spark, data_dir, "label_lines"),
    )


def read_plt_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the tree's point files, one per readable fix line."""
    t = tree_tables(spark, data_dir)
    return tree.read_plt_tree(t.tree_files, t.track_lines)


def read_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label intervals of the tree's labels files, in file order."""
    t = tree_tables(spark, data_dir)
    return tree.read_label_files(t.tree_files, t.label_lines)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label id and name of every distinct mode text in the labels files."""
    return tree.encode_labels(read_label_files(spark, data_dir))


def load_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled point table of the whole tree."""
    return trajectories.load_trajectories(tree_tables(spark, data_dir))


def taxi_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi folders found and taxis loaded with points."""
    t = tree_tables(spark, data_dir)
    return trajectories.taxi_load_report(t, tree.read_plt_tree(t.tree_files, t.track_lines))


def track_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi: point-file count, labels size and the first three point files."""
    t = tree_tables(spark, data_dir)
    return tree.track_file_audit(t.tree_files, t.track_lines)


def points_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled point table as a sorted Parquet snapshot and reload it."""
    path = work_path(spark, "points_snapshot")
    trajectories.write_points_snapshot(load_trajectories(spark, data_dir), path)
    return trajectories.read_points_snapshot(spark, path)


def area_store(
    spark: SparkSession, data_dir: str, lat: tuple[float, float] = (41.153, 41.163), lon: tuple[float, float] = (-8.634, -8.624)
) -> DataFrame:
    """Store all labelled points by place, replacing an earlier store, and return those of one area from it."""
    points, path = load_trajectories(spark, data_dir), work_path(spark, "area_store")
    write_area_store(points, path)
    return read_area(spark, path, points.schema, lat, lon)


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One light line per taxi and day, within 50 metres of all its points."""
    return simplify_tracks(read_plt_tree(spark, data_dir))


def trajectory_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.trajectory_extent(load_trajectories(spark, data_dir))


def points_per_taxi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.points_per_taxi_stats(load_trajectories(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.label_distribution(load_trajectories(spark, data_dir))


def labelled_taxi_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.labelled_taxi_count(load_trajectories(spark, data_dir))


def hourly_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.hourly_label_counts(load_trajectories(spark, data_dir))


def hourly_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.hourly_label_share(load_trajectories(spark, data_dir))


def point_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """All labelled points of the tree, counted per small map cell."""
    return pts.point_density_map(load_trajectories(spark, data_dir))


def first_days_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points of each taxi's first five days.

    Lines are parsed once and stored; only the points of those days are labelled.
    """
    t = tree_tables(spark, data_dir)
    points = stored(tree.read_plt_tree(t.tree_files, t.track_lines), "parsed-points")
    return trajectories.label_tree_points(pts.first_days_tracks(points), t)


def top_taxis_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.top_taxis_by_points(load_trajectories(spark, data_dir))


def first_taxi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.first_taxi_ids(load_trajectories(spark, data_dir))


def taxi_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return pts.taxi_track(load_trajectories(spark, data_dir))


def sample_points(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    return pts.sample_points(load_trajectories(spark, data_dir), n=n, seed=seed)


def union_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the file tree and of the trip table, stacked."""
    return pts.union_tracks(read_plt_tree(spark, data_dir), explode_points(read_trips(spark, data_dir)))


def export_trajectory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as a trajectory tree under the work folder; returns the lines read back."""
    from trailkit.sources.tree_export import tree_lines, write_tree

    # A new root for each export, so that no file of an earlier one is left in the tree.
    root = work_path(spark, "trajectory_tree", uuid.uuid4().hex)
    lines = tree_lines(read_trips(spark, data_dir))
    # checkpoint() runs the write exactly once and keeps the written lines.
    return write_tree(lines, root).checkpoint()
