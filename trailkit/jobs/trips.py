"""Jobs over the raw trip table: validation, cleaning, duplicates and track expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.operators import audit, dedup, tracks
from trailkit.plans import cleaning
from trailkit.plans.trajectories import label_trip_points
from trailkit.session import work_path
from trailkit.sources import catalog
from trailkit.sources.tables import CLEAN_TRIPS_SCHEMA, read_trips, stored


def classify_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its track verdict: valid, or the first failed rule, and its point count."""
    return tracks.classify_trips(read_trips(spark, data_dir))


def parse_polylines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its parsed track (lenient: empty for bad text) and point count."""
    return tracks.parse_polylines(read_trips(spark, data_dir))


def drop_empty_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose track text is neither null nor exactly ``[]``."""
    return tracks.drop_empty_trips(read_trips(spark, data_dir))


def drop_empty_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and distinct taxis left after dropping empty tracks."""
    kept = tracks.drop_empty_trips(read_trips(spark, data_dir))
    return kept.agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("TAXI_ID").alias("taxis"))


def geofence_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose every fix lies in the 30 km box around the city centre."""
    return tracks.geofence_trips(read_trips(spark, data_dir))


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a valid track, whatever their missing-data flag."""
    return tracks.filter_valid_trips(read_trips(spark, data_dir))


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with point count and durations in seconds, minutes and hours."""
    return tracks.trip_durations(read_trips(spark, data_dir))


def trip_end_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with duration and end time in Unix seconds."""
    return tracks.trip_end_times(read_trips(spark, data_dir))


def trip_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point counts of trips with usable tracks and a clear missing-data flag."""
    return tracks.trip_lengths(read_trips(spark, data_dir))


def first_n_trips(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """The first ``n`` raw trips in file order."""
    return cleaning.first_n_trips(read_trips(spark, data_dir), n)


def dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with rows equal outside the track collapsed to the first in file order."""
    return dedup.dedup_trips(read_trips(spark, data_dir))


def rekey_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New ids for later rows of a repeated trip id, with clash flags."""
    trips = read_trips(spark, data_dir).select("src_order", "TRIP_ID")
    return dedup.flag_id_clashes(dedup.rekey_trip_ids(trips)).select("src_order", "TRIP_ID", "new_trip_id", "clash")


def duplicate_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated trip ids with row counts, ranked most frequent first."""
    return audit.duplicate_id_counts(read_trips(spark, data_dir))


def duplicate_id_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repeated trip id classified as identical, mixed or all_distinct."""
    return audit.duplicate_id_classes(read_trips(spark, data_dir))


def duplicate_group_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of repeated trip ids with per-id and per-payload counts."""
    return audit.duplicate_group_rows(read_trips(spark, data_dir))


def duplicate_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier payload (track included) under any id."""
    return audit.duplicate_payload_rows(read_trips(spark, data_dir))


def trip_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row duplicate summary of the trip table."""
    return audit.trip_id_audit(read_trips(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw trips and store them, replacing an earlier clean table; returns the stored rows."""
    clean = cleaning.clean_trips(read_trips(spark, data_dir))
    path = work_path(spark, "clean_trips")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.schema(CLEAN_TRIPS_SCHEMA).parquet(path)


def clean_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows kept, percentage kept and new ids equal to another output id."""
    raw = read_trips(spark, data_dir)
    clean = cleaning.clean_trips(raw)
    clashes = cleaning.id_clashes(clean).agg(F.count(F.lit(1)).alias("id_clashes"))
    return cleaning.cleaning_retention(raw, clean).crossJoin(clashes)


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning, with the percentage kept."""
    raw = read_trips(spark, data_dir)
    return cleaning.cleaning_retention(raw, cleaning.clean_trips(raw))


def explode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per GPS fix of every trip, with time and day number."""
    return tracks.explode_points(read_trips(spark, data_dir))


def trip_label_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled time interval per trip with fixes."""
    return tracks.trip_label_intervals(read_trips(spark, data_dir))


def parsed_track_store(spark: SparkSession, data_dir: str, name: str = "parsed_tracks") -> DataFrame:
    """Parse every track once and keep the trips, without the text, as table ``name``.

    Replaces the table of an earlier run; returns the stored rows.
    """
    parsed = tracks.tracks_without_text(read_trips(spark, data_dir))
    return catalog.replace_table(parsed, name, work_path(spark, "tables", name))


def label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip point labelled by the last containing interval of its taxi.

    Tracks are parsed once; points and intervals both read the parsed rows.
    """
    return label_trip_points(stored(tracks.tracks_without_text(read_trips(spark, data_dir)), "parsed-tracks"))
