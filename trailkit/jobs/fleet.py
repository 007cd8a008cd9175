"""Jobs over the queryable trip table (clean trips with point counts and durations)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.functions.geo import CITY_HALL_LAT, CITY_HALL_LON, min_distance_to_m, track_length_m
from trailkit.operators import fleet
from trailkit.plans import cleaning
from trailkit.plans.fleet_report import FLEET_STATEMENTS, TRIP_TABLE
from trailkit.session import work_path
from trailkit.sources import catalog
from trailkit.sources.tables import read_trips


def trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table as a lazy plan over the raw trips."""
    return cleaning.trip_table(cleaning.clean_trips(read_trips(spark, data_dir)), verified=True)


def build_trip_table(spark: SparkSession, data_dir: str, name: str = TRIP_TABLE) -> DataFrame:
    """Build the trip table and store it as catalog table ``name``, replacing an earlier one.

    Every track is parsed again on the way in; one that does not parse fails the job.
    """
    table = cleaning.trip_table(cleaning.clean_trips(read_trips(spark, data_dir)))
    return catalog.replace_table(table, name, work_path(spark, "tables", name))


def fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxis and trip ids of the trip table."""
    return fleet.fleet_counts(trip_table(spark, data_dir))


def avg_trips_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per taxi in integer division."""
    return fleet.avg_trips_per_taxi(trip_table(spark, data_dir))


def call_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per call type."""
    return fleet.call_type_counts(trip_table(spark, data_dir))


def start_hour_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per overlapping UTC start-hour band."""
    return fleet.start_hour_bands(trip_table(spark, data_dir))


def top_taxis_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 taxis with most trips that have points."""
    return fleet.top_taxis_by_trips(trip_table(spark, data_dir))


def top_taxis_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 taxis with most hours driven."""
    return fleet.top_taxis_by_hours(trip_table(spark, data_dir))


def total_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis, trips and GPS points of the trip table."""
    return fleet.total_points(trip_table(spark, data_dir))


def top_call_type_per_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxi's most used call type."""
    return fleet.top_call_type_per_taxi(trip_table(spark, data_dir))


def _measured_trips(spark: SparkSession, data_dir: str, **measures: Callable[[Column], Column]) -> DataFrame:
    """The trip table with further columns computed from each track."""
    return cleaning.trip_table(cleaning.clean_trips(read_trips(spark, data_dir), measures=measures), verified=True)


def call_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call type: trips, mean duration and distance, start-hour shares."""
    return fleet.call_type_profile(_measured_trips(spark, data_dir, distance_m=track_length_m))


def taxi_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi: trips, hours and kilometres driven."""
    return fleet.taxi_distance(_measured_trips(spark, data_dir, distance_m=track_length_m))


def trips_near_city_hall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips passing within 100 m of the city hall."""

    def closest(track: Column) -> Column:
        return min_distance_to_m(track, CITY_HALL_LON, CITY_HALL_LAT)

    return fleet.trips_within(_measured_trips(spark, data_dir, min_distance_m=closest))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips between every two zones of the city."""
    ends = {"first_fix": lambda track: F.get(track, 0), "last_fix": lambda track: F.try_element_at(track, F.lit(-1))}
    return fleet.trip_flows(_measured_trips(spark, data_dir, **ends))


def fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine fixed fleet statements on the trip table, as one tidy table of results."""
    from trailkit.plans.fleet_report import run_fleet_report

    build_trip_table(spark, data_dir, TRIP_TABLE)
    return run_fleet_report(spark, TRIP_TABLE)


def sql_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller statements (here the nine fixed ones) run against the trip table view."""
    from trailkit.plans.fleet_report import tidy_results

    stored = build_trip_table(spark, data_dir)
    statements = [s.replace(TRIP_TABLE, "trips") for s in FLEET_STATEMENTS]
    results = catalog.sql_batch(spark, stored, statements, view="trips")
    return tidy_results(results)
