"""Fleet activity over the trip table: counts, bands, top taxis, call types and distances.

Inputs are trip-table frames (clean trips with ``num_points`` and durations).
Every aggregate here combines map-side, so a taxi or call type holding a third
of the trips costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.functions.geo import cell
from trailkit.functions.timefmt import utc_hour
from trailkit.operators.ranking import global_row_number, top_k


def fleet_counts(trips: DataFrame) -> DataFrame:
    """``Taxis`` and ``Trips``: exact distinct counts of taxi ids and trip ids."""
    return trips.agg(
        F.count_distinct("TAXI_ID").alias("Taxis"), F.count_distinct("TRIP_ID").alias("Trips")
    )


def total_points(trips: DataFrame) -> DataFrame:
    """Distinct taxis, distinct trips and the total number of GPS points."""
    return trips.agg(
        F.count_distinct("TAXI_ID").alias("Taxis"),
        F.count_distinct("TRIP_ID").alias("Trips"),
        F.sum(F.col("num_points").cast("long")).alias("Points"),
    )


def avg_trips_per_taxi(trips: DataFrame) -> DataFrame:
    """Rows per distinct taxi in integer division; null for no rows."""
    return trips.agg(
        (F.count(F.lit(1)).cast("long") / F.nullif(F.count_distinct("TAXI_ID"), F.lit(0)))
        .cast("long")
        .alias("Average_Trips_Per_Taxi")
    )


def call_type_counts(trips: DataFrame) -> DataFrame:
    """``AMOUNT`` of non-null call types per call type; the null group counts 0."""
    return trips.groupBy("CALL_TYPE").agg(F.count("CALL_TYPE").alias("AMOUNT"))


def start_hour_bands(trips: DataFrame) -> DataFrame:
    """Trips by UTC start hour in four bands with both ends inclusive (6, 12, 18 count twice)."""
    h = utc_hour(F.col("TIMESTAMP"))
    return trips.agg(
        F.count_if(h.between(0, 6)).alias("Interval_00_06"),
        F.count_if(h.between(6, 12)).alias("Interval_06_12"),
        F.count_if(h.between(12, 18)).alias("Interval_12_18"),
        F.count_if(h.between(18, 24)).alias("Interval_18_24"),
    )


def top_taxis_by_trips(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` taxis with most trips having at least one point; ties by ascending id."""
    counts = (
        trips.filter(F.col("num_points") >= 1)
        .groupBy("TAXI_ID")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    ranked = top_k(counts, [F.col("trip_count").desc(), F.col("TAXI_ID").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "TAXI_ID", "trip_count")


def top_taxis_by_hours(trips: DataFrame, k: int | None = 20) -> DataFrame:
    """Taxis by hours driven (exact integer seconds summed first); all taxis when ``k`` is None."""
    secs = trips.groupBy("TAXI_ID").agg(F.sum("trip_duration_s").alias("_secs"))
    order = [F.col("_secs").desc(), F.col("TAXI_ID").asc()]
    ranked = top_k(secs, order, k) if k is not None else global_row_number(secs, order)
    return ranked.select(
        F.col("rank").cast("int"), "TAXI_ID", (F.col("_secs") / 3600.0).alias("Total_hours")
    )


def top_call_type_per_taxi(trips: DataFrame) -> DataFrame:
    """Each taxi's most used call type; ties to the smallest text, null loses every tie."""
    per_type = trips.groupBy("TAXI_ID", "CALL_TYPE").agg(F.count(F.lit(1)).alias("_n"))
    best = per_type.groupBy("TAXI_ID").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("CALL_TYPE").isNull().alias("isnull"), F.col("CALL_TYPE").alias("ct"))).alias("_best"),
        F.sum("_n").alias("all_trips"),
    )
    return best.select(
        "TAXI_ID",
        F.col("_best.ct").alias("CALL_TYPE"),
        (-F.col("_best.neg")).alias("trips"),
        "all_trips",
    )


def call_type_profile(trips: DataFrame) -> DataFrame:
    """Per call type: trips, mean duration, mean ``distance_m`` and disjoint start-hour shares."""
    band = F.floor(utc_hour(F.col("TIMESTAMP")) / 6)
    t = trips.select("CALL_TYPE", "trip_duration_s", "distance_m", band.alias("_band"))
    n = F.count(F.lit(1))
    return t.groupBy("CALL_TYPE").agg(
        n.alias("trips"),
        F.avg("trip_duration_s").alias("mean_duration_s"),
        F.avg("distance_m").alias("mean_distance_m"),
        *[(100.0 * F.count_if(F.col("_band") == b) / n).alias(name)
          for b, name in enumerate(["share_00_06", "share_06_12", "share_12_18", "share_18_24"])],
    )


def taxi_distance(trips: DataFrame) -> DataFrame:
    """Per taxi: trips, hours driven and kilometres, from each trip's ``distance_m``."""
    return trips.groupBy("TAXI_ID").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("trip_duration_s") / 3600.0).alias("Total_hours"),
        (F.sum("distance_m") / 1000.0).alias("total_km"),
    )


def trips_within(trips: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Trips whose closest fix to a point, ``min_distance_m``, lies within ``radius_m``."""
    near = trips.select("src_order", "TRIP_ID", "TAXI_ID", "min_distance_m")
    return near.filter(F.col("min_distance_m") <= radius_m)


def trip_flows(trips: DataFrame) -> DataFrame:
    """Trips, taxis and median duration for every pair of start and end zone.

    ``trips`` has the first and last fix, ``[lon, lat, ...]``, as ``first_fix`` and
    ``last_fix``. Zones are squares of 0.01 degree, named by the coordinates times
    100, rounded down. Durations are multiples of 15 seconds, so the exact median keeps few values a pair.
    """
    return trips.groupBy(
        cell(F.get("first_fix", 1), 2).alias("from_lat"),
        cell(F.get("first_fix", 0), 2).alias("from_lon"),
        cell(F.get("last_fix", 1), 2).alias("to_lat"),
        cell(F.get("last_fix", 0), 2).alias("to_lon"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("TAXI_ID").alias("taxis"),
        F.percentile("TRIP_DURATION", F.lit(0.5)).alias("median_duration_s"),
    )
