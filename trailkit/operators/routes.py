"""Frequent routes: runs of map zones that many trips share, wherever they began or ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.functions.geo import cell
from trailkit.operators.once import with_once


def zone_path(fixes: Column) -> Column:
    """Zones of 0.01 degree along a track, as ``lat,lon`` numbers, repeats in a row included."""
    return F.transform(fixes, lambda f: F.concat_ws(",", cell(F.get(f, 1), 2), cell(F.get(f, 0), 2)))


def _runs(zones: Column) -> Column:
    """All unbroken runs of two or more zones, as text."""
    size = F.size(zones)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda start: F.transform(
                F.sequence(F.lit(2), size - start + 1), lambda n: F.array_join(F.slice(zones, start, n), " ")
            ),
        )
    )


def frequent_routes(trips: DataFrame, least: int) -> DataFrame:
    """Every route of two or more zones found in at least ``least`` trips, with its trips and taxis.

    ``trips`` has ``src_order`` (unique), ``TAXI_ID`` and ``fixes``. A part of a
    frequent route is frequent too, so paths are first cut where two zones in a row
    are rare; only what is left is searched for longer runs.
    """
    paths = with_once(trips.select("src_order", "TAXI_ID", zone_path(F.col("fixes")).alias("_all")), _zones=F.col("_all"))
    path = F.filter("_zones", lambda zone, i: (i == 0) | (zone != F.get("_zones", i - 1)))
    paths = with_once(paths.select("src_order", "TAXI_ID", "_zones"), _path=path).where(F.size("_path") >= 2)
    steps = F.transform(
        F.sequence(F.lit(0), F.size("_path") - 2),
        lambda i: F.struct(i.alias("pos"), F.get("_path", i).alias("a"), F.get("_path", i + 1).alias("b")),
    )
    steps = paths.select("src_order", "TAXI_ID", F.inline(steps))
    common = steps.groupBy("a", "b", "src_order").agg(F.lit(1).alias("_one")).groupBy("a", "b").count()
    common = common.where(F.col("count") >= least).select("a", "b")

    of_trip = Window.partitionBy("src_order").orderBy("pos")
    pieces = (
        steps.join(common, ["a", "b"])
        .withColumn("_piece", F.col("pos") - F.row_number().over(of_trip))
        .groupBy("src_order", "TAXI_ID", "_piece")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "a", "b"))).alias("_s"))
        .select("src_order", "TAXI_ID", F.concat(F.array(F.get("_s", 0)["a"]), F.transform("_s", lambda s: s["b"])).alias("_zones"))
        .groupBy("src_order", "TAXI_ID")
        .agg(F.collect_list("_zones").alias("_pieces"))
    )
    # A route counts once per trip, however often the trip follows it.
    routes = pieces.select("TAXI_ID", F.explode(F.array_distinct(F.flatten(F.transform("_pieces", _runs)))).alias("route"))
    per_taxi = routes.groupBy("route", "TAXI_ID").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_taxi.groupBy("route")
        .agg(F.sum("_n").alias("trips"), F.count("TAXI_ID").alias("taxis"))
        .where(F.col("trips") >= least)
        .select("route", F.size(F.split("route", " ")).alias("zones"), "trips", "taxis")
    )
