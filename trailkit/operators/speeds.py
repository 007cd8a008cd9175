"""How fast taxis move, by place and hour of the day.

The exact median of a busy street must not need all its speeds in one task. Steps
are put in order within each whole metre only; how many steps each metre has then
tells in which one the middle lies, and at what position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkit.functions.geo import cell, haversine_m
from trailkit.functions.timefmt import SAMPLE_PERIOD_S, utc_hour
from trailkit.operators.once import with_once

PLACE = ["lat_cell", "lon_cell", "hour"]


def timed_steps(trips: DataFrame) -> DataFrame:
    """Every two neighbouring fixes of a trip, as ``lat_cell, lon_cell, hour, taxi, metres`` of the first one.

    ``trips`` has ``TAXI_ID, TIMESTAMP`` and ``fixes``, one every 15 seconds. Cells
    are squares of 0.001 degree. Trips with fewer than two fixes have no steps.
    """
    here, ahead = F.get("fixes", F.col("_i")), F.get("fixes", F.col("_i") + 1)
    last = F.size("fixes") - 2
    steps = trips.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("_i"))
    steps = steps.select("TAXI_ID", "TIMESTAMP", "_i", here.alias("_here"), ahead.alias("_ahead"))
    lon, lat = F.get("_here", 0), F.get("_here", 1)
    return steps.select(
        cell(lat, 3).alias("lat_cell"),
        cell(lon, 3).alias("lon_cell"),
        utc_hour(F.col("TIMESTAMP") + F.col("_i") * SAMPLE_PERIOD_S).alias("hour"),
        F.col("TAXI_ID").alias("taxi"),
        haversine_m(lon, lat, F.get("_ahead", 0), F.get("_ahead", 1)).alias("metres"),
    )


def speed_map(steps: DataFrame) -> DataFrame:
    """Steps, taxis and median speed in km/h per map cell and hour of the day.

    Standing still counts as a speed of 0; an even number of steps has the mean of
    the two middle speeds. Steps without a distance, a cell or an hour are left out.
    """
    # Cells and distances are computed once per step; the filter would compute them again.
    moved = with_once(steps, _step=F.struct(*steps.columns)).select("_step.*").dropna(subset=[*PLACE, "metres"])
    # Of a taxi's equal steps in a place one row is kept with their number, and its first row there counts the taxi.
    own = Window.partitionBy(*PLACE, "taxi").orderBy("metres")
    counts = moved.select(
        *PLACE, "taxi", "metres",
        F.row_number().over(own).alias("at"),
        F.rank().over(own).alias("first_equal"),
        F.count(F.lit(1)).over(own.rangeBetween(Window.currentRow, Window.currentRow)).alias("n"),
    )
    counts = counts.where("at = first_equal").select(
        *PLACE, F.floor("metres").alias("level"), "metres", "n", F.expr("int(taxi is not null and at = 1)").alias("new_taxi")
    ).where("level is not null")

    # The sizes of levels and the steps in them both come from these windows. Both need every column in
    # the order and no null levels, so Spark shuffles the steps once and reads that shuffle for both.
    level = Window.partitionBy(*PLACE, "level")
    ordered = level.orderBy("metres", "n", "new_taxi")
    ranked = counts.select(
        *PLACE, "level", "metres",
        (F.row_number().over(ordered) - 1).alias("at"),
        F.sum("n").over(ordered).alias("upto_in_level"),
        F.sum("n").over(level).alias("level_steps"),
        F.sum("new_taxi").over(level).alias("level_taxis"),
    )
    place = Window.partitionBy(*PLACE)
    levels = ranked.where("at = 0").select(
        *PLACE, "level", "level_steps",
        (F.sum("level_steps").over(place.orderBy("level")) - F.col("level_steps")).alias("before"),
        F.sum("level_steps").over(place).alias("steps"),
        F.sum("level_taxis").over(place).alias("taxis"),
    )

    # The middle steps are number `low` and number `high`, the same one if the count is odd.
    low, high = F.floor((F.col("steps") + 1) / 2), F.floor(F.col("steps") / 2) + 1
    middle = levels.withColumns({"low": low, "high": high}).where("before < high and before + level_steps >= low")
    upto = F.col("before") + F.col("upto_in_level")
    # The steps lie sorted by level already, so a merge join moves only the few middle levels.
    return (
        ranked.select(*PLACE, "level", "metres", "upto_in_level")
        .join(middle.drop("level_steps").hint("merge"), [*PLACE, "level"])
        .groupBy(*PLACE)
        .agg(
            F.first("steps").alias("steps"),
            F.first("taxis").alias("taxis"),
            ((F.min(F.when(upto >= F.col("low"), F.col("metres")))
              + F.min(F.when(upto >= F.col("high"), F.col("metres")))) / 2 * 3.6 / SAMPLE_PERIOD_S).alias("median_kmh"),
        )
    )
