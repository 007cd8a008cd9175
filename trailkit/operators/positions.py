"""Where taxis are between their fixes: positions at full minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.functions.timefmt import SAMPLE_PERIOD_S


def fleet_positions(trips: DataFrame, every_s: int = 60) -> DataFrame:
    """One row per taxi and full minute at which it has a trip under way.

    ``trips`` has ``TAXI_ID, TIMESTAMP, src_order`` and ``fixes``, one every 15
    seconds. A position between two fixes is taken in proportion to time. Of
    several trips under way, the one that started last counts, ties by the
    largest ``src_order``. A trip without a full minute has no rows.
    """
    first = F.ceil(F.col("TIMESTAMP") / every_s)
    last = F.floor((F.col("TIMESTAMP") + (F.size("fixes") - 1) * SAMPLE_PERIOD_S) / every_s)
    ticks = F.when(first <= last, F.sequence(first, last))
    minutes = trips.select("*", F.explode(ticks).alias("_tick")).withColumn("minute", F.col("_tick") * every_s)
    passed = F.col("minute") - F.col("TIMESTAMP")
    at, part = F.floor(passed / SAMPLE_PERIOD_S).cast("int"), (passed % SAMPLE_PERIOD_S) / SAMPLE_PERIOD_S

    def place(i: int) -> Column:
        here = F.get(F.get("fixes", at), i)
        ahead = F.get(F.get("fixes", at + 1), i)
        return F.when(part == 0, here).otherwise(here + (ahead - here) * part)

    best = F.max(F.struct("TIMESTAMP", "src_order", place(0).alias("lon"), place(1).alias("lat")))
    return (
        minutes.groupBy("TAXI_ID", "minute")
        .agg(F.count(F.lit(1)).alias("trips"), best.alias("_best"))
        .select("TAXI_ID", "minute", "trips", "_best.src_order", "_best.lon", "_best.lat")
    )
