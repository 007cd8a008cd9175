"""Working shifts: a taxi's trips joined where no long break lies between them.

Trips are cut at midnight, so each day of a taxi is joined on its own and no
window holds a whole busy taxi. What is left of a day is a few stretches of work,
which are then joined across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400


def _stretches(start: Column, end: Column, order: Window, gap: int) -> tuple[Column, Column]:
    """The end of all work before a row, and whether a break of more than ``gap`` seconds precedes the row."""
    before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return before, (before.isNull() | (start - before > gap)).cast("long")


def taxi_shifts(trips: DataFrame, gap_s: int = 14_400) -> DataFrame:
    """Shifts of each taxi, numbered from 1, with trips, seconds driven and seconds idle.

    ``trips`` has ``TAXI_ID, TIMESTAMP, END_TIME`` in seconds. More than ``gap_s``
    seconds without a trip end a shift. Overlapping trips are driven once.
    """
    start, end = F.col("s"), F.col("e")
    first_day, last_day = F.floor(F.col("TIMESTAMP") / DAY), F.floor(F.col("END_TIME") / DAY)
    pieces = trips.select("TAXI_ID", "TIMESTAMP", "END_TIME", F.explode(F.sequence(first_day, last_day)).alias("day")).select(
        "TAXI_ID",
        "day",
        F.greatest("TIMESTAMP", F.col("day") * DAY).alias("s"),
        F.least("END_TIME", (F.col("day") + 1) * DAY).alias("e"),
        (F.col("day") == first_day).cast("long").alias("trips"),
    )
    in_day = Window.partitionBy("TAXI_ID", "day").orderBy("s", "e")
    before, fresh = _stretches(start, end, in_day, gap_s)
    # Of each piece, what lies after the end of all earlier ones is newly driven.
    driven = F.greatest(end - F.greatest(start, F.coalesce(before, start)), F.lit(0))
    stretches = (
        pieces.withColumns({"driven": driven, "fresh": fresh})
        .withColumn("n", F.sum("fresh").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("TAXI_ID", "day", "n")
        .agg(F.min("s").alias("s"), F.max("e").alias("e"), F.sum("trips").alias("trips"), F.sum("driven").alias("driven"))
    )
    # At most a day divided by the break, plus one, per taxi and day.
    of_taxi = Window.partitionBy("TAXI_ID").orderBy("day", "n")
    _, fresh = _stretches(start, end, of_taxi, gap_s)
    shift = F.sum("fresh").over(of_taxi.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        stretches.withColumn("fresh", fresh)
        .withColumn("shift", shift)
        .groupBy("TAXI_ID", "shift")
        .agg(
            F.min("s").alias("start_time"),
            F.max("e").alias("end_time"),
            F.sum("trips").alias("trips"),
            F.sum("driven").alias("driven_s"),
        )
        .withColumn("idle_s", F.col("end_time") - F.col("start_time") - F.col("driven_s"))
    )
