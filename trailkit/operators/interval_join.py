"""Label points by the time intervals of their taxi.

For each point, the candidates are the intervals of the same taxi with
``start <= time <= end``; the one with the largest ``label_order`` wins (the
last line of a labels file, the latest trip in file order), whatever its
start or label. No candidate gives label 0, ``unknown``.

Between two neighbouring starts or ends of a taxi's intervals the winner stays
the same. So only these moments are looked up, and every point takes the label
of the last moment before it. Points and moments are sorted by taxi and day; a
day's first second counts as a moment too where an interval goes on from the day
before, so no task needs a whole busy taxi.

Pairing moments with intervals would grow with the square of a taxi's overlaps.
Instead every interval is cut into aligned time blocks: as many as fit of the
largest size, then smaller ones towards its ends, down to single seconds. Of all
intervals that use a block, only the winner is kept. A time lies in one block of
each size, so a moment meets at most one row per size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailkit.functions.labels import name_of_label
from trailkit.functions.timefmt import ntz_to_seconds

#: Each block size is this many times the one before; the smallest is a second.
FANOUT = 64
#: With a fan-out of 64, the largest block lasts 34 years.
LEVELS = 6
DAY = 86400


def _whole_blocks(level: int, fanout: int) -> tuple[Column, Column]:
    """First and last block of a level that lies inside the interval; none if first > last."""
    size = fanout**level
    return F.ceil(F.col("_s") / size), F.floor((F.col("_e") + 1) / size) - 1


def _run(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _blocks_of_level(level: int, fanout: int) -> Column:
    """Blocks of one size that the interval needs: its whole ones outside any larger block it needs."""
    first, last = _whole_blocks(level, fanout)
    if level == LEVELS - 1:
        return _run(first, last)
    above_first, above_last = _whole_blocks(level + 1, fanout)
    ends = F.concat(_run(first, above_first * fanout - 1), _run((above_last + 1) * fanout, last))
    return F.when(above_first <= above_last, ends).otherwise(_run(first, last))


def _named(level: int, blocks: Column) -> Column:
    return F.transform(blocks, lambda b: F.struct(F.lit(level).alias("_level"), b.alias("_block")))


def _spread(rows: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """``rows`` dealt to ``partitions`` tasks by their keys, if the session's shuffles have fewer."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200")
    return rows.repartition(partitions, *keys) if partitions > usual else rows


def interval_blocks(intervals: DataFrame, taxi_col: str = "taxi", fanout: int = FANOUT, partitions: int = 0) -> DataFrame:
    """``_taxi, _level, _block`` with the order and label of the interval that wins there.

    One row per taxi, level and block. Reversed intervals match nothing and are dropped.
    """
    seconds = _in_seconds(intervals, taxi_col)
    blocks = F.flatten(F.array(*[_named(level, _blocks_of_level(level, fanout)) for level in range(LEVELS)]))
    keys = ["_taxi", "_level", "_block"]
    return (
        _spread(seconds.select("_taxi", "label_order", "label", F.inline(blocks)), partitions, *keys)
        .groupBy(*keys)
        .agg(F.max("label_order").alias("_order"), F.max_by("label", "label_order").alias("_label"))
    )


def _in_seconds(intervals: DataFrame, taxi_col: str) -> DataFrame:
    return intervals.where(F.col(taxi_col).isNotNull() & (F.col("start_time") <= F.col("end_time"))).select(
        F.col(taxi_col).alias("_taxi"),
        ntz_to_seconds(F.col("start_time")).alias("_s"),
        ntz_to_seconds(F.col("end_time")).alias("_e"),
        "label_order",
        "label",
    )


def label_changes(intervals: DataFrame, taxi_col: str = "taxi", fanout: int = FANOUT, partitions: int = 0) -> DataFrame:
    """``_taxi, _second, _label``: the winning label from each second on at which it can change."""
    days = F.sequence(F.floor(F.col("_s") / DAY) + 1, F.floor(F.col("_e") / DAY))
    days = F.when(F.floor(F.col("_e") / DAY) > F.floor(F.col("_s") / DAY), days).otherwise(F.array().cast("array<bigint>"))
    moments = F.concat(F.array(F.col("_s"), F.col("_e") + 1), F.transform(days, lambda d: d * DAY))
    levels = F.array(*[F.struct(F.lit(i).alias("_level"), F.lit(fanout**i).alias("_size")) for i in range(LEVELS)])
    lookups = (
        _in_seconds(intervals, taxi_col)
        .select("_taxi", F.explode(moments).alias("_second"))
        .distinct()
        .select("_taxi", "_second", F.inline(levels))
        .withColumn("_block", F.floor(F.col("_second") / F.col("_size")))
    )
    # An interval has many blocks, which Spark's size estimate does not know; without the hint it would broadcast them all.
    blocks = interval_blocks(intervals, taxi_col, fanout, partitions).hint("merge")
    met = lookups.join(blocks, ["_taxi", "_level", "_block"], "left")
    return met.groupBy("_taxi", "_second").agg(F.coalesce(F.max_by("_label", "_order"), F.lit(0)).alias("_label"))


def label_points(
    points: DataFrame,
    intervals: DataFrame,
    taxi_col: str = "taxi",
    time_col: str = "time",
    fanout: int = FANOUT,
    partitions: int = 0,
) -> DataFrame:
    """Add ``label`` and ``label_name`` to every point; one output row per input row.

    ``points`` needs ``taxi_col`` and ``time_col`` (timestamp_ntz); pass only
    columns that are needed, since all of them go through the shuffle.
    ``intervals`` needs ``taxi_col``, ``start_time``, ``end_time``, ``label`` and
    ``label_order``. A point without a taxi or a time is unknown.
    ``partitions`` raises the number of tasks that sort points and time blocks, for tables
    too large for the session's number of shuffle partitions.
    """
    changes = label_changes(intervals, taxi_col, fanout, partitions)
    rows = points.select(
        F.col(taxi_col).alias("_taxi"), ntz_to_seconds(F.col(time_col)).alias("_second"), F.struct(*points.columns).alias("_point")
    ).unionByName(changes, allowMissingColumns=True)
    rows = rows.withColumn("_day", F.floor(F.col("_second") / DAY))
    rows = _spread(rows, partitions, "_taxi", "_day")
    # A change at the very second of a point comes before it.
    until = (
        Window.partitionBy("_taxi", "_day")
        .orderBy("_second", F.col("_point").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    labelled = rows.withColumn("label", F.coalesce(F.last("_label", ignorenulls=True).over(until), F.lit(0)))
    return labelled.where(F.col("_point").isNotNull()).select("_point.*", "label", name_of_label(F.col("label")).alias("label_name"))
