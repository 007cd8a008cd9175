"""Rolling fleet activity from one small stored summary per day.

A summary holds the day's number of trips, sketches of its taxis and callers, and
how many trips have each length. Summaries merge, so any range of days is answered
from them alone. A day is summarised anew only if its trips changed, which a
fingerprint of their small columns tells without reading a track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkit.functions.timefmt import SAMPLE_PERIOD_S
from trailkit.plans.cleaning import clean_trips
from trailkit.sources.tables import is_missing, stored

SUMMARY_SCHEMA = (
    "trips bigint, taxis binary, callers binary, lengths array<struct<points: int, trips: bigint>>, "
    "raw_trips bigint, fingerprint bigint, date date"
)
#: Sketches with 2^16 registers: a standard error of 0.4 %.
SKETCH_BITS = 16


def _summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, none before the first run."""
    return spark.createDataFrame([], SUMMARY_SCHEMA) if is_missing(spark, path) else spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def renew_summaries(raw: DataFrame, path: str) -> list:
    """Bring the summaries under ``path`` up to date with the raw trips; return the dates that were renewed.

    All copies of a trip start at the same second, so each day can be cleaned on its own.
    """
    spark = raw.sparkSession
    date = F.date_from_unix_date(F.floor(F.col("TIMESTAMP") / 86400).cast("int"))
    small = [c for c in raw.columns if c != "POLYLINE"]
    now = raw.groupBy(date.alias("date")).agg(
        F.count(F.lit(1)).alias("raw_trips"), F.bit_xor(F.xxhash64(*small)).alias("fingerprint")
    )
    known = _summaries(spark, path).select("date", F.col("raw_trips").alias("known"), F.col("fingerprint").alias("print"))
    same = F.col("raw_trips").eqNullSafe(F.col("known")) & F.col("fingerprint").eqNullSafe(F.col("print"))
    changed = stored(now.join(known, "date", "full").where(~same).select("date", "raw_trips", "fingerprint"), "changed-days")
    rows = raw.withColumn("date", date).join(changed.select("date"), "date", "left_semi").select(*raw.columns)
    clean = clean_trips(rows, rekey=False).select(
        date.alias("date"), "TAXI_ID", "ORIGIN_CALL", (F.col("TRIP_DURATION") / SAMPLE_PERIOD_S).cast("int").alias("points")
    )
    clean = stored(clean, "trips-of-changed-days")
    lengths = clean.groupBy("date", "points").agg(F.count(F.lit(1)).alias("trips"))
    lengths = lengths.groupBy("date").agg(F.array_sort(F.collect_list(F.struct("points", "trips"))).alias("lengths"))
    totals = clean.groupBy("date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg("TAXI_ID", SKETCH_BITS).alias("taxis"),
        F.hll_sketch_agg("ORIGIN_CALL", SKETCH_BITS).alias("callers"),
    )
    fresh = changed.join(totals, "date", "left").join(lengths, "date", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    columns = [f.name for f in _summaries(spark, path).schema]
    fresh.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)
    return sorted(r.date for r in changed.select("date").collect())


def rolling_activity(spark: SparkSession, path: str, days: int = 28) -> DataFrame:
    """Trips, taxis, callers and median trip length of the ``days`` that end with each date, from summaries alone.

    Dates run from the first to the last with a trip. Taxis and callers are
    estimates; the median is the lower of the two middle lengths.
    """
    daily = _summaries(spark, path).where("trips > 0")
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    dates = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"), "last")
    within = F.explode(F.sequence("date", F.date_add("date", days - 1))).alias("day")
    totals = (
        daily.select(within, "trips", "taxis", "callers")
        .groupBy("day")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("taxis")).alias("taxis"),
            F.hll_sketch_estimate(F.hll_union_agg("callers")).alias("callers"),
        )
    )
    by_length = daily.select(within, "lengths").select("day", F.inline("lengths")).groupBy("day", "points").agg(F.sum("trips").alias("n"))
    of_day = Window.partitionBy("day")
    upto = F.sum("n").over(of_day.orderBy("points"))
    medians = (
        by_length.select("day", "points", upto.alias("upto"), F.sum("n").over(of_day).alias("all"))
        .where(F.col("upto") * 2 >= F.col("all"))
        .groupBy("day")
        .agg(F.min("points").alias("median_points"))
    )
    filled = dates.join(totals, F.col("date") == totals["day"], "left").drop("day").join(medians, F.col("date") == medians["day"], "left")
    return filled.select("date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("trips", "taxis", "callers")), "median_points")
