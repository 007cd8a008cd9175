"""Jobs profiling raw trips: verdict counts and summaries, length statistics and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.operators import quality, tracks
from trailkit.sources.tables import read_trips


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.trip_lengths(read_trips(spark, data_dir))


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per missing-data flag and verdict reason, all 12 cells."""
    return quality.validation_counts(read_trips(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict totals and shares overall and per missing-data flag."""
    return quality.validation_summary(read_trips(spark, data_dir))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of trip lengths."""
    return quality.length_stats(_lengths(spark, data_dir))


def bounds_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the 8-480 point bounds cut and keep."""
    return quality.bounds_impact(_lengths(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips kept under four candidate length bounds."""
    return quality.threshold_sweep(_lengths(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histograms: all lengths in 100 bins, lengths up to 200 in 50 bins."""
    return quality.length_histogram(_lengths(spark, data_dir))


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram in 50 bins scaled to unit area."""
    return quality.length_density(_lengths(spark, data_dir))


def length_tail_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of lengths above their 95th percentile."""
    return quality.length_tail_histogram(_lengths(spark, data_dir))


def length_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of lengths on 100 grid points."""
    return quality.length_kde(_lengths(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate length quantiles from a streaming sketch."""
    return quality.approx_length_quantiles(_lengths(spark, data_dir))


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct taxis and trip ids of raw trips, exact row count."""
    return quality.approx_fleet_counts(read_trips(spark, data_dir))


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole raw-trip profile as one tidy table ``section, item, value``.

    Sections: verdict counts, length statistics, bounds impact, threshold
    sweep, histogram, density and duplicate audit. Tracks are parsed once:
    the verdict-and-length table is stored under the work folder and every
    section reads it.
    """
    from trailkit.operators import audit
    from trailkit.operators.tracks import classify_trips
    from trailkit.session import work_path

    raw = read_trips(spark, data_dir)
    path = work_path(spark, "quality_profile_verdicts")
    classify_trips(raw).select(
        "src_order", "MISSING_DATA", "reason", "point_count"
    ).write.mode("overwrite").parquet(path)
    verdicts = spark.read.parquet(path)
    clear = F.coalesce(~F.col("MISSING_DATA"), F.lit(False))
    lengths = verdicts.filter(clear & (F.col("point_count") >= 1)).select(
        F.col("point_count").alias("num_points")
    )
    flag = F.coalesce(F.col("MISSING_DATA"), F.lit(True))

    def tidy(df: DataFrame, section: str, item: F.Column) -> DataFrame:
        value = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), value.alias("value"))

    counts = verdicts.groupBy(flag.alias("missing_data"), "reason").agg(F.count(F.lit(1)).alias("trips"))
    parts = [
        tidy(counts, "verdicts", F.concat_ws("/", F.col("missing_data").cast("string"), F.col("reason"))),
        tidy(quality.length_stats(lengths), "length_stats", F.lit("all")),
        tidy(quality.bounds_impact(lengths), "bounds_impact", F.lit("8-480")),
        tidy(quality.threshold_sweep(lengths), "threshold_sweep", F.concat_ws("-", "lower", "upper")),
        tidy(quality.length_histogram(lengths), "histogram", F.concat_ws("/", "preset", "bin")),
        tidy(quality.length_density(lengths), "density", F.col("bin")),
        tidy(audit.trip_id_audit(raw), "duplicates", F.lit("trip_ids")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
