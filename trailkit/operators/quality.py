"""Track-quality profile of raw trips: verdict counts, length statistics, histograms, density.

Length statistics work on a frequency table ``(value, count)`` of the
lengths. Its size is bounded by the number of distinct lengths (at most the
longest track), not by the number of trips, so exact percentiles, histograms
and the kernel density stay cheap at any scale: the only pass over the trips
is one map-side-combined ``groupBy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.functions import polyline as pl
from trailkit.operators.tracks import classify_trips

SUMMARY_QUANTILES = [0.25, 0.5, 0.75, 0.95, 0.99]
SWEEP_PAIRS = [(5, 360), (8, 480), (10, 400), (8, 200)]
METRICS = ["total", "valid", "invalid", "empty", "too_short", "too_long", "out_of_bounds", "malformed"]
HEADINGS = {
    "empty": "length",
    "too_short": "length",
    "too_long": "length",
    "out_of_bounds": "geographic",
    "malformed": "data_quality",
}


def _literal_rows(df: DataFrame, rows: Sequence[Sequence], names: Sequence[str]) -> DataFrame:
    """A small fixed table built inside the plan (no driver-side data)."""
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(r, names)]) for r in rows]
    return df.sparkSession.range(1).select(F.inline(F.array(*structs)))


# Verdict counts -------------------------------------------------------------


def validation_counts(trips: DataFrame, min_points: int = pl.MIN_POINTS, max_points: int = pl.MAX_POINTS) -> DataFrame:
    """Trips per missing-data flag (null counts as true) and verdict reason; all 12 cells."""
    flag = F.coalesce(F.col("MISSING_DATA"), F.lit(True))
    counts = (
        classify_trips(trips.select("MISSING_DATA", "POLYLINE"), min_points, max_points)
        .groupBy(flag.alias("missing_data"), "reason")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    grid = _literal_rows(trips, [(m, r) for m in (True, False) for r in pl.REASONS], ["missing_data", "reason"])
    return grid.join(counts, ["missing_data", "reason"], "left").select(
        "missing_data", "reason", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )


def validation_summary(trips: DataFrame) -> DataFrame:
    """Per scope (all, missing, present) and metric: trips and share of all trips, with a heading.

    One aggregate over the twelve verdict cells computes all 24 figures.
    """
    cells = validation_counts(trips)

    def cell_sum(scope: str, metric: str) -> Column:
        cond = F.lit(True)
        if scope != "all":
            cond = cond & (F.col("missing_data") == F.lit(scope == "missing"))
        if metric == "valid":
            cond = cond & (F.col("reason") == "valid")
        elif metric == "invalid":
            cond = cond & (F.col("reason") != "valid")
        elif metric != "total":
            cond = cond & (F.col("reason") == metric)
        return F.sum(F.when(cond, F.col("trips")).otherwise(0)).cast("long")

    pairs = [(s, m) for s in ("all", "missing", "present") for m in METRICS]
    agg = cells.agg(
        F.sum("trips").alias("_all"),
        *[cell_sum(s, m).alias(f"{s}__{m}") for s, m in pairs],
    )
    rows = F.array(*[
        F.struct(
            F.lit(s).alias("scope"),
            F.lit(m).alias("metric"),
            F.lit(HEADINGS.get(m, "overall")).alias("heading"),
            F.col(f"{s}__{m}").alias("trips"),
        )
        for s, m in pairs
    ])
    return agg.select("_all", F.inline(rows)).select(
        "scope",
        "metric",
        "heading",
        "trips",
        F.try_divide(F.col("trips") * 100.0, F.nullif(F.col("_all"), F.lit(0))).alias("pct"),
    )


# Length statistics ----------------------------------------------------------


def length_frequencies(lengths: DataFrame, col: str = "num_points") -> DataFrame:
    """Frequency table ``(v, c)`` of a numeric column."""
    return lengths.groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))


def _exact_moments(freq: DataFrame) -> list[Column]:
    n = F.sum("c")
    s1 = F.sum(F.col("v").cast("decimal(38,6)") * F.col("c"))
    s2 = F.sum(F.col("v").cast("decimal(38,6)") * F.col("v") * F.col("c"))
    var = F.try_divide((n * s2 - s1 * s1).cast("double"), (n * (n - 1)).cast("double"))
    return [
        n.cast("long").alias("n"),
        (s1.cast("double") / n).alias("mean"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std"),
    ]


def summary_from_frequencies(freq: DataFrame, quantiles: Sequence[float] = SUMMARY_QUANTILES) -> DataFrame:
    """n, mean, sample std, min, max and exact linear-interpolated quantiles ``q_<i>``."""
    pct = F.percentile(F.col("v"), F.array(*[F.lit(q) for q in quantiles]), F.col("c"))
    agg = freq.agg(*_exact_moments(freq), F.min("v").alias("min"), F.max("v").alias("max"), pct.alias("_q"))
    return agg.select(
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        "mean",
        "std",
        "min",
        "max",
        *[F.get("_q", i).alias(f"q_{i}") for i in range(len(quantiles))],
    )


def length_stats(lengths: DataFrame) -> DataFrame:
    """n, mean, sample std, min, quartiles, p95, p99, max and mean / median in minutes."""
    s = summary_from_frequencies(length_frequencies(lengths))
    return s.select(
        "n", "mean", "std", "min",
        F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"),
        F.col("q_3").alias("p95"), F.col("q_4").alias("p99"), "max",
        (F.col("mean") * 15 / 60).alias("mean_minutes"),
        (F.col("q_1") * 15 / 60).alias("median_minutes"),
    )


def bounds_impact(lengths: DataFrame, lower: int = pl.MIN_POINTS, upper: int = pl.MAX_POINTS) -> DataFrame:
    """Lengths below, above and within ``[lower, upper]`` with shares, and p99 for context."""
    freq = length_frequencies(lengths)
    n = F.sum("c")
    below = F.sum(F.when(F.col("v") < lower, F.col("c")).otherwise(0))
    above = F.sum(F.when(F.col("v") > upper, F.col("c")).otherwise(0))
    within = F.sum(F.when(F.col("v").between(lower, upper), F.col("c")).otherwise(0))
    agg = freq.agg(
        n.alias("_n"), below.alias("below"), above.alias("above"), within.alias("within"),
        F.percentile(F.col("v"), F.lit(0.99), F.col("c")).alias("p99"),
    )
    def share(c: str) -> Column:
        return F.try_divide(F.col(c) * 100.0, F.nullif(F.col("_n"), F.lit(0)))

    return agg.select(
        F.coalesce(F.col("below"), F.lit(0)).cast("long").alias("below"), share("below").alias("below_pct"),
        F.coalesce(F.col("above"), F.lit(0)).cast("long").alias("above"), share("above").alias("above_pct"),
        F.coalesce(F.col("within"), F.lit(0)).cast("long").alias("within"), share("within").alias("within_pct"),
        "p99",
    )


def threshold_sweep(lengths: DataFrame, pairs: Sequence[tuple[int, int]] = tuple(SWEEP_PAIRS)) -> DataFrame:
    """For each candidate ``(lower, upper)``: trips kept, share kept and the minute range allowed."""
    freq = length_frequencies(lengths)
    kept = [
        F.sum(F.when(F.col("v").between(lo, hi), F.col("c")).otherwise(0)).alias(f"k{i}")
        for i, (lo, hi) in enumerate(pairs)
    ]
    agg = freq.agg(F.sum("c").alias("_n"), *kept)
    rows = F.array(*[
        F.struct(F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), F.col(f"k{i}").alias("kept"))
        for i, (lo, hi) in enumerate(pairs)
    ])
    return agg.select("_n", F.inline(rows)).select(
        "lower", "upper",
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
        F.try_divide(F.col("kept") * 100.0, F.nullif(F.col("_n"), F.lit(0))).alias("pct"),
        (F.col("lower") * 15 / 60.0).alias("min_minutes"),
        (F.col("upper") * 15 / 60.0).alias("max_minutes"),
    )


def histogram_from_frequencies(freq: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram of a frequency table: ``bin, bin_lo, bin_hi, count, n``.

    Bins run from the smallest to the largest value; bin i covers
    ``[lo + i w, lo + (i + 1) w)`` and the last also its upper end. With one
    distinct value the range is value - 0.5 to value + 0.5. No rows for an
    empty table.
    """
    rng = freq.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0"), F.sum("c").alias("n"))
    rng = rng.filter(F.col("n") > 0).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
        "n",
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    def edge(i: Column) -> Column:
        return F.col("_lo") + i * F.col("_w")

    raw_idx = F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int")
    idx0 = F.least(F.greatest(raw_idx, F.lit(0)), F.lit(bins - 1))
    binned = freq.crossJoin(rng).withColumn("_i", idx0)
    binned = binned.withColumn(
        "_i",
        F.when((F.col("v") < edge(F.col("_i"))) & (F.col("_i") > 0), F.col("_i") - 1)
        .when((F.col("v") >= edge(F.col("_i") + 1)) & (F.col("_i") < bins - 1), F.col("_i") + 1)
        .otherwise(F.col("_i")),
    )
    counts = binned.groupBy("_i").agg(F.sum("c").alias("_count"))
    grid = rng.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, grid["bin"] == counts["_i"], "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("bin_lo"),
        edge(F.col("bin") + 1).alias("bin_hi"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("count"),
        F.col("n").cast("long").alias("n"),
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Two presets: ``all`` lengths in 100 bins and ``upto200`` (lengths <= 200) in 50 bins."""
    freq = length_frequencies(lengths)
    all_bins = histogram_from_frequencies(freq, 100).withColumn("preset", F.lit("all"))
    # A filter on the length alone would move below the count, and every track would be parsed again.
    short = freq.filter(F.when(F.col("v") <= 200, F.col("c")).isNotNull())
    short = histogram_from_frequencies(short, 50).withColumn("preset", F.lit("upto200"))
    return all_bins.unionByName(short).select("preset", "bin", "bin_lo", "bin_hi", "count")


def length_density(lengths: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram scaled to unit area: ``count / (N * width)``."""
    h = histogram_from_frequencies(length_frequencies(lengths), bins)
    return h.select(
        "bin", "bin_lo", "bin_hi", "count",
        (F.col("count") / (F.col("n") * (F.col("bin_hi") - F.col("bin_lo")))).alias("density"),
    )


def length_tail_histogram(lengths: DataFrame, q: float = 0.95, bins: int = 30) -> DataFrame:
    """Histogram of the lengths strictly above their ``q`` quantile."""
    freq = length_frequencies(lengths)
    cut = freq.agg(F.percentile(F.col("v"), F.lit(q), F.col("c")).alias("_cut"))
    tail = freq.crossJoin(cut).filter(F.col("v") > F.col("_cut")).select("v", "c")
    return histogram_from_frequencies(tail, bins).select("bin", "bin_lo", "bin_hi", "count")


def length_kde(lengths: DataFrame, grid: int = 100) -> DataFrame:
    """Gaussian kernel density on ``grid`` evenly spaced points from min to max.

    Bandwidth ``h = s * N^(-1/5)`` (Scott's rule, s the sample standard
    deviation). Each distinct length contributes once, weighted by its
    count; density is null when s is 0 or N < 2.
    """
    freq = length_frequencies(lengths)
    stats = freq.agg(*_exact_moments(freq), F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.filter(F.col("n") > 0).withColumn("h", F.col("std") * F.pow(F.col("n"), -0.2))
    step = (F.col("hi") - F.col("lo")) / (grid - 1)
    # stats has exactly one row; every distinct value meets every grid point.
    per_value = freq.crossJoin(stats).select("*", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("j"))
    terms = per_value.withColumn("x", F.col("lo") + F.col("j") * step).select(
        "j", "x", "n", "h",
        F.when(
            F.col("h") > 0, F.col("c") * F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("h"), 2) / 2)
        ).alias("_k"),
    )
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return terms.groupBy("j", "x", "n", "h").agg(F.sum("_k").alias("_s")).select(
        F.col("j").cast("int"),
        "x",
        F.when((F.col("h") > 0) & (F.col("n") >= 2), F.col("_s") / norm).alias("density"),
    )


def approx_length_quantiles(
    lengths: DataFrame, quantiles: Sequence[float] = SUMMARY_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error about 1/accuracy of N)."""
    qs = F.percentile_approx(F.col("num_points").cast("double"), F.array(*[F.lit(q) for q in quantiles]), accuracy)
    agg = lengths.agg(qs.alias("_v"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_v").alias("value"))
    return agg.select(F.inline(rows)).select("q", "value")


def approx_fleet_counts(trips: DataFrame, lg_k: int = 16) -> DataFrame:
    """HLL sketch estimates of distinct taxis and trip ids, and the exact row count.

    ``lg_k = 16`` gives a relative standard error of about 0.4 %, so the 2 %
    target is five standard errors away; small cardinalities are counted
    exactly by the sketch. Sketches merge map-side, so the cost is one pass.
    """
    return trips.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("TAXI_ID", lg_k)).alias("taxis"),
        F.hll_sketch_estimate(F.hll_sketch_agg("TRIP_ID", lg_k)).alias("trips"),
        F.count(F.lit(1)).alias("rows"),
    )
