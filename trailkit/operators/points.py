"""Analytics over labelled point tables (``taxi, time, lat, lon, alt, label, label_name, ...``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailkit.functions.geo import cell
from trailkit.functions.labels import LABEL_ORDER
from trailkit.functions.timefmt import ntz_to_seconds
from trailkit.operators.quality import summary_from_frequencies
from trailkit.operators.ranking import number_within_groups, top_k


def trajectory_extent(points: DataFrame) -> DataFrame:
    """Points, distinct taxis and the range of time, latitude and longitude."""
    return points.agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct("taxi").alias("taxis"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
    )


def points_per_taxi_stats(points: DataFrame) -> DataFrame:
    """Distribution of per-taxi point counts: taxis, mean, sample std, min, quartiles, max."""
    per_taxi = points.groupBy("taxi").agg(F.count(F.lit(1)).alias("_c"))
    freq = per_taxi.groupBy(F.col("_c").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    s = summary_from_frequencies(freq, [0.25, 0.5, 0.75])
    return s.select(
        F.col("n").alias("taxis"), "mean", "std", "min",
        F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"), "max",
    )


def label_distribution(points: DataFrame) -> DataFrame:
    """Points and percentage per label, over all points (scope ``all``) and per taxi (scope ``taxi``)."""
    per_taxi = points.groupBy("taxi", "label_name").agg(F.count(F.lit(1)).alias("points"))
    overall = per_taxi.groupBy("label_name").agg(F.sum("points").alias("points")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("long").alias("taxi"), "label_name", "points"
    )
    scoped = overall.unionByName(per_taxi.select(F.lit("taxi").alias("scope"), "taxi", "label_name", "points"))
    # Each scope holds at most one row per label, so these windows stay tiny.
    scope = Window.partitionBy("scope", "taxi")
    return scoped.select(
        "scope",
        "taxi",
        "label_name",
        F.col("points").cast("long").alias("points"),
        (100.0 * F.col("points") / F.sum("points").over(scope)).alias("pct"),
        F.row_number().over(scope.orderBy(F.col("points").desc(), F.col("label_name").asc())).alias("rank"),
    )


def labelled_taxi_count(points: DataFrame) -> DataFrame:
    """Distinct taxis with at least one point whose label is known."""
    return points.agg(F.count_distinct(F.when(F.col("label") != 0, F.col("taxi"))).alias("taxis"))


def _hour_counts(points: DataFrame) -> DataFrame:
    return points.groupBy(F.hour("time").alias("hour")).agg(
        *[F.count_if(F.col("label_name") == name).alias(name) for name in LABEL_ORDER]
    )


def hourly_label_counts(points: DataFrame) -> DataFrame:
    """Hour-of-day by label matrix of point counts; all four label columns, zeros included."""
    return _hour_counts(points).select(F.col("hour").cast("int"), *LABEL_ORDER)


def hourly_label_share(points: DataFrame) -> DataFrame:
    """Each label's percentage of its hour's points; one row per observed hour and label."""
    counts = _hour_counts(points)
    total = sum((F.col(n) for n in LABEL_ORDER[1:]), F.col(LABEL_ORDER[0]))
    cells = F.array(*[F.struct(F.lit(n).alias("label_name"), F.col(n).alias("points")) for n in LABEL_ORDER])
    return counts.select("hour", total.alias("_total"), F.inline(cells)).select(
        F.col("hour").cast("int"),
        "label_name",
        F.col("points").cast("long"),
        (100.0 * F.col("points") / F.col("_total")).alias("pct"),
    )


def point_density_map(points: DataFrame) -> DataFrame:
    """Points and taxis per label in every square of 0.001 degree that has any.

    Squares are named by the coordinates times 1000, rounded down.
    """
    return points.groupBy(
        cell(F.col("lat"), 3).alias("lat_cell"), cell(F.col("lon"), 3).alias("lon_cell"), "label_name"
    ).agg(F.count(F.lit(1)).alias("points"), F.count_distinct("taxi").alias("taxis"))


def first_days_tracks(points: DataFrame, days: int = 5, taxi: int | None = None) -> DataFrame:
    """Each taxi's points on its first ``days`` distinct calendar dates (optionally one taxi)."""
    if taxi is not None:
        points = points.filter(F.col("taxi") == taxi)
    dated = points.withColumn("_date", F.to_date("time"))
    dates = dated.select("taxi", "_date").distinct()
    # A date rank above ``days`` is cut map-side (WindowGroupLimit).
    first = dates.withColumn(
        "_r", F.row_number().over(Window.partitionBy("taxi").orderBy("_date"))
    ).filter(F.col("_r") <= days)
    return dated.join(first.select("taxi", "_date"), ["taxi", "_date"], "left_semi").select(*points.columns)


def top_taxis_by_points(points: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` taxis with most points; ties by ascending taxi."""
    counts = points.groupBy("taxi").agg(F.count(F.lit(1)).alias("points"))
    ranked = top_k(counts, [F.col("points").desc(), F.col("taxi").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "taxi", "points")


def first_taxi_ids(points: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest distinct taxi ids, ranked from 1."""
    ids = points.select("taxi").distinct()
    return top_k(ids, [F.col("taxi").asc()], k).select(F.col("rank").cast("int"), "taxi")


def taxi_track(points: DataFrame, taxi: int | None = None) -> DataFrame:
    """Points in time order within each taxi (ties by file and line), numbered ``seq`` from 1.

    With ``taxi`` given, one taxi's track (empty for an unknown id).
    """
    if taxi is not None:
        points = points.filter(F.col("taxi") == taxi)
    cols = ["taxi", "time", "lat", "lon", "label_name", "file_path", "line_no"]
    # Hour slices keep every window partition to one taxi-hour of points.
    hour = F.floor(ntz_to_seconds(F.col("time")) / 3600)
    numbered = number_within_groups(points.select(*cols), ["taxi"], ["time", "file_path", "line_no"], hour, out="seq")
    return numbered.select("taxi", F.col("seq").cast("long"), "time", "lat", "lon", "label_name", "file_path", "line_no")


def union_tracks(tree_points: DataFrame, trip_points: DataFrame) -> DataFrame:
    """Bag union of file-tree points (source ``tree``) and trip points (source ``trips``)."""
    cols = ["taxi", "time", "lat", "lon", "alt"]
    tree = tree_points.select(F.lit("tree").alias("source"), *cols)
    trips = trip_points.select(F.lit("trips").alias("source"), F.col("TAXI_ID").alias("taxi"), *cols[1:])
    return tree.unionByName(trips)


def sample_points(points: DataFrame, n: int = 100_000, seed: int = 0, key_cols: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely, the same rows for the same seed.

    Each row gets a seeded 64-bit hash score and the ``n`` smallest scores
    win. One aggregate counts the rows under 64 halving score thresholds;
    the tightest threshold that still holds ``n`` rows cuts the table to
    about ``2n`` candidates before the final ordered take, so only two
    passes run and no task sorts more than the candidates.
    """
    scored = points.withColumn("_score", F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]))
    order = [F.col("_score"), *[F.col(c) for c in key_cols]]
    cuts = [min(2**63 - 1, -(2**63) + (2**64 >> k)) for k in range(64)]
    counts = scored.agg(*[F.count_if(F.col("_score") <= F.lit(c)).alias(f"c{k}") for k, c in enumerate(cuts)]).first()
    enough = [k for k in range(64) if counts[k] >= n]
    if not enough:
        return points
    cut = cuts[max(enough)]
    return scored.filter(F.col("_score") <= F.lit(cut)).orderBy(*order).limit(n).select(*points.columns)
