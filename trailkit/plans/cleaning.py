"""Trip cleaning: validate tracks, drop repeated trips, re-key repeated ids, add end times.

Plan shape (one parse of each track, one shuffle of the track text):

1. classify every row and keep valid ones, projecting away the track text;
2. keep the first row in file order of each group of rows that are equal
   outside the track (hash aggregate, combined map-side);
3. number the survivors of each trip id in file order and add
   ``k * 10^13`` to the id (bounded slices, see ``rank_within_groups``);
4. join the track text and arrival time back on the unique ``src_order``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkit.functions import polyline as pl
from trailkit.functions.timefmt import SAMPLE_PERIOD_S
from trailkit.operators.dedup import REKEY_OFFSET, dedup_key_columns
from trailkit.operators.once import with_once
from trailkit.operators.ranking import rank_within_groups
from trailkit.operators.tracks import classify_trips, parse_polylines, trip_durations

ORDER = "src_order"


def first_n_trips(trips: DataFrame, n: int = 100_000) -> DataFrame:
    """The ``n`` rows with the smallest ``src_order``, before any validation.

    The top-``n`` search runs on the order column alone: each task keeps its
    ``n`` smallest values and one task merges those numbers, never the wide
    track text. The rows then come through a semi-join on the chosen values.
    """
    firsts = trips.select(ORDER).orderBy(ORDER).limit(n)
    return trips.join(firsts, ORDER, "left_semi").select(*trips.columns)


def clean_trips(
    raw: DataFrame,
    limit: int | None = None,
    rekey: bool = True,
    min_points: int = pl.MIN_POINTS,
    max_points: int = pl.MAX_POINTS,
    measures: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Clean raw trips; output the raw columns without ``MISSING_DATA`` plus ``TRIP_DURATION`` and ``END_TIME``.

    ``MISSING_DATA`` is not consulted for validity but still takes part in
    the duplicate comparison. With ``rekey=False`` repeated ids are kept as
    they are. ``measures`` adds columns computed from the parsed track, such as
    its length in metres; a query that needs only these shuffles no track text.
    """
    if limit is not None:
        raw = first_n_trips(raw, limit)
    keys = dedup_key_columns(raw)
    valid = (
        classify_trips(raw, min_points, max_points)
        .filter(F.col("valid"))
        .select(*keys, ORDER)
    )
    wide_cols = [c for c in raw.columns if c not in keys and c != ORDER]
    wide = raw.select(ORDER, *wide_cols)
    if measures:
        track = F.col("track")
        wide = with_once(parse_polylines(wide), **{name: of(track) for name, of in measures.items()})
        wide = wide.drop("track", "num_points")
    return clean_valid_rows(valid, wide, [*raw.columns, *(measures or {})], rekey)


def clean_valid_rows(valid: DataFrame, wide: DataFrame, columns: list[str], rekey: bool = True) -> DataFrame:
    """De-duplicate and re-key rows already known to be valid, then attach the wide columns.

    ``valid`` holds the comparison columns and ``src_order`` (a
    ``point_count`` column, if present, is ignored); ``wide`` holds
    ``src_order`` and the columns left out of the comparison (the track and
    the arrival time); ``columns`` is the raw column order.

    Fixes are counted before the join (a bracket count, right for every
    survivor because its track is well formed), so a query that needs only
    counts and durations never shuffles track text. They do not come from the
    aggregate: one with only grouping keys and the minimum order is the same in
    every branch of the re-keying plan, so Spark reuses its shuffle and the
    tracks are validated once.
    """
    keys = [c for c in valid.columns if c not in (ORDER, "point_count")]
    first = valid.groupBy(*keys).agg(F.min(ORDER).alias(ORDER))
    survivors = first
    if rekey:
        survivors = rank_within_groups(survivors, ["TRIP_ID"], ORDER, out="_k").withColumn(
            "TRIP_ID", F.col("TRIP_ID") + F.col("_k") * F.lit(REKEY_OFFSET)
        )
    dur = pl.well_formed_fix_count(F.col("POLYLINE")).cast("long") * SAMPLE_PERIOD_S
    # Spark's size estimate counts one entry per track; without the hint it would broadcast all tracks.
    joined = survivors.join(wide.withColumn("_duration", dur).hint("merge"), ORDER)
    dur = F.col("_duration")
    out_cols = [c for c in columns if c != "MISSING_DATA"]
    return joined.select(
        *out_cols,
        dur.alias("TRIP_DURATION"),
        (F.col("TIMESTAMP") + dur).alias("END_TIME"),
    )


def trip_table(clean: DataFrame, verified: bool = False) -> DataFrame:
    """Queryable trip table: clean trips plus ``num_points`` and durations in s, min and h.

    The track is parsed strictly: text that is not an array of fixes raises.
    With ``verified=True`` the input comes straight from :func:`clean_trips`,
    whose validation already parsed every track, and the point count is read
    from ``TRIP_DURATION`` instead of parsing the text a second time.
    """
    if verified:
        counted = clean.withColumn("num_points", (F.col("TRIP_DURATION") / SAMPLE_PERIOD_S).cast("int"))
        return trip_durations(counted, points_col="num_points")
    parsed = parse_polylines(clean, strict=True).drop("track")
    return trip_durations(parsed, points_col="num_points")


def cleaning_retention(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows in, rows kept and the percentage kept (null for empty input)."""
    rows_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    rows_kept = clean.agg(F.count(F.lit(1)).alias("rows_kept"))
    return rows_in.crossJoin(rows_kept).select(
        "rows_in",
        "rows_kept",
        F.try_divide(F.col("rows_kept") * 100.0, F.nullif(F.col("rows_in"), F.lit(0))).alias("pct_kept"),
    )


def id_clashes(clean: DataFrame) -> DataFrame:
    """Output trip ids carried by more than one clean row, with their count."""
    return clean.groupBy("TRIP_ID").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
