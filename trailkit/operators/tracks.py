"""Per-trip track operators: parse, classify, filter, durations and point expansion.

All of them are narrow (no shuffle). The track text is parsed once per row:
``_with_parsed`` puts ``from_json`` (and the one pass that strips numbers
from the text) behind a one-row ``explode``, which keeps Catalyst from
copying them into every pushed-down filter that uses the verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.functions import polyline as pl
from trailkit.functions.geo import DEFAULT_BOX, Box, fix_in_box
from trailkit.functions.labels import label_of_mode, mode_of_call_type
from trailkit.functions.timefmt import SAMPLE_PERIOD_S, day_number, seconds_to_ntz
from trailkit.operators.once import with_once

_PARSED = "_parsed"
_STRIPPED = "_stripped"


def _with_parsed(df: DataFrame, text_col: str = "POLYLINE") -> DataFrame:
    """Add the raw parse of the track text as ``_parsed`` and its stripped form as ``_stripped``.

    Both are evaluated once per row.
    """
    text = F.col(text_col)
    return with_once(df, **{_PARSED: pl.parse_track(text), _STRIPPED: pl.strip_numbers(text)})


def classify_trips(
    trips: DataFrame,
    min_points: int = pl.MIN_POINTS,
    max_points: int = pl.MAX_POINTS,
    box: Box = DEFAULT_BOX,
    text_col: str = "POLYLINE",
) -> DataFrame:
    """Add ``valid``, ``reason`` and ``point_count`` by the ordered track rules.

    Rules, first match wins: empty (count 0), malformed (count null),
    too_short, too_long, out_of_bounds, valid (count = number of fixes).
    """
    text = F.col(text_col)
    parsed = _with_parsed(trips, text_col)
    reason = pl.verdict_reason(text, F.col(_PARSED), min_points, max_points, box, F.col(_STRIPPED))
    out = parsed.withColumn("reason", reason)
    return out.select(
        *trips.columns,
        (F.col("reason") == pl.VALID).alias("valid"),
        "reason",
        pl.verdict_point_count(F.col("reason"), F.col(_PARSED)).alias("point_count"),
    )


def parse_polylines(trips: DataFrame, strict: bool = False, text_col: str = "POLYLINE") -> DataFrame:
    """Add ``track`` (array of fixes, every value kept) and ``num_points``.

    Lenient mode gives empty or malformed text an empty track. Strict mode
    raises on the first malformed text instead (empty text stays empty).
    """
    text = F.col(text_col)
    parsed = F.col(_PARSED)
    stripped = F.col(_STRIPPED)
    track = pl.usable_track(text, parsed, stripped)
    if strict:
        bad = ~pl.is_empty_text(text) & ~pl.is_well_formed(text, parsed, stripped)
        track = F.when(
            bad, F.raise_error(F.concat(F.lit("malformed track: "), F.substring(text, 1, 80)))
        ).otherwise(track)
    return _with_parsed(trips, text_col).select(
        *trips.columns, track.alias("track")
    ).withColumn("num_points", F.size("track"))


def tracks_without_text(trips: DataFrame, text_col: str = "POLYLINE") -> DataFrame:
    """Replace the track text by ``track`` and ``num_points``.

    Empty text gives an empty track and 0; malformed text gives null for both,
    so the two stay apart without the text.
    """
    text, parsed, stripped = F.col(text_col), F.col(_PARSED), F.col(_STRIPPED)
    empty = F.when(pl.is_empty_text(text), F.array().cast(pl.TRACK_SCHEMA))
    track = empty.when(pl.is_well_formed(text, parsed, stripped), parsed)
    kept = [c for c in trips.columns if c != text_col]
    return with_once(_with_parsed(trips, text_col), track=track).select(
        *kept, "track", F.when(F.col("track").isNotNull(), F.size("track")).alias("num_points")
    )


def drop_empty_trips(trips: DataFrame, text_col: str = "POLYLINE") -> DataFrame:
    """Drop rows whose track text is null or exactly ``[]``; other spellings stay."""
    c = F.col(text_col)
    return trips.filter(c.isNotNull() & (c != "[]"))


def geofence_trips(trips: DataFrame, box: Box = DEFAULT_BOX, text_col: str = "POLYLINE") -> DataFrame:
    """Keep trips with at least one fix whose every fix lies in the closed box."""
    text = F.col(text_col)
    track = pl.usable_track(text, F.col(_PARSED), F.col(_STRIPPED))
    keep = (F.size(track) >= 1) & F.forall(track, lambda f: fix_in_box(f, box))
    return _with_parsed(trips, text_col).filter(keep).select(*trips.columns)


def filter_valid_trips(
    trips: DataFrame,
    min_points: int = pl.MIN_POINTS,
    max_points: int = pl.MAX_POINTS,
    box: Box = DEFAULT_BOX,
) -> DataFrame:
    """Keep rows whose verdict is valid; the missing-data flag is not consulted."""
    return (
        classify_trips(trips, min_points, max_points, box)
        .filter(F.col("valid"))
        .select(*trips.columns)
    )


def trip_durations(trips: DataFrame, points_col: str | None = None) -> DataFrame:
    """Add ``num_points`` and durations: n fixes last ``15 * n`` seconds.

    When ``points_col`` names an existing point-count column it is used as is;
    otherwise the track is parsed leniently.
    """
    if points_col is None:
        base = parse_polylines(trips).drop("track")
        n = F.col("num_points")
    else:
        base = trips.withColumn("num_points", F.col(points_col).cast("int"))
        n = F.col("num_points")
    secs = (n.cast("long") * SAMPLE_PERIOD_S)
    return base.withColumns(
        {
            "trip_duration_s": secs,
            "trip_duration_min": secs / 60.0,
            "trip_duration_hour": secs / 60.0 / 60.0,
        }
    )


def trip_end_times(trips: DataFrame, points_col: str | None = None) -> DataFrame:
    """Add ``TRIP_DURATION`` (15 s per fix) and ``END_TIME``, both whole seconds."""
    if points_col is None:
        n = F.size(pl.usable_track(F.col("POLYLINE"), F.col(_PARSED), F.col(_STRIPPED)))
        base = _with_parsed(trips)
    else:
        n = F.col(points_col)
        base = trips
    dur = n.cast("long") * SAMPLE_PERIOD_S
    return base.select(
        *trips.columns,
        dur.alias("TRIP_DURATION"),
        (F.col("TIMESTAMP") + dur).alias("END_TIME"),
    )


def trip_lengths(trips: DataFrame) -> DataFrame:
    """Point counts of trips with a usable track and a clear missing-data flag.

    A null flag counts as set, so such trips are left out; no length or box
    rule applies. Output: ``src_order``, ``num_points``.
    """
    clear = F.coalesce(~F.col("MISSING_DATA"), F.lit(False))
    return (
        parse_polylines(trips.filter(clear))
        .filter(F.col("num_points") >= 1)
        .select("src_order", "num_points")
    )


def explode_points(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """One row per fix: ``seq`` from 0, time ``start + 15 * seq``, lat, lon, alt 0, day number.

    Trips without usable fixes give no rows; repeated trips give repeated
    points, told apart by ``src_order``.
    """
    parsed = parse_polylines(trips.select("src_order", "TRIP_ID", "TAXI_ID", "TIMESTAMP", "POLYLINE"))
    return points_of_tracks(parsed, tz)


def points_of_tracks(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Points of already parsed trips (``src_order, TRIP_ID, TAXI_ID, TIMESTAMP, track``)."""
    exploded = parsed.select(
        "src_order", "TRIP_ID", "TAXI_ID", "TIMESTAMP", F.posexplode("track").alias("seq", "fix")
    )
    secs = F.col("TIMESTAMP") + F.col("seq").cast("long") * SAMPLE_PERIOD_S
    return exploded.select(
        "src_order",
        F.col("seq").cast("int").alias("seq"),
        "TRIP_ID",
        "TAXI_ID",
        seconds_to_ntz(secs, tz).alias("time"),
        F.get("fix", 1).alias("lat"),
        F.get("fix", 0).alias("lon"),
        F.lit(0.0).alias("alt"),
        day_number(secs).alias("days"),
    )


def trip_label_intervals(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """One closed interval ``[start, start + 15 n]`` per trip with ``n >= 1`` usable fixes.

    The travel mode follows the call type; ``label_order`` is the trip's
    ``src_order`` so that later trips win on overlap.
    """
    call_type = F.col("CALL_TYPE") if "CALL_TYPE" in trips.columns else F.lit(None).cast("string")
    parsed = parse_polylines(trips.select("src_order", "TAXI_ID", "TIMESTAMP", "POLYLINE", call_type.alias("CALL_TYPE")))
    return intervals_of_tracks(parsed, tz)


def intervals_of_tracks(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Label intervals of already parsed trips (``src_order, TAXI_ID, TIMESTAMP, CALL_TYPE, num_points``)."""
    mode = mode_of_call_type(F.col("CALL_TYPE"))
    return parsed.filter(F.col("num_points") >= 1).select(
        F.col("src_order").alias("label_order"),
        "TAXI_ID",
        seconds_to_ntz(F.col("TIMESTAMP"), tz).alias("start_time"),
        seconds_to_ntz(F.col("TIMESTAMP") + F.col("num_points").cast("long") * SAMPLE_PERIOD_S, tz).alias(
            "end_time"
        ),
        label_of_mode(mode).alias("label"),
        mode.alias("label_name"),
    )
