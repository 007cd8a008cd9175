"""Repeated-trip resolution: keep-first de-duplication and trip-id re-keying.

File order is carried by ``src_order``. Both operators shuffle only narrow
rows where they can and leave the wide track text to a single join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.operators.ranking import rank_within_groups

REKEY_OFFSET = 10_000_000_000_000
"""Added once per earlier row of the same trip id when re-keying."""

# Columns that never take part in a comparison of trips.
NON_PAYLOAD = ("src_order", "arrived_at")


def dedup_key_columns(trips: DataFrame, ignore: Sequence[str] = ("POLYLINE",)) -> list[str]:
    """Columns that decide whether two trips are the same: everything but the track and helpers."""
    skip = set(ignore) | set(NON_PAYLOAD)
    return [c for c in trips.columns if c not in skip]


def dedup_trips(trips: DataFrame, order_col: str = "src_order") -> DataFrame:
    """Keep the first row (smallest ``order_col``) of rows equal outside the track and helpers.

    A hash aggregate picks the survivor, so copies collapse map-side before
    the shuffle and a huge group of copies never lands whole on one task.
    Only the keys and the order value are shuffled; the survivors' other
    columns (the track) come back through one join on the unique order value.
    """
    keys = dedup_key_columns(trips)
    first = trips.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    rest = [c for c in trips.columns if c not in keys and c != order_col]
    if not rest:
        return first.select(*trips.columns)
    wide = trips.select(order_col, *rest)
    return first.join(wide, order_col).select(*trips.columns)


def rekey_trip_ids(
    trips: DataFrame,
    id_col: str = "TRIP_ID",
    order_col: str = "src_order",
    out: str = "new_trip_id",
    offset: int = REKEY_OFFSET,
) -> DataFrame:
    """Add ``out`` = id + k * offset for the k-th row (from 0) of each id in file order.

    Exact 64-bit arithmetic; a single id with a huge number of rows is
    numbered in bounded slices (see :func:`rank_within_groups`).
    """
    ranked = rank_within_groups(trips, [id_col], order_col, out="_k")
    return ranked.withColumn(out, F.col(id_col) + F.col("_k") * F.lit(offset)).drop("_k")


def flag_id_clashes(df: DataFrame, id_col: str = "new_trip_id", out: str = "clash") -> DataFrame:
    """Add ``out`` = true when another row carries the same id.

    Rows per id are counted by a hash aggregate (combined map-side) and
    joined back, so an id carried by a huge number of rows is never
    buffered whole in one window task; AQE splits such a key in the join.
    """
    counts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(id_col, "_cid")
    joined = df.join(counts, df[id_col].eqNullSafe(counts["_cid"]))
    return joined.select(*[df[c] for c in df.columns], (F.col("_rows") > 1).alias(out))
