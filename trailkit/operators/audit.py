"""Duplicate audits of a raw trip table.

"Payload" is every column except the trip id and the helper columns
(``src_order``, ``arrived_at``); nulls equal nulls and text compares exactly.
Track texts are compared by their SHA-256 digests, so no text is ever shuffled.
All audits start from hash aggregates with map-side combining, so a payload
repeated millions of times is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailkit.operators.ranking import global_row_number

_ID = "TRIP_ID"
_ORDER = "src_order"


def payload_columns(trips: DataFrame, id_col: str = _ID) -> list[str]:
    return [c for c in trips.columns if c not in (id_col, _ORDER, "arrived_at")]


def _with_digests(trips: DataFrame, text_col: str = "POLYLINE") -> DataFrame:
    """The track text replaced by its 32-byte digest; null stays null."""
    if text_col not in trips.columns:
        return trips
    return trips.withColumn(text_col, F.unhex(F.sha2(F.col(text_col), 256)))


def duplicate_id_counts(trips: DataFrame, id_col: str = _ID) -> DataFrame:
    """Ids occurring more than once with their row counts, ranked most frequent first.

    Ties rank by ascending id. The ranking is distributed (range partitioned),
    so the output may hold any number of ids.
    """
    counts = trips.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    ranked = global_row_number(counts, [F.col("rows").desc(), F.col(id_col).asc()], out="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), id_col, "rows")


def _payload_groups(trips: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    """Copies of each (id, payload), and totals of the ids with more than one row."""
    payload = payload_columns(trips, id_col)
    per_payload = trips.groupBy(id_col, *payload).agg(F.count(F.lit(1)).alias("payload_copies"))
    per_id = per_payload.groupBy(id_col).agg(
        F.sum("payload_copies").alias("id_rows"),
        F.count(F.lit(1)).alias("payloads"),
        F.max("payload_copies").alias("max_copies"),
    ).filter(F.col("id_rows") > 1)
    return per_payload, per_id


def duplicate_id_classes(trips: DataFrame, id_col: str = _ID) -> DataFrame:
    """Class of each repeated id: identical, mixed or all_distinct.

    identical: one payload; mixed: several payloads, one of them repeated;
    all_distinct: every payload occurs once.
    """
    _, per_id = _payload_groups(_with_digests(trips), id_col)
    cls = (
        F.when(F.col("payloads") == 1, F.lit("identical"))
        .when(F.col("max_copies") > 1, F.lit("mixed"))
        .otherwise(F.lit("all_distinct"))
    )
    return per_id.select(
        id_col,
        F.col("id_rows").alias("rows"),
        F.col("payloads").cast("long").alias("payloads"),
        cls.alias("class"),
    )


def duplicate_group_rows(trips: DataFrame, id_col: str = _ID) -> DataFrame:
    """Every row of a repeated id with its id's row count and its payload's copy count.

    ``repeated`` flags every copy of a payload that occurs more than once
    within the id, the first copy included.
    """
    trips = _with_digests(trips)
    payload = payload_columns(trips, id_col)
    per_payload, per_id = _payload_groups(trips, id_col)
    groups = per_payload.join(per_id.select(id_col, "id_rows"), id_col)
    rows = trips.select(_ORDER, id_col, *payload)
    cond = [rows[c].eqNullSafe(groups[c]) for c in [id_col, *payload]]
    joined = rows.join(groups, cond, "inner")
    return joined.select(
        rows[_ORDER],
        rows[id_col],
        F.col("id_rows"),
        F.col("payload_copies"),
        (F.col("payload_copies") > 1).alias("repeated"),
    )


def duplicate_payload_rows(trips: DataFrame, id_col: str = _ID) -> DataFrame:
    """Rows whose payload (track included) already appeared earlier in file order, under any id.

    ``first_src_order`` is the first appearance; first copies are not listed.
    """
    trips = _with_digests(trips)
    payload = payload_columns(trips, id_col)
    firsts = (
        trips.groupBy(*payload)
        .agg(F.min(_ORDER).alias("first_src_order"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    rows = trips.select(_ORDER, id_col, *payload)
    cond = [rows[c].eqNullSafe(firsts[c]) for c in payload]
    joined = rows.join(firsts, cond, "inner")
    return joined.filter(rows[_ORDER] > F.col("first_src_order")).select(
        rows[_ORDER], rows[id_col], "first_src_order"
    )


def trip_id_audit(trips: DataFrame, id_col: str = _ID) -> DataFrame:
    """One-row summary: rows, repeated ids, their rows, class totals and repeated payload rows."""
    classes = duplicate_id_classes(trips, id_col).agg(
        F.count(F.lit(1)).alias("repeated_ids"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("repeated_id_rows"),
        F.count_if(F.col("class") == "identical").alias("identical"),
        F.count_if(F.col("class") == "mixed").alias("mixed"),
        F.count_if(F.col("class") == "all_distinct").alias("all_distinct"),
    )
    repeats = duplicate_payload_rows(trips, id_col).agg(F.count(F.lit(1)).alias("payload_repeats"))
    total = trips.agg(F.count(F.lit(1)).alias("trips"))
    return total.crossJoin(classes).crossJoin(repeats).select(
        "trips", "repeated_ids", "repeated_id_rows", "identical", "mixed", "all_distinct", "payload_repeats"
    )
