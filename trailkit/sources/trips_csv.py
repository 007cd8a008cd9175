"""Headed trip CSV files: read with a declared schema bound by header name, write with a header.

Track text contains commas, quotes and line breaks, so fields are quoted and
records may span lines (``multiLine``). Every column is first read as text
and then cast by its header name, which makes column order irrelevant and
never depends on schema inference.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailkit.operators.ranking import global_row_number
from trailkit.sources.tables import TRIPS_SCHEMA

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def _cast_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.BooleanType):
        low = F.lower(c)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.StringType):
        return c
    return c.try_cast(dtype)


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """``_path, _header``: the first line of every file."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id().alias("n")).alias("_at"),
        "value",
    )
    return lines.groupBy("_path").agg(F.min_by("value", "_at").alias("_header"))


def read_trips_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TRIPS_SCHEMA,
    order_col: str = "src_order",
) -> DataFrame:
    """Read headed CSV files into the declared schema, binding columns by header name.

    Each file's own header counts, so files may order their columns differently
    or lack some. The headers take a pass over the lines of their own. Empty
    fields are null; track text keeps its commas, quotes, line breaks
    and trailing spaces. When no file carries an ``order_col`` column, one is
    attached from the file path and the position inside the file, which
    follows file order.
    """
    headers = _headers(spark, path)
    # One row per way to order the columns, not per file.
    kinds = {r[0]: next(csv.reader([r[0].lstrip("\ufeff")])) for r in headers.select("_header").distinct().collect()}
    width = max((len(names) for names in kinds.values()), default=1)
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(width)]))
        .csv(path)
        .withColumn("_path", F.col("_metadata.file_path"))
    )
    has_order = any(order_col in names for names in kinds.values())
    if not has_order:
        raw = _attach_file_order(raw, order_col)
    if len(kinds) > 1:
        # One short row per file; the scan itself keeps a list of all files.
        raw = raw.join(F.broadcast(headers), "_path")

    def field(name: str) -> F.Column:
        places = {header: names.index(name) for header, names in kinds.items() if name in names}
        if len(kinds) == 1:
            return F.col(f"_f{places.popitem()[1]}") if places else F.lit(None).cast("string")
        return F.coalesce(
            F.lit(None).cast("string"), *[F.when(F.col("_header") == h, F.col(f"_f{i}")) for h, i in places.items()]
        )

    cols = [
        F.col(f.name) if f.name == order_col and not has_order else _cast_text(field(f.name), f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def _attach_file_order(raw: DataFrame, order_col: str) -> DataFrame:
    """Add a unique ``order_col`` that sorts rows by file path, then position in the file.

    Multi-line CSV files are not split, so a task reads each file whole and
    in order; the low bits of ``monotonically_increasing_id`` keep that
    order, and the file's rank among all files (one row per file) is put in
    the high bits.
    """
    tagged = raw.withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    files = global_row_number(tagged.select("_path").distinct(), [F.col("_path")], out="_file_rank")
    joined = tagged.join(files, "_path")
    return joined.withColumn(
        order_col, F.shiftleft(F.col("_file_rank"), 34).bitwiseOR(F.col("_pos"))
    ).drop("_pos", "_file_rank")


def write_trips_csv(trips: DataFrame, path: str) -> None:
    """Write a headed CSV folder (no index column), replacing earlier output."""
    out = trips
    for field in trips.schema.fields:
        if isinstance(field.dataType, T.BooleanType):
            out = out.withColumn(
                field.name,
                F.when(F.col(field.name), F.lit("True")).when(~F.col(field.name), F.lit("False")),
            )
    (
        out.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .csv(path)
    )
