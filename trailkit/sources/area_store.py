"""A store of labelled points that serves small map areas without reading the rest.

Points are filed by squares of a tenth of a degree. Inside a square they lie along
a curve that keeps neighbours together, so each file covers a small part of it. A
query opens only the squares that it touches and, of those, only the files and
row groups whose recorded ranges meet the area.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQUARES_PER_DEGREE = 10
#: Bits of a place inside its square, for each direction: steps of about 10 metres.
CURVE_BITS = 10
_SQUARES = [T.StructField("lat_square", T.LongType()), T.StructField("lon_square", T.LongType())]


def _place_on_curve(lat: Column, lon: Column) -> Column:
    """The place inside a square along a Z-order curve: the bits of both directions, in turns."""
    bits = []
    for shift, degrees in ((0, lon), (1, lat)):
        scaled = degrees * SQUARES_PER_DEGREE
        step = F.floor((scaled - F.floor(scaled)) * (1 << CURVE_BITS))
        bits += [F.shiftleft(F.shiftright(step, i).bitwiseAND(F.lit(1)), 2 * i + shift) for i in range(CURVE_BITS)]
    return reduce(Column.bitwiseOR, bits)


def write_area_store(points: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Store all ``points`` (with ``lat`` and ``lon`` in degrees) under ``path``, replacing an earlier store."""
    order = ["lat_square", "lon_square", "_place"]
    filed = points.withColumns(
        {
            "lat_square": F.floor(F.col("lat") * SQUARES_PER_DEGREE),
            "lon_square": F.floor(F.col("lon") * SQUARES_PER_DEGREE),
            "_place": _place_on_curve(F.col("lat"), F.col("lon")),
        }
    )
    (
        filed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_place")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("lat_square", "lon_square")
        .parquet(path)
    )


def read_area(
    spark: SparkSession, path: str, schema: T.StructType, lat: tuple[float, float], lon: tuple[float, float]
) -> DataFrame:
    """Every stored point with ``lat`` and ``lon`` in these ranges, ends included; ``schema`` is that of the points."""
    rows = spark.read.schema(T.StructType([*schema.fields, *_SQUARES])).parquet(path)
    for name, (low, high) in (("lat", lat), ("lon", lon)):
        rows = rows.where(F.col(name).between(low, high))
        if math.isfinite(low) and math.isfinite(high):
            squares = (math.floor(end * SQUARES_PER_DEGREE) for end in (low, high))
            rows = rows.where(F.col(f"{name}_square").between(*squares))
    return rows.select(*schema.names)
