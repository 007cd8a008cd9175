"""The fleet report: nine fixed SQL statements over the trip table.

The statements count taxis and trips, average trips per taxi, list the 20
busiest taxis, count call types, count trips in four overlapping start-hour
bands (UTC) and list the 20 taxis with most hours driven. They run in
Spark SQL against a temporary view; :func:`tidy_results` turns the nine
small results into one table so they can be returned together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIP_TABLE = "trip_table"

FLEET_STATEMENTS = [
    f"SELECT COUNT(DISTINCT TAXI_ID) AS Taxis, COUNT(DISTINCT TRIP_ID) AS Trips FROM {TRIP_TABLE}",
    f"SELECT CAST(COUNT(*) DIV NULLIF(COUNT(DISTINCT TAXI_ID), 0) AS BIGINT) AS Average_Trips_Per_Taxi FROM {TRIP_TABLE}",
    f"SELECT TAXI_ID, COUNT(*) AS trip_count FROM {TRIP_TABLE} WHERE num_points >= 1 "
    "GROUP BY TAXI_ID ORDER BY trip_count DESC, TAXI_ID LIMIT 20",
    f"SELECT CALL_TYPE, COUNT(CALL_TYPE) AS AMOUNT FROM {TRIP_TABLE} GROUP BY CALL_TYPE",
    f"SELECT COUNT(*) AS Interval_00_06 FROM {TRIP_TABLE} WHERE pmod(floor(TIMESTAMP / 3600), 24) BETWEEN 0 AND 6",
    f"SELECT COUNT(*) AS Interval_06_12 FROM {TRIP_TABLE} WHERE pmod(floor(TIMESTAMP / 3600), 24) BETWEEN 6 AND 12",
    f"SELECT COUNT(*) AS Interval_12_18 FROM {TRIP_TABLE} WHERE pmod(floor(TIMESTAMP / 3600), 24) BETWEEN 12 AND 18",
    f"SELECT COUNT(*) AS Interval_18_24 FROM {TRIP_TABLE} WHERE pmod(floor(TIMESTAMP / 3600), 24) BETWEEN 18 AND 24",
    f"SELECT TAXI_ID, SUM(trip_duration_s) / 3600 AS Total_hours FROM {TRIP_TABLE} "
    "GROUP BY TAXI_ID ORDER BY SUM(trip_duration_s) DESC, TAXI_ID LIMIT 20",
]


def tidy_results(results: list[DataFrame]) -> DataFrame:
    """Stack statement results as ``statement, row_no, result`` (each row as JSON text).

    ``row_no`` rises in the order of the result, from 1 without gaps where the
    statement sorts and limits its rows.
    """
    parts = []
    for i, df in enumerate(results, start=1):
        cols = df.columns
        parts.append(
            df.select(
                F.lit(i).alias("statement"),
                (F.monotonically_increasing_id() + 1).alias("row_no"),
                F.to_json(F.struct(*[F.col(c) for c in cols])).alias("result"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_fleet_report(spark: SparkSession, table: str = TRIP_TABLE) -> DataFrame:
    """Run the nine statements against the stored trip table ``table``."""
    return tidy_results([spark.sql(s.replace(TRIP_TABLE, table)) for s in FLEET_STATEMENTS])
