"""Name tables in an external relational database, written whole and read back in parallel ranges.

Connection details never appear in code: the URL, user and password come
from environment variables (``TRAILKIT_JDBC_URL``, ``TRAILKIT_JDBC_USER``,
``TRAILKIT_JDBC_PASSWORD``, optional ``TRAILKIT_JDBC_DRIVER``). The database
must be reachable from every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENV_URL = "TRAILKIT_JDBC_URL"
ENV_USER = "TRAILKIT_JDBC_USER"
ENV_PASSWORD = "TRAILKIT_JDBC_PASSWORD"
ENV_DRIVER = "TRAILKIT_JDBC_DRIVER"


def connection_from_env() -> tuple[str, dict[str, str]]:
    """The JDBC URL and connection properties taken from the environment."""
    url = os.environ.get(ENV_URL)
    if not url:
        raise RuntimeError(f"set {ENV_URL} (and {ENV_USER} / {ENV_PASSWORD}) to reach the database")
    props = {}
    if os.environ.get(ENV_USER):
        props["user"] = os.environ[ENV_USER]
    if os.environ.get(ENV_PASSWORD):
        props["password"] = os.environ[ENV_PASSWORD]
    if os.environ.get(ENV_DRIVER):
        props["driver"] = os.environ[ENV_DRIVER]
    return url, props


def write_table(df: DataFrame, table: str, url: str, props: dict[str, str], partitions: int = 8) -> None:
    """Replace ``table`` with the rows of ``df``; ``partitions`` tasks write in parallel."""
    df.repartition(partitions).write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=props)


def read_table_in_ranges(
    spark: SparkSession,
    table: str,
    url: str,
    props: dict[str, str],
    column: str,
    partitions: int = 8,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the integer ``column``.

    The bounds come from one ``min`` / ``max`` query pushed to the database;
    rows outside them (none, as they are the real bounds) would still be
    read by the first and last range.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None or hi is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1, numPartitions=partitions, properties=props
    )


def round_trip(spark: SparkSession, names: DataFrame, table: str = "person_names") -> DataFrame:
    """Write the name table to the database named by the environment and read it back in ranges."""
    url, props = connection_from_env()
    write_table(names, table, url, props)
    back = read_table_in_ranges(spark, table, url, props, "entry_id")
    return back.select(F.col("entry_id").cast("long"), F.col("batch").cast("int"), F.col("name").cast("string"))
