"""Declared schemas and readers for the trip, trajectory-tree and name tables.

Tables are Parquet files named ``<name>.parquet`` inside a data folder. Every
reader applies a declared schema, so no inference pass runs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trailkit.session import work_path

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("TRIP_ID", T.LongType()),
        T.StructField("CALL_TYPE", T.StringType()),
        T.StructField("ORIGIN_CALL", T.LongType()),
        T.StructField("ORIGIN_STAND", T.LongType()),
        T.StructField("TAXI_ID", T.LongType()),
        T.StructField("TIMESTAMP", T.LongType()),
        T.StructField("DAY_TYPE", T.StringType()),
        T.StructField("MISSING_DATA", T.BooleanType()),
        T.StructField("POLYLINE", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("src_order", T.LongType()),
    ]
)

CLEAN_TRIPS_SCHEMA = T.StructType(
    [f for f in TRIPS_SCHEMA.fields if f.name != "MISSING_DATA"]
    + [T.StructField("TRIP_DURATION", T.LongType()), T.StructField("END_TIME", T.LongType())]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TREE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

PERSON_NAMES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

SCHEMAS = {
    "taxi_trips": TRIPS_SCHEMA,
    "track_lines": LINES_SCHEMA,
    "label_lines": LINES_SCHEMA,
    "tree_files": TREE_FILES_SCHEMA,
    "person_names": PERSON_NAMES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under a new name in the shared work folder, and read back.

    For results that several branches of a plan need: they are computed once and
    outlive lost executors. The files stay until the work folder is cleared.
    """
    path = work_path(df.sparkSession, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_missing(spark: SparkSession, folder: str) -> bool:
    """Whether a table folder has no data yet; any other fault in reading it is raised."""
    try:
        spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return True
        raise
    return False
