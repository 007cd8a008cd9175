"""Keep the clean-trip table current while raw trips arrive as a stream.

Rows may arrive days late and copies may arrive after the row they copy, so
an arriving row can change which row of a group is "first" and how later
rows of its trip id are re-keyed. Every such interaction stays inside one
trip id: the duplicate comparison includes the id and re-keying numbers rows
per id.

So a batch cleans its own rows together with the clean rows of the same ids that
are in the table already, and adds the result to the table. A note of those ids makes
readers skip their older rows. Nothing is ever rewritten, and as few ids
repeat, the work of a batch hardly grows with the table. An index of the ids by
bucket tells which ones have arrived before, and with which batches.

Once every row has arrived the table equals batch cleaning of all rows,
whatever the arrival order or batch sizes. A batch counts once its note is
written, which happens last, and a repeated batch replaces its own files. Progress
lives in the stream's checkpoint folder, so a stop and restart neither loses nor
repeats a batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailkit.operators.dedup import dedup_key_columns
from trailkit.operators.tracks import classify_trips
from trailkit.plans.cleaning import ORDER, clean_valid_rows
from trailkit.sources.tables import CLEAN_TRIPS_SCHEMA, TRIPS_SCHEMA, is_missing, stored

#: An id as it arrived, and the missing-data flag, which takes part in comparing rows.
TABLE_COLUMNS = [*CLEAN_TRIPS_SCHEMA.fields, T.StructField("arrived_id", T.LongType()), T.StructField("flag", T.BooleanType())]
ID_COLUMNS = [T.StructField("arrived_id", T.LongType()), T.StructField("bucket", T.IntegerType())]
NOTE_COLUMNS = [T.StructField("arrived_id", T.LongType()), T.StructField("complete", T.BooleanType())]


@dataclass
class CleanStreamPaths:
    """Folders of one clean-trip stream, all on storage shared by the cluster."""

    state: str
    table: str
    checkpoint: str


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("TRIP_ID")), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, folder: str, columns: list[T.StructField]) -> DataFrame:
    """All batches of one of the stream's tables, with ``batch_id``."""
    return spark.read.schema(T.StructType([*columns, T.StructField("batch_id", T.LongType())])).parquet(folder)


def _current_rows(spark: SparkSession, paths: CleanStreamPaths, before: int | None = None) -> DataFrame:
    """Rows of complete batches, or of those ``before`` one, that no later batch has cleaned anew."""
    notes = _read(spark, f"{paths.state}/renewed", NOTE_COLUMNS)
    if before is not None:
        notes = notes.where(F.col("batch_id") < before)
    since = notes.where("not complete").groupBy(F.col("arrived_id").alias("_id")).agg(F.max("batch_id").alias("_since"))
    rows = _read(spark, paths.table, TABLE_COLUMNS).join(notes.where("complete").select("batch_id"), "batch_id", "left_semi")
    rows = rows.join(since, F.col("arrived_id").eqNullSafe(F.col("_id")), "left")
    return rows.where(F.col("_since").isNull() | (F.col("batch_id") >= F.col("_since"))).drop("_id", "_since")


def process_batch(batch: DataFrame, batch_id: int, paths: CleanStreamPaths, buckets: int) -> None:
    """Add the clean rows of one micro-batch of raw trips to the table, and those of its ids that were there before."""
    spark = batch.sparkSession
    own = f"batch_id={batch_id}"
    columns = TRIPS_SCHEMA.names
    batch = batch.select(*columns)
    ids = batch.select(F.col("TRIP_ID").alias("arrived_id"), _bucket(buckets).alias("bucket")).distinct()
    ids.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{paths.state}/ids/{own}")
    index = _read(spark, f"{paths.state}/ids", ID_COLUMNS)
    new = index.where(F.col("batch_id") == batch_id)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    new = new.select(F.col("arrived_id").alias("_id")).hint("shuffle_hash")
    earlier = index.where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
    again = stored(earlier.join(new, F.col("arrived_id").eqNullSafe(F.col("_id")), "left_semi").drop("bucket"), "repeated-ids")
    rows = batch.withColumns({"arrived_id": F.col("TRIP_ID"), "flag": F.col("MISSING_DATA")})
    keys = dedup_key_columns(batch)
    valid = classify_trips(batch).filter(F.col("valid")).select(*keys, ORDER)
    came_with = [r.batch_id for r in again.select("batch_id").distinct().collect()]
    if came_with:
        # An id's current rows lie in the last batch that brought it.
        known = _current_rows(spark, paths, batch_id).where(F.col("batch_id").isin(came_with))
        known = known.join(again.select(F.col("arrived_id").alias("_id")), F.col("arrived_id").eqNullSafe(F.col("_id")), "left_semi")
        known = stored(known.withColumns({"TRIP_ID": F.col("arrived_id"), "MISSING_DATA": F.col("flag")}).select(*rows.columns), "known-trips")
        rows, valid = rows.unionByName(known), valid.unionByName(known.select(*valid.columns))
    wide = rows.select(ORDER, *[c for c in rows.columns if c not in keys and c != ORDER])
    clean_valid_rows(valid, wide, rows.columns).write.mode("overwrite").parquet(f"{paths.table}/{own}")
    mark = spark.range(1).select(F.lit(None).cast("long").alias("arrived_id"), F.lit(True).alias("complete"))
    renewed = again.select("arrived_id", F.lit(False).alias("complete")).distinct()
    renewed.union(mark).write.mode("overwrite").parquet(f"{paths.state}/renewed/{own}")


def start_clean_trips_stream(
    raw_stream: DataFrame,
    paths: CleanStreamPaths,
    buckets: int = 64,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over a streaming frame of raw trips; the clean table is its only sink."""
    writer = raw_stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, paths, buckets)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_raw_trip_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw trips arriving as Parquet files in ``folder``, oldest files first."""
    return (
        spark.readStream.schema(TRIPS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_clean_table(spark: SparkSession, paths: CleanStreamPaths) -> DataFrame:
    """The clean table kept by the stream (empty before the first batch)."""
    if is_missing(spark, f"{paths.state}/renewed"):
        return spark.createDataFrame([], CLEAN_TRIPS_SCHEMA)
    return _current_rows(spark, paths).select(*CLEAN_TRIPS_SCHEMA.names)
