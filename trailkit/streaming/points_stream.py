"""Keep the labelled point table current while files arrive in a trajectory tree.

The stream carries the file listing. A batch loads only the point files that it
brings, with the labels known so far, and adds them to the table. Some files also
change points that are already there: a labels file gives them new labels, and
the first point file in a taxi's ``Trajectory`` folder replaces those beside it. The
points of such a taxi are loaded anew with the batch, and a note of this makes
readers skip its older rows. Nothing is ever rewritten, and taxis without new
files are not touched.

A batch counts once its note is written, which happens last. A repeated batch
replaces its own files, so a stop at any point neither loses nor doubles a point.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trailkit.plans.trajectories import load_trajectories
from trailkit.sources.tables import TREE_FILES_SCHEMA, is_missing, stored
from trailkit.sources.tree import TreeTables, file_kinds, point_files

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("taxi", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("alt", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("label_name", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)


@dataclass
class PointStreamPaths:
    """Folders of one point stream, all on storage shared by the cluster."""

    files: str
    points: str
    notes: str
    checkpoint: str


def _read(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batches of one of the stream's tables, with ``batch_id``."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(folder)


def _reloaded_taxis(files: DataFrame, batch_id: int) -> DataFrame:
    """Taxis whose earlier points change with this batch; ``files`` lists all files so far."""
    new = F.col("batch_id") == batch_id
    had_points = F.max(~new & (F.col("in_trajectory") | F.col("beside")))
    of_path = files.groupBy("taxi", "file_path").agg((F.max(new) & F.min(new).eqNullSafe(False)).alias("again"))
    again = of_path.where("again").select("taxi").distinct()
    changed = files.groupBy("taxi").agg(
        (
            had_points
            & (F.max(new & F.col("labels")) | (F.max(new & F.col("in_trajectory")) & ~F.max(~new & F.col("in_trajectory"))))
        ).alias("changed")
    )
    return changed.where("changed").select("taxi").union(again).distinct()


def _files_to_load(files: DataFrame, reloaded: DataFrame, batch_id: int) -> DataFrame:
    """Names of the batch's point files, all point files of ``reloaded`` taxis, and the labels files of all taxis in ``files``."""
    latest = files.groupBy("file_path", "taxi").agg(F.max("batch_id").alias("batch_id"), F.max("labels").alias("labels"))
    # As in the tree's readers, the driver would otherwise broadcast the names of all files.
    wanted = point_files(latest).join(latest.drop("taxi", "labels").hint("shuffle_hash"), "file_path")
    wanted = wanted.join(reloaded.withColumn("again", F.lit(True)), "taxi", "left").where(
        F.col("again") | (F.col("batch_id") == batch_id)
    )
    return wanted.select("file_path").union(latest.where("labels").select("file_path"))


def process_batch(batch: DataFrame, batch_id: int, paths: PointStreamPaths, track_lines: DataFrame, label_lines: DataFrame) -> None:
    """Add the points of newly listed files to the table, and those of taxis whose older points change."""
    spark = batch.sparkSession
    own = f"batch_id={batch_id}"
    batch.select(*TREE_FILES_SCHEMA.names).write.mode("overwrite").parquet(f"{paths.files}/{own}")
    listed = _read(spark, paths.files, TREE_FILES_SCHEMA).where(F.col("batch_id") <= batch_id)
    listed = listed.select(*listed.columns, *file_kinds(F.col("file_path"))).where("taxi is not null")
    touched = listed.where(F.col("batch_id") == batch_id).select("taxi").distinct()
    files = stored(listed.join(touched, "taxi", "left_semi"), "files-of-touched-taxis")
    reloaded = stored(_reloaded_taxis(files, batch_id), "reloaded-taxis")

    to_load = _files_to_load(files, reloaded, batch_id)
    tree = TreeTables(stored(to_load, "files-to-load"), track_lines, label_lines)
    load_trajectories(tree).write.mode("overwrite").parquet(f"{paths.points}/{own}")
    # The row without a taxi says that the batch is complete.
    mark = spark.range(1).select(F.lit(None).cast("long").alias("taxi"))
    reloaded.union(mark).write.mode("overwrite").parquet(f"{paths.notes}/{own}")


def start_points_stream(
    listing: DataFrame,
    paths: PointStreamPaths,
    track_lines: DataFrame,
    label_lines: DataFrame,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over a streaming frame of listed files (``file_path, size_bytes, modified_at``).

    A file's lines must be in ``track_lines`` or ``label_lines`` once it is listed.
    """
    writer = listing.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, paths, track_lines, label_lines)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_point_table(spark: SparkSession, paths: PointStreamPaths) -> DataFrame:
    """The labelled points of all complete batches (none before the first)."""
    if is_missing(spark, paths.notes):
        return spark.createDataFrame([], POINTS_SCHEMA)
    notes = _read(spark, paths.notes, T.StructType([T.StructField("taxi", T.LongType())]))
    complete = notes.where("taxi is null").select("batch_id")
    since = notes.groupBy("taxi").agg(F.max("batch_id").alias("since")).where("taxi is not null")
    points = _read(spark, paths.points, POINTS_SCHEMA).join(complete, "batch_id", "left_semi")
    current = points.join(since, "taxi", "left").where(F.col("since").isNull() | (F.col("batch_id") >= F.col("since")))
    return current.select(*POINTS_SCHEMA.names)
