"""Write trips as a trajectory tree: one point file per trip and one labels file per taxi.

File contents are built as Spark rows ``(file_path, line_no, line)``. Each
file is then written by one executor task from rows sorted by line number:
the task streams lines into a temporary name beside the target and renames
it into place when the file is complete, so a retried task replaces rather
than appends. The root may lie on any file system that both Spark and Arrow
reach: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkit.functions.labels import mode_of_call_type
from trailkit.functions.timefmt import SAMPLE_PERIOD_S, day_number, seconds_to_ntz
from trailkit.operators.ranking import rank_within_groups
from trailkit.operators.tracks import drop_empty_trips, parse_polylines
from trailkit.sources.tables import stored

# The six header lines of a point file.
PLT_HEADER = [
    "Geolife trajectory",
    "WGS 84",
    "Altitude is in Feet",
    "Reserved 3",
    "0,2,255,My Track,0,0,2,8421376",
    "0",
]


def tree_lines(trips: DataFrame, tz: str = "UTC") -> DataFrame:
    """All lines of the exported tree as ``file_path, line_no, line``.

    Trips with a null or ``[]`` track are left out. A point file is named by
    taxi and start second; when two trips share a name only the later one in
    file order is written. Every remaining taxi gets a labels file with one
    line per trip with fixes, in file order; a taxi with none gets an empty
    file, marked by a row with ``line_no`` 0 and a null line.
    """
    kept = drop_empty_trips(trips)
    ct = F.col("CALL_TYPE") if "CALL_TYPE" in trips.columns else F.lit(None).cast("string")
    parsed = parse_polylines(kept.select("src_order", "TAXI_ID", "TIMESTAMP", "POLYLINE", ct.alias("_ct")))
    # File names, fixes and labels all read the parsed tracks, never the trips again.
    parsed = stored(parsed.drop("POLYLINE"), "tracks-to-export")
    start = seconds_to_ntz(F.col("TIMESTAMP"), tz)
    taxi_dir = F.concat(F.lit("taxi_"), F.col("TAXI_ID").cast("string"))
    with_path = parsed.withColumn(
        "_plt", F.concat(taxi_dir, F.lit("/Trajectory/"), F.translate(start.cast("string"), "-: ", ""), F.lit(".plt"))
    )

    with_fixes = with_path.filter(F.col("num_points") >= 1)
    winners = with_fixes.groupBy("_plt").agg(F.max("src_order").alias("src_order"))
    chosen = with_fixes.join(winners, ["_plt", "src_order"], "left_semi")
    fixes = chosen.select("_plt", "TIMESTAMP", F.posexplode("track").alias("seq", "fix"))
    secs = F.col("TIMESTAMP") + F.col("seq").cast("long") * SAMPLE_PERIOD_S
    t = seconds_to_ntz(secs, tz)
    point_lines = fixes.select(
        F.col("_plt").alias("file_path"),
        (F.col("seq") + len(PLT_HEADER) + 1).cast("int").alias("line_no"),
        F.concat_ws(
            ",",
            F.coalesce(F.get("fix", 1).cast("string"), F.lit("")),
            F.coalesce(F.get("fix", 0).cast("string"), F.lit("")),
            F.lit("0"),
            F.lit("0"),
            day_number(secs).cast("string"),
            # Cut from the text form: formatting functions would go through the session's time zone.
            F.substring(t.cast("string"), 1, 10),
            F.substring(t.cast("string"), 12, 8),
        ).alias("line"),
    )

    labels_path = F.concat(taxi_dir, F.lit("/labels.txt"))
    # What each file starts with: the header of a point file, or the marker of a labels file.
    header = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), F.lit(h).alias("line")) for i, h in enumerate(PLT_HEADER)])
    marker = F.array(F.struct(F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("line")))
    labels_file = F.struct(labels_path.alias("file_path"), F.lit(False).alias("has_points"))
    point_file = F.struct(F.col("_plt").alias("file_path"), F.lit(True).alias("has_points"))
    files = with_path.select(
        F.inline(F.when(F.col("num_points") >= 1, F.array(labels_file, point_file)).otherwise(F.array(labels_file)))
    ).distinct()
    first_lines = files.select("file_path", F.inline(F.when(F.col("has_points"), header).otherwise(marker)))

    end = seconds_to_ntz(F.col("TIMESTAMP") + F.col("num_points").cast("long") * SAMPLE_PERIOD_S, tz)
    label_text = F.concat_ws(
        " ",
        F.translate(start.cast("string"), "-", "/"),
        F.translate(end.cast("string"), "-", "/"),
        mode_of_call_type(F.col("_ct")),
    )
    labelled = rank_within_groups(
        with_fixes.select("TAXI_ID", "src_order", label_text.alias("line"), labels_path.alias("file_path")),
        ["TAXI_ID"],
        "src_order",
        out="_k",
    )
    label_lines = labelled.select("file_path", (F.col("_k") + 1).cast("int").alias("line_no"), "line")
    return first_lines.unionByName(point_lines).unionByName(label_lines)


def _file_uri(spark: SparkSession, root: str) -> str:
    """``root`` with its scheme; without one it lies on the session's default file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    uri = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()
    return re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri))


def _writer(uri: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(uri)
        folders = set()
        current = None
        handle = None
        tmp = None

        def close():
            if handle is not None:
                handle.close()
                files.move(tmp, f"{root}/{current}")

        for batch in batches:
            runs = pc.run_end_encode(batch["file_path"])
            start = 0
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if path != current:
                    close()
                    current = path
                    target = f"{root}/{path}"
                    folder = target.rpartition("/")[0]
                    if folder not in folders:
                        files.create_dir(folder)
                        folders.add(folder)
                    tmp = f"{target}.tmp-{uuid.uuid4().hex}"
                    handle = files.open_output_stream(tmp, buffer_size=1 << 16)
                lines = batch["line"].slice(start, end - start).to_pylist()
                handle.write("".join([f"{line}\n" for line in lines if line is not None]).encode())
                start = end
            # Rows are handed back only after their lines are in the file.
            yield batch.filter(pc.is_valid(batch["line"]))
        close()

    return write


def write_tree(lines: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Write ``file_path, line_no, line`` rows as files under ``root``; returns the lines written.

    The returned frame performs the write when evaluated, so evaluate it once
    (for example with ``checkpoint()``).

    Rows of one file go to one task (hash partitioning on the path) and are
    written in line order; whole files are replaced on rerun.
    """
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions") or "200")
    ordered = lines.repartition(n, "file_path").sortWithinPartitions("file_path", "line_no")
    uri = _file_uri(lines.sparkSession, root)
    return ordered.mapInArrow(_writer(uri), "file_path string, line_no int, line string")
