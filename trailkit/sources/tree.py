"""Trajectory trees: per-taxi folders of point files and a labels file.

Layout under a root folder::

    taxi_<id>/Trajectory/<yyyyMMddHHmmss>.plt   six header lines, then
                                                 lat,lon,0,alt,days,yyyy-MM-dd,HH:mm:ss
    taxi_<id>/labels.txt                         start end mode, one interval per line

A tree is handled as three tables: ``tree_files`` (every file with its size),
``track_lines`` and ``label_lines`` (``file_path, line_no, line`` of the point
files and label files). :func:`tree_tables_from_folder` builds them from a
real folder; the readers below work on the tables, so bad lines are dropped
one by one and a damaged or empty file never fails a job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailkit.functions.labels import label_of_mode, name_of_label
from trailkit.functions.timefmt import parse_wallclock
from trailkit.operators.once import with_once

HEADER_LINES = 6

_TAXI_DIR = r"^taxi_([0-9]+)/"
_IN_TRAJECTORY = r"^taxi_[0-9]+/Trajectory/[^/]+\.plt$"
_DIRECT_PLT = r"^taxi_[0-9]+/[^/]+\.plt$"
_LABELS = r"^taxi_[0-9]+/labels\.txt$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLT_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_PLT_TIME = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_LABEL_DATE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
_LABEL_TIME = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


@dataclass
class TreeTables:
    """The three tables of one trajectory tree."""

    tree_files: DataFrame
    track_lines: DataFrame
    label_lines: DataFrame


def taxi_of_path(path: F.Column) -> F.Column:
    """Taxi id from the ``taxi_<digits>/`` folder of a relative path; null elsewhere.

    A number too long for an id is no taxi, so such a folder is left out.
    """
    return F.regexp_extract(path, _TAXI_DIR, 1).try_cast("long")


def file_kinds(path: F.Column) -> list[F.Column]:
    """``taxi`` of a file, and whether it is a point file ``in_trajectory``, one ``beside`` that folder, or ``labels``."""
    return [
        taxi_of_path(path).alias("taxi"),
        path.rlike(_IN_TRAJECTORY).alias("in_trajectory"),
        path.rlike(_DIRECT_PLT).alias("beside"),
        path.rlike(_LABELS).alias("labels"),
    ]


def point_files(tree_files: DataFrame) -> DataFrame:
    """The point files to read: ``taxi_<id>/Trajectory/*.plt``, or ``taxi_<id>/*.plt``
    for a taxi that has no point file (not even an empty one) in ``Trajectory/``.
    """
    files = tree_files.select("file_path", *file_kinds(F.col("file_path")))
    files = files.filter("taxi is not null and (in_trajectory or beside)")
    has_traj = files.groupBy("taxi").agg(F.max("in_trajectory").alias("_has"))
    chosen = files.join(has_traj, "taxi").filter("in_trajectory or not _has")
    return chosen.select("file_path", "taxi")


def read_plt_tree(tree_files: DataFrame, track_lines: DataFrame) -> DataFrame:
    """Points of a tree, one row per readable fix line.

    A line after the six header lines is a point when, stripped of surrounding
    white space, it has exactly seven comma-separated fields, fields 1, 2 and
    4 are decimal numbers and fields 6 and 7 are a real date and time. Other
    lines are dropped, never the whole file.
    """
    # File names are stored small but take much memory, so Spark's size estimate would have the driver broadcast them all.
    files = point_files(tree_files).hint("shuffle_hash")
    lines = track_lines.filter(F.col("line_no") > HEADER_LINES)
    fields = F.split(F.trim(F.col("line"), F.lit(" \t\r\n\f\u000b")), ",", -1)
    # The line is split once and its time parsed once; the filter and the
    # output columns read those values instead of re-deriving them.
    split = with_once(lines.join(files, "file_path").select("taxi", "file_path", "line_no", "line"), _f=fields)
    parsed = with_once(
        split.drop("line"), _time=parse_wallclock(F.get("_f", 5), F.get("_f", 6), _PLT_DATE, _PLT_TIME)
    )
    lat, lon, alt = (F.get("_f", i) for i in (0, 1, 3))
    time = F.col("_time")
    ok = (
        (F.size("_f") == 7)
        & lat.rlike(_DECIMAL)
        & lon.rlike(_DECIMAL)
        & alt.rlike(_DECIMAL)
        & time.isNotNull()
    )
    return parsed.filter(ok).select(
        "taxi",
        time.alias("time"),
        lat.cast("double").alias("lat"),
        lon.cast("double").alias("lon"),
        alt.cast("double").alias("alt"),
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
    )


def read_label_files(tree_files: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Intervals of the per-taxi ``labels.txt`` files, in file order (``label_order = line_no``).

    A stripped line is split on single spaces; it is kept when it has at
    least five tokens, tokens 1-2 and 3-4 are valid ``y/M/d H:m:s`` times
    (zero padding optional) and token 5 names the mode. Extra tokens are
    ignored. A taxi without a labels file simply has no intervals.
    """
    files = tree_files.filter(F.col("file_path").rlike(_LABELS)).select("file_path").hint("shuffle_hash")
    tokens = F.split(F.trim(F.col("line"), F.lit(" \t\r\n\f\u000b")), " ", -1)
    # A semi-join keeps the (possibly very long) labels file of one taxi
    # spread over the line table's own partitions.
    listed = label_lines.filter(F.col("file_path").rlike(_LABELS)).join(files, "file_path", "left_semi")
    split = with_once(
        listed.select(taxi_of_path(F.col("file_path")).alias("taxi"), "file_path", "line_no", "line"), _t=tokens
    )
    t = with_once(
        split.drop("line"),
        _start=parse_wallclock(F.get("_t", 0), F.get("_t", 1), _LABEL_DATE, _LABEL_TIME, "/"),
        _end=parse_wallclock(F.get("_t", 2), F.get("_t", 3), _LABEL_DATE, _LABEL_TIME, "/"),
    )
    start = F.col("_start")
    end = F.col("_end")
    mode = F.get("_t", 4)
    label = label_of_mode(mode)
    return t.filter(F.col("taxi").isNotNull() & (F.size("_t") >= 5) & start.isNotNull() & end.isNotNull()).select(
        "taxi",
        F.col("line_no").cast("int").alias("label_order"),
        start.alias("start_time"),
        end.alias("end_time"),
        mode.alias("mode"),
        label.alias("label"),
        name_of_label(label).alias("label_name"),
        "file_path",
    )


def encode_labels(modes: DataFrame, mode_col: str = "mode") -> DataFrame:
    """One row per distinct mode text with its label id and canonical name (0 / unknown otherwise)."""
    distinct = modes.select(F.col(mode_col).alias("mode")).distinct()
    label = label_of_mode(F.col("mode"))
    return distinct.select("mode", label.alias("label"), name_of_label(label).alias("label_name"))


def tree_tables_from_folder(spark: SparkSession, root: str) -> TreeTables:
    """List and read a trajectory tree on a shared file system into its three tables.

    Files are listed with sizes through the ``binaryFile`` source without
    reading content; zero-byte files, which scans skip, come from the file
    index and get size 0 (their time is unknown and left null). Point and
    label files are read whole and split into numbered lines on the executors.
    """
    base = root.rstrip("/") + "/"
    source = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    # The scan skips zero-byte files, but the file index still names them.
    every = spark.createDataFrame([(p,) for p in source.inputFiles()], "path string")
    listed = source.select(
        _relative(F.col("path"), base).alias("file_path"),
        F.col("length").cast("long").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    tree_files = every.select(_relative(F.col("path"), base).alias("file_path")).join(listed, "file_path", "left").select(
        "file_path", F.coalesce(F.col("size_bytes"), F.lit(0)).cast("long").alias("size_bytes"), "modified_at"
    )

    def lines_of(glob: str) -> DataFrame:
        text = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .text(base, wholetext=True)
            .select(_relative(F.col("_metadata.file_path"), base).alias("file_path"), "value")
        )
        body = F.regexp_replace(F.col("value"), r"\n$", "")
        exploded = text.filter(F.length("value") > 0).select(
            "file_path", F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line")
        )
        return exploded.select(
            "file_path",
            (F.col("_pos") + 1).cast("int").alias("line_no"),
            F.regexp_replace(F.col("line"), r"\r$", "").alias("line"),
        )

    return TreeTables(tree_files, lines_of("*.plt"), lines_of("labels.txt"))


def _relative(path: F.Column, base: str) -> F.Column:
    """Path relative to the tree root, whatever URI scheme the listing reports."""
    plain = F.regexp_replace(path, r"^file:(//)?", "")
    root = base.replace("file://", "").replace("file:", "")
    return F.when(plain.startswith(root), F.substring(plain, len(root) + 1, 1 << 20)).otherwise(
        F.regexp_extract(path, r"(taxi_[0-9]+/.*|[^/]+)$", 1)
    )


def track_file_audit(tree_files: DataFrame, track_lines: DataFrame, max_files: int = 3, head_lines: int = 10) -> DataFrame:
    """Per taxi folder: point-file count and labels size, plus the first ``max_files``
    point files of ``Trajectory/`` by path with size, emptiness and first lines.

    Zero-byte files, which a point read skips, are listed here. A taxi with no
    such file gives one row with null file fields.
    """
    files = tree_files.select(
        "file_path", "size_bytes", taxi_of_path(F.col("file_path")).alias("taxi")
    ).filter(F.col("taxi").isNotNull())
    traj = files.filter(F.col("file_path").rlike(_IN_TRAJECTORY))
    per_taxi = files.groupBy("taxi").agg(
        F.count_if(F.col("file_path").rlike(_IN_TRAJECTORY)).alias("plt_files"),
        F.max(F.when(F.col("file_path").rlike(_LABELS), F.col("size_bytes"))).alias("labels_bytes"),
    )
    # row_number() <= k plans as a map-side WindowGroupLimit, so a taxi with
    # very many files is cut to k rows per task before the shuffle.
    ranked = traj.withColumn(
        "file_rank", F.row_number().over(Window.partitionBy("taxi").orderBy("file_path"))
    ).filter(F.col("file_rank") <= max_files)
    heads = (
        track_lines.filter(F.col("line_no") <= head_lines)
        .join(ranked.select("file_path"), "file_path")
        .groupBy("file_path")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_h"))
    )
    detail = ranked.join(heads, "file_path", "left").select(
        "taxi",
        F.col("file_rank").cast("int").alias("file_rank"),
        "file_path",
        "size_bytes",
        (F.col("size_bytes") == 0).alias("is_empty"),
        F.coalesce(F.transform("_h", lambda s: s["line"]), F.array().cast("array<string>")).alias("head"),
    )
    return per_taxi.join(detail, "taxi", "left").select(
        "taxi", "plt_files", "labels_bytes", "file_rank", "file_path", "size_bytes", "is_empty", "head"
    )
