"""Session helpers: a local session for scripts and tests, and the shared work folder.

Jobs that write intermediate or output tables put them under the session's
shared work folder: ``trailkit.work.dir`` when set, else the cluster's
``spark.checkpoint.dir``. Only a local session without either setting gets a
fresh folder of its own, because a machine-local folder is wrong on a cluster.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "trailkit.work.dir"


def local_session(cores: int = 8, app: str = "trailkit", **conf: str) -> SparkSession:
    """A local session with settings suited to small runs (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Rows here are CPU-heavy (track text up to tens of KB): keep small
        # shuffles spread over the cores instead of merging them into 1 MB.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables this library writes.

    Order: ``trailkit.work.dir``, then ``spark.checkpoint.dir``. A local-mode
    session with neither gets a new temporary folder, recorded in both
    settings; a cluster session with neither is an error.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{configured.rstrip('/')}/checkpoints")
        return configured
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    ckpt_conf = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt_conf:
        return ckpt_conf
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or trailkit.work.dir) to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="trailkit-")
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under :func:`work_dir`."""
    base = work_dir(spark).rstrip("/")
    return "/".join([base, "trailkit", *parts])
