"""Session helpers: UTC time zone and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "brandlens", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution stays on so Spark can coalesce small shuffle
    partitions, split skewed join partitions and turn joins against small
    sides into broadcasts from runtime sizes.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every time in the data model is UTC: hours of day, calendar days and the
    stored time text are all read and written in UTC.  Jobs call this before
    building their plans, because Spark binds the zone when a plan is analysed.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (a static setting), or else
    the checkpoint folder set on the SparkContext.  Only when neither is set
    and the session runs in local mode (a single machine, as in tests) does
    this create a private temporary folder and make it the context's
    checkpoint folder, so later calls in the same session share it.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) must name the folder.
        if not path:
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        return path.rstrip("/")
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brandlens-"))
        path = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the working folder for one run of one job."""
    return f"{work_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
