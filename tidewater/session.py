"""Spark session settings and the shared folder that jobs write into.

Jobs that cut lineage, keep a model, or write a new table version put their
files under the folder the cluster names in ``spark.checkpoint.dir``. On a
cluster that folder must be shared storage (HDFS, S3, ...), so it is read from
the session; only a local session without one gets a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    ``shuffle_partitions`` should be sized so that one shuffle partition fits
    in executor memory (roughly input bytes / 128 MB at scale); adaptive
    execution coalesces small partitions and splits skewed ones at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``. A local-mode session without the
    setting gets one fresh temporary folder per process; a cluster session
    without it is an error, because machine-local folders are not visible to
    other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    if "dir" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["dir"] = tempfile.mkdtemp(prefix="tidewater-")
    return _LOCAL_FALLBACK["dir"]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD and DataFrame checkpoints have a folder; returns it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(shared_dir(spark), "checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of one job, under the shared folder.

    Every call gives a fresh name, so a run never writes over a path that an
    earlier run, a caller or the input owns.
    """
    return f"{shared_dir(spark)}/tidewater-{name}-{uuid.uuid4().hex[:12]}"
