"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "flowcast",
    driver_memory: str = "8g",
) -> SparkSession:
    """Build a session tuned for the flowcast jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and splits skewed join partitions. The web UI stays off. On a cluster,
    set ``spark.sql.shuffle.partitions`` so that one shuffle partition holds
    roughly 128 MB to 256 MB of forecast rows, and name a shared
    ``spark.checkpoint.dir``.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh temporary
    folder, which is then also made its checkpoint folder; a cluster session
    without a shared folder is an error, since a machine-local folder is not
    visible to every executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder on storage shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="flowcast-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/flowcast-runs/{name}-{uuid.uuid4().hex[:12]}"
