"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and partition counts from runtime sizes,
# splits skewed partitions, and timestamps are read in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "reelframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark runs in local
    mode, a fresh private folder is created and registered; on a cluster an unset value is an
    error, because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="reelframe-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique path below :func:`work_dir` for one run of a job."""
    base = work_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
