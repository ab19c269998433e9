"""Session construction and shared work folders.

Jobs that cut lineage, keep streaming checkpoints or publish tables need a
folder every executor can reach. That folder is the cluster's
``spark.checkpoint.dir``; this module reads it from the session and only
falls back to a fresh local folder when the session runs in local mode and no
folder was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "fleetlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder, from ``spark.checkpoint.dir``.

    When the setting is absent and the session is local (tests, laptops), a new
    folder is made under the system temp folder and recorded in the session, so
    later calls agree. On a cluster an absent setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="fleetlens-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def published_dir(spark: SparkSession) -> str:
    """Where jobs publish tables and models for later jobs to find."""
    return f"{shared_dir(spark)}/published"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if not done yet."""
    root = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
