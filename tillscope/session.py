"""Spark session settings and shared scratch locations.

Every job in the package runs on an existing ``SparkSession``. ``build_session``
makes one with the settings the jobs are tuned for (AQE on, UTC session zone,
ANSI on, UI off); on a cluster, pass your own session instead.

Intermediate tables that cut lineage are written under the cluster's shared
``spark.checkpoint.dir``. When it is unset and Spark runs in local mode, a fresh
folder under the system temp directory is used; on a cluster an unset
checkpoint directory is an error, because a machine-local folder would not
survive the loss of that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tillscope") -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Master and shuffle partitions stay as ``spark-submit`` or the cluster's
    settings have them, unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory, set for local runs when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder that all executors can reach"
        )
    local = tempfile.mkdtemp(prefix="tillscope-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint directory for one run's tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a table is read by several later jobs (ranking passes, model
    fits), so that the scan and shuffles behind it are not repeated and a lost
    executor does not force them to be recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
