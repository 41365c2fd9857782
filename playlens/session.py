"""Session helpers: a local session for development and shared scratch folders.

Jobs that must cut lineage or write intermediate tables do so under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a machine-local
temporary folder.  :func:`scratch_path` hands out a fresh sub-folder per call.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "playlens") -> SparkSession:
    """A local-mode session with the settings the jobs assume (AQE on, UI off, UTC).

    When no checkpoint folder is configured, one is created under the system temporary
    folder; this is only meant for local runs, where the machine is the cluster.
    """
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        return current
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark) or folder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder configured on the session, or None."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder; only a session that runs on one
    machine may leave that folder unset."""
    base = checkpoint_dir(spark)
    if not base and spark.sparkContext.master.startswith("local["):
        base = ensure_checkpoint_dir(spark)  # one machine: its temporary folder reaches every task
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
