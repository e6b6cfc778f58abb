"""Spark session helpers shared by jobs, tests and command-line entry points."""

from __future__ import annotations

import os
import tempfile
import uuid as _uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "shelfwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are UTC wall clock, AQE is on so shuffle partition counts and
    skewed joins are re-planned at run time.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    ``spark.checkpoint.dir`` is read from the session; a directory set later
    with ``SparkContext.setCheckpointDir`` counts as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    return base or spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for job outputs under the checkpoint root.

    A cluster must name a shared folder in ``spark.checkpoint.dir``.  Only a
    local-mode session (one machine) without one gets a scratch folder.
    """
    base = checkpoint_root(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="shelfwise-"))
    return f"{base.rstrip('/')}/{name}-{_uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, local_default: str) -> str:
    """Use the session's checkpoint root; set ``local_default`` only where none is set."""
    base = checkpoint_root(spark)
    if not base:
        os.makedirs(local_default, exist_ok=True)
        spark.sparkContext.setCheckpointDir(local_default)
        base = spark.sparkContext.getCheckpointDir() or local_default
    return base


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point it at the checkpoint root.

    Uses the session's setting; only a local-mode session without one gets a
    scratch folder, a cluster without one is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = checkpoint_root(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        base = tempfile.mkdtemp(prefix="shelfwise-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base
