"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "courierlens", driver_memory: str | None = None
) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, adaptive execution on, no UI.

    ``driver_memory`` matters in local mode, where the driver JVM also runs every
    task; it only takes effect if no JVM has been started yet.
    """
    builder = SparkSession.builder
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  Only a
    local-mode session without the setting gets a private folder of its own,
    so that tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="courierlens-"))
        found = sc.getCheckpointDir()
    return found


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/courierlens/{purpose}/{uuid.uuid4().hex}"


def tables_dir(spark: SparkSession, root: str) -> str:
    """Where the reporting tables built from the sources below ``root`` live.

    ``spark.courierlens.tablesDir`` if set, else below the checkpoint folder;
    either way one sub-folder per source root, so tables built from different
    source sets never mix.
    """
    configured = spark.conf.get("spark.courierlens.tablesDir", None)
    base = (configured or f"{checkpoint_root(spark).rstrip('/')}/courierlens/tables").rstrip("/")
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{base}/{tag}"
