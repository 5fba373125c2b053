"""Session helpers: a tuned SparkSession and shared-folder locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: ANSI SQL semantics (errors instead of
# silent wrap-around), adaptive execution for skew and partition coalescing,
# and zone-free timestamps.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ksiega",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Folder of this library's stored tables: under the session's warehouse."""
    base = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return base.rstrip("/") + "/ksiega"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    ``spark.checkpoint.dir`` is read from the session. On one machine the
    warehouse folder stands in when it is unset; a cluster must name a folder
    that all its executors share.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; returns the folder in use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark)
    sc.setCheckpointDir(folder)
    return folder


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
