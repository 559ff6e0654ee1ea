"""Session defaults and the shared working folder used for stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join splitting,
# runtime broadcast conversion), UTC dates and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tensiolake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``spark.checkpoint.dir`` is only set when neither the caller nor the cluster
    configuration provides one; it then points at a fresh local scratch folder,
    which is only suitable for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a local one only when none is configured."""
    current = checkpoint_dir(spark)
    if current is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="tensiolake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_root(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the shared checkpoint location for one run's stored tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tensiolake/{name or uuid.uuid4().hex}"
