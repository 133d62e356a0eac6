"""Session settings the jobs rely on, and where jobs keep their working files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings whose values change results, not only speed.
#  - A record that repeats a JSON key counts by its last occurrence, so the
#    variant parser must accept duplicate keys and keep the last one.
#  - All event times are read and written as UTC wall-clock time.
RESULT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only affect the physical plan. They are applied when unset.
PLAN_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; returns the same session."""
    for key, value in RESULT_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in PLAN_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _ensure_checkpoint_dir(spark)
    return spark


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context at the configured checkpoint folder.

    Without ``spark.checkpoint.dir`` a local-mode session (one machine is the
    whole cluster) gets a fresh folder of its own; on a cluster the setting
    stays required, since a folder on one machine is not shared.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickweave-checkpoints-"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints, sinks and cut lineage all live below it, so that a
    lost executor or a restarted driver finds them again.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and outputs")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickweave/{job}/{uuid.uuid4().hex}"
