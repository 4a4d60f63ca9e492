"""Session settings the library relies on.

All instants are UTC: month truncation, calendar boundaries and the
wall-clock date of a timestamp are computed in the session time zone, so it
must be UTC. Adaptive execution is left on so skewed joins are split and
small shuffled sides become broadcasts at run time, after their real size is
known.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job depends on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tarnlake") -> SparkSession:
    """Create a local session for tests and command-line runs (UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written run tables.

    The cluster names it in ``spark.checkpoint.dir``. Where that is unset, a
    local session gets a fresh folder under the system temp dir; a cluster
    session stops, since its executors could not see such a folder.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="tarnlake-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(current)
    return current.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
