"""Session settings and the shared working folder of a job.

Jobs keep UTC wall-clock semantics (timestamps are stored as UTC without a zone) and rely on
adaptive query execution to coalesce small shuffles, convert joins to broadcast only after it
has measured the build side, and split skewed join partitions at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Merge session windows before the shuffle, so a hot key sends sessions instead of rows.
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
    # Broadcast a join side only after adaptive execution has measured it, never on an estimate:
    # per-unit and per-bucket tables grow with the fleet, and a wrong guess would ship a large
    # table to every executor. Explicit broadcast hints stay for inputs of fixed size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job depends on (idempotent)."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep tables, models and checkpoints.

    A cluster names it in ``spark.checkpoint.dir``; it is used as given. Only when nothing is
    set (a local session, as in tests) is a fresh local folder created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="fleethealth-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local-only helpers can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path
