"""Session settings and the shared working folder that write jobs use."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


STATIC_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"

#: The most bytes that a task takes from files or from a shuffle. Parquet holds a trip in some 25 bytes and a
#: shuffle in 30 to 80, but a sort needs about 300, so a part of Spark's default size often doesn't fit its task's memory.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job relies on.

    The session time zone is pinned to UTC (trip months and minutes assume
    it). With adaptive execution on, join sides are broadcast only when their
    measured size after a shuffle is under the adaptive threshold: planning-
    time estimates, which for compressed Parquet can undershoot, no longer
    decide a broadcast. Unless the session sets the size of a task's part itself,
    ``TASK_BYTES`` keeps it small enough to be sorted in memory.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, size in TASK_BYTES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        static = spark.conf.get(STATIC_BROADCAST)
        if static != "-1":
            if spark.conf.get(ADAPTIVE_BROADCAST, None) in (None, ""):
                spark.conf.set(ADAPTIVE_BROADCAST, static)
            spark.conf.set(STATIC_BROADCAST, "-1")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. In
    local mode, when it is unset, a private folder is made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="farebox-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"
