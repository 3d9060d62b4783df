"""Session settings and the shared work folder for outputs and lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: AQE re-plans joins and coalesces small
# partitions at run time, skew-join splits hot partitions, and timestamps are
# wall-clock values without zone, so the session zone is pinned.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming dedupe keeps every event id seen; RocksDB keeps that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.showConsoleProgress": "false",
}

# Spark counts 4 MB for opening a file, which deals tasks nearly equal numbers of small files, so that
# one task gets all the long ones; and it lists each of many given paths in a task of its own.
MANY_SMALL_FILES = {
    "spark.sql.files.openCostInBytes": str(64 * 1024),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def build_session(master: str | None = None, app_name: str = "peerscope", conf: dict | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def small_file_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark``, which stays as it is, that deals small files to tasks by their bytes."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **MANY_SMALL_FILES}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own,
    which is then also registered as the checkpoint dir.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return str(configured)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="peerscope-work-"))
    return str(sc.getCheckpointDir())


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the work root, unique to this call."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
