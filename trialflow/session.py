"""Session-level helpers: where jobs write their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write tables and lineage cuts under it, so every executor sees the same
    files.  When the setting is missing on a local-mode session (tests, a laptop)
    a private folder is created and registered; on a real cluster a missing
    setting is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="trialflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, the last value counting, instead of rejecting the whole text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused output folder for one run of the job ``name``."""
    return f"{checkpoint_root(spark).rstrip('/')}/trialflow/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem holding ``path`` and the path object (driver-side metadata only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath
