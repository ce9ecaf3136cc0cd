"""Spark session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs: adaptive execution re-plans joins and shuffle sizes at run
# time (including broadcasting a side only after measuring it), and skewed join partitions are
# split. Timestamps are zone-free, so the session zone is pinned only for display.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Additional settings for a large cluster (hundreds of executors, tens of terabytes of events):
# many initial shuffle partitions that adaptive execution coalesces to about 256 MB each, scan
# splits of the same size, and skew splitting of partitions five times the median.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "carewatch",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Executors and the driver must all see this folder, so the setting is always respected. Only a
    local session may leave it unset; it then gets a fresh local folder. Any other master raises,
    because a folder on one machine would lose data that other machines need.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="carewatch-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


_MADE: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder for a job's staged output, unique across runs."""
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    _MADE.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a staging folder once nothing reads it; only names from ``scratch_path`` of this run."""
    if path not in _MADE:
        raise ValueError(f"{path} was not made by this run")
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
    _MADE.discard(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_version(spark: SparkSession, path: str) -> tuple:
    """Names, lengths and times of change of a table's files; differs once the table is rewritten."""
    fs, p = _fs_path(spark, path)
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)))
