"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and accept JSON objects that repeat a key.

    Dates are bucketed from UTC instants and timestamps are compared across
    sources, so every job runs with a UTC session zone.  Of a repeated key the
    last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; a job that materialises tables needs it
    set, since a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/quoteflow/{name}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """The path's Hadoop file system and the path on it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder."""
    fs, hpath = _located(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


