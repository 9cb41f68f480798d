"""Locating and reading the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Version of the layout of persistent job state; a new layout starts fresh.
STATE_LAYOUT = "ratewise-state-v2"

RATING_LOG_COLUMNS = ["event_id", "user_id", "item_id", "rating", "rated_at", "loaded_at", "client"]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_log")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_requests")


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def read_editor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "editor_pairs")


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_files")


def state_root(spark: SparkSession) -> str:
    """Shared folder for persistent job state: the session's checkpoint folder.

    Persistent tables (merged ratings, saved models, streaming state) live
    under ``spark.checkpoint.dir``, which a cluster points at shared storage.
    On a local master with no folder configured, a fresh temporary folder is
    taken; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job state")
        import tempfile

        root = tempfile.mkdtemp(prefix="ratewise-state-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def state_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job's state for one input folder, below :func:`state_root`."""
    import hashlib

    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{state_root(spark)}/{STATE_LAYOUT}/{job}/{tag}"
