"""Steps kept in shared storage, so that later steps read them instead of recomputing."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import state_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name that no other run uses, below the session's checkpoint folder."""
    return f"{state_root(spark)}/steps/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back.

    It cuts the lineage, outlives lost executors, and gives adaptive execution
    a plain scan, so that joins to an aggregate can be split when a key is hot.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_version(df: DataFrame, path: str) -> DataFrame:
    """``df`` saved as a new version below ``path`` and read back.

    Earlier versions stay, and so do the frames that read them.
    """
    version = f"{path}/version={time.time_ns()}"
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest table saved below ``path``; fails when there is none."""
    versions = spark.read.parquet(path)
    if "version" not in versions.columns:
        return versions
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).drop("version")
