"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution to size shuffle partitions at run
time, split skewed join partitions and turn joins with a small measured side
into broadcast joins. Timestamps are read and written in UTC, so arrival days
are UTC calendar days.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target shuffle partition size after coalescing; large enough to avoid
    # tiny tasks, small enough that a partition sorts in executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "ratewise", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus any overrides.

    On a cluster, also set ``spark.checkpoint.dir`` to shared storage: the
    incremental jobs keep their tables and progress below it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark
