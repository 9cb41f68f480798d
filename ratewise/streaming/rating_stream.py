"""Structured Streaming over the rating log.

The log is read as a file stream (files in arrival order, rows in storage
order). Each micro-batch is merged into a :class:`CurrentRatingsTable` inside
``foreachBatch``; the stream's checkpoint records the committed offsets, and
the table's commit log makes a replayed batch a no-op, so a restart resumes
without loss or double counting.

Running figures are aggregates over the table's change log:

* per user: ``n`` (titles rated) and ``total`` (sum of current ratings), where
  a re-rating contributes ``new - old`` and only a first rating adds to ``n``;
* per title: the number of distinct raters and the latest rating time.

Per-title MinHash signatures use Spark's own state store instead: a
streaming ``min`` aggregation keyed by title, whose state can only go down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.hashing import SEEDED, HashFamily
from ratewise.functions.validation import is_valid_event
from ratewise.streaming.current_table import CurrentRatingsTable, read_or_empty

LOG_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp, "
    "loaded_at timestamp, client string"
)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever file system Spark reads it from."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def log_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The rating log under ``source_dir`` as a streaming DataFrame.

    ``pattern`` names the log in a folder that holds other tables too. A log
    stored as a folder of part files is streamed from that folder; one stored as
    a single file is picked by its name, as Spark streams folders only.
    """
    if pattern and _is_folder(spark, f"{source_dir.rstrip('/')}/{pattern}"):
        source_dir, pattern = f"{source_dir.rstrip('/')}/{pattern}", None
    reader = spark.readStream.schema(LOG_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_until_caught_up(query_builder, checkpoint: str) -> None:
    """Start a streaming query that processes everything available, then stops."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def stream_into_table(stream: DataFrame, table: CurrentRatingsTable, checkpoint: str) -> None:
    """Merge every available micro-batch of ``stream`` into ``table``."""
    builder = stream.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id))
    run_until_caught_up(builder, checkpoint)


def running_user_stats(table: CurrentRatingsTable) -> DataFrame:
    """Per user: titles with a current rating, their total and mean, from the change log.

    Half-star ratings are summed as exact integers, so the running total
    equals a fresh sum over the current ratings.
    """
    ch = table.changes()
    half = F.round(F.col("rating") * 2).cast("long") - F.coalesce(
        F.round(F.col("old_rating") * 2).cast("long"), F.lit(0)
    )
    agg = ch.groupBy("user_id").agg(
        F.count_if("is_new").alias("n"),
        F.sum(half).alias("_half_total"),
    )
    return agg.select(
        "user_id",
        F.col("n").cast("long").alias("n"),
        (F.col("_half_total") / 2.0).alias("total"),
        (F.col("_half_total") / (2.0 * F.col("n"))).alias("mean"),
    )


def running_item_raters(table: CurrentRatingsTable) -> DataFrame:
    """Per title: distinct raters with a valid event and the latest valid rating time."""
    return table.changes().groupBy("item_id").agg(
        F.count_if("is_new").cast("long").alias("n_raters"),
        F.max("rated_at").alias("last_rated_at"),
    )


class SignatureStream:
    """Per-title MinHash signatures maintained by a streaming min aggregation.

    Spark keeps the running minima in its state store, keyed by title. Each
    micro-batch appends the titles whose signature changed (update mode).
    Minima only fall, so the signature of a title is the least value of each
    position over its rows, and rows written twice after a failure do no harm.
    """

    def __init__(self, spark: SparkSession, root: str, family: HashFamily = SEEDED):
        self.spark = spark
        self.table_path = f"{root.rstrip('/')}/signatures"
        self.family = family
        self.minima = [f"min_{k}" for k in range(family.size)]

    def read(self) -> DataFrame:
        rows = read_or_empty(self.spark, self.table_path, ", ".join(["item_id bigint", *(f"{m} bigint" for m in self.minima)]))
        least = rows.groupBy("item_id").agg(*[F.min(m).alias(m) for m in self.minima])
        return least.select("item_id", F.array(*self.minima).alias("signature"))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        hashes = self.family.hash_columns(F.col("user_id"))
        agg = (
            stream.where(is_valid_event())
            .select("item_id", *[h.cast("long").alias(m) for m, h in zip(self.minima, hashes)])
            .groupBy("item_id")
            .agg(*[F.min(m).alias(m) for m in self.minima])
        )
        append = lambda rows, batch_id: rows.write.mode("append").parquet(self.table_path)
        run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(append), checkpoint)
