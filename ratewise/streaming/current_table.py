"""A persistent current-ratings table that grows by appending what each batch changes.

Layout under ``root``:

* ``changes/``  the rows by which each batch changed a current rating, with the
  old rating. The table itself is the greatest ``(rated_at, event_id)`` per key
  over these rows, and running per-user and per-title figures are sums of them.
* ``rejects/``  invalid events, deduplicated by event id on read.
* ``commits/``  one row per finished batch, naming the attempt that wrote it.

Every attempt at a batch writes folders of its own and counts only once its
commit row exists. Nothing is rewritten, so a stop at any point loses nothing:
the batch runs again and the unfinished attempt is ignored. Re-applying events
that were merged before adds no rows, and late events never replace newer ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratewise.functions.validation import event_reject_reason, is_valid_event
from ratewise.sources.rating_log import CURRENT_COLUMNS, latest_per_pair

CHANGES_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, rated_at timestamp, event_id bigint, "
    "old_rating double, is_new boolean, day date, batch_id bigint, attempt string"
)
REJECTS_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at timestamp, reason string, attempt string"
)
COMMITS_SCHEMA = "batch_id bigint, attempt string"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def arrival_day() -> Column:
    """UTC calendar day of ``loaded_at``; events without an arrival time come before all others."""
    return F.coalesce(F.to_date("loaded_at"), F.lit("1970-01-01").cast("date"))


class CurrentRatingsTable:
    def __init__(self, spark: SparkSession, root: str, quarantine: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.quarantine = quarantine

    def _finished(self, kind: str, schema: str) -> DataFrame:
        rows = read_or_empty(self.spark, f"{self.root}/{kind}", schema)
        return rows.join(self.commits().select("attempt"), "attempt", "left_semi")

    # --------------------------------------------------------------- reads
    def current(self) -> DataFrame:
        """The table: user_id, item_id, rating, rated_at, event_id."""
        return latest_per_pair(self.changes().select(*CURRENT_COLUMNS))

    def changes(self) -> DataFrame:
        """Change rows of finished batches."""
        return self._finished("changes", CHANGES_SCHEMA)

    def rejects(self) -> DataFrame:
        return self._finished("rejects", REJECTS_SCHEMA).drop("attempt").dropDuplicates(["event_id"])

    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/commits", COMMITS_SCHEMA)

    def next_batch(self) -> int:
        """A batch id greater than those of all finished batches."""
        last = self.commits().agg(F.max("batch_id")).first()[0]
        return 0 if last is None else last + 1

    # --------------------------------------------------------------- merge
    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Validate raw log rows and merge the valid ones, one arrival day after another.

        The days of a batch are merged in a single job: a day's best event of a
        key is a change if it beats the table and all earlier days of the batch.
        """
        if not self.commits().where(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = f"a{uuid.uuid4().hex}"
        if self.quarantine:
            rejects = events.withColumn("reason", event_reject_reason()).where("reason is not null")
            rejects.select("event_id", "user_id", "item_id", "rating", "rated_at", "reason").write.parquet(
                f"{self.root}/rejects/attempt={attempt}"
            )
        key = ["user_id", "item_id"]
        self._changed(events).select(
            *key, "new.rating", "new.rated_at", "new.event_id", F.col("old.rating").alias("old_rating"),
            F.col("old").isNull().alias("is_new"), "day", F.lit(batch_id).cast("long").alias("batch_id"),
        ).write.parquet(f"{self.root}/changes/attempt={attempt}")
        self.spark.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA).write.mode("append").parquet(f"{self.root}/commits")

    def _changed(self, events: DataFrame) -> DataFrame:
        """The best event of each key and day that beats the table and all earlier days: (user_id, item_id, day, new, old, ...)."""
        key, best = ["user_id", "item_id"], F.max(F.struct("rated_at", "event_id", "rating"))
        # One shuffle and one sort by key serve the best events of days and their comparison.
        valid = events.where(is_valid_event()).select(*CURRENT_COLUMNS, arrival_day().alias("day"))
        stored = self.changes().join(valid.select(*key), key, "left_semi").groupBy(*key).agg(best.alias("stored"))
        earlier_days = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        return (
            valid.repartition(*key).groupBy(*key, "day").agg(best.alias("new"))
            .withColumn("earlier", F.max("new").over(earlier_days))
            .join(stored, key, "left")
            .withColumn("old", F.greatest("earlier", "stored"))
            .where("old is null or new > old")
        )
