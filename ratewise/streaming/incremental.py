"""Day-by-day maintenance of the current ratings and of the similar-title pairs.

The log is applied by UTC arrival day (``loaded_at``), in day order. With each
merged day its number of log rows is recorded. A run merges the days that are
new or have gained rows since, so rows that reach an already merged day late are
not missed, and a restart goes on after the last finished round.

A steady daily run finds one new day. A backlog is merged in one round unless
``days_per_merge`` bounds it; the table records its changes day by day either
way (see :class:`~ratewise.streaming.current_table.CurrentRatingsTable`).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.hashing import SEEDED, HashFamily
from ratewise.operators import similarity as sim
from ratewise.streaming.current_table import CurrentRatingsTable, arrival_day, read_or_empty

DAYS_SCHEMA = "day date, n_rows bigint, batch_id bigint"

Round = list[tuple[datetime.date, int]]


class DayRounds:
    """Arrival days of a log, what has been merged, and the rounds still to do."""

    def __init__(self, spark: SparkSession, root: str, days_per_merge: int | None):
        if days_per_merge is not None and days_per_merge < 1:
            raise ValueError("days_per_merge must be positive")
        self.spark = spark
        self.days_path = f"{root.rstrip('/')}/days"
        self.days_per_merge = days_per_merge

    def merged_days(self) -> DataFrame:
        return read_or_empty(self.spark, self.days_path, DAYS_SCHEMA)

    def last_batch(self) -> int | None:
        return self.merged_days().agg(F.max("batch_id")).first()[0]

    def pending_rounds(self, log: DataFrame) -> list[Round]:
        """Days with rows not merged yet and their row counts, in rounds (only calendar days reach the driver)."""
        merged = self.merged_days().groupBy("day").agg(F.max("n_rows").alias("merged"))
        days = log.groupBy(arrival_day().alias("day")).agg(F.count("*").alias("n_rows")).join(merged, "day", "left")
        ordered = sorted((r.day, r.n_rows) for r in days.where("merged is null or n_rows > merged").collect())
        size = self.days_per_merge or max(1, len(ordered))
        return [ordered[i : i + size] for i in range(0, len(ordered), size)]

    def record(self, days: Round, batch_id: int) -> None:
        rows = [(day, n_rows, batch_id) for day, n_rows in days]
        self.spark.createDataFrame(rows, DAYS_SCHEMA).coalesce(1).write.mode("append").parquet(self.days_path)


def rows_of_days(log: DataFrame, days: Round) -> DataFrame:
    """Log rows that arrived on one of ``days``; the range of days is pushed into the scan."""
    start = datetime.datetime.combine(days[0][0], datetime.time(0), tzinfo=datetime.timezone.utc)
    end = datetime.datetime.combine(days[-1][0], datetime.time(0), tzinfo=datetime.timezone.utc) + datetime.timedelta(days=1)
    loaded = F.col("loaded_at")
    in_range = loaded.isNull() | ((loaded >= F.lit(start)) & (loaded < F.lit(end)))
    chosen = log.sparkSession.createDataFrame([(day,) for day, _ in days], "day date")
    return log.where(in_range).join(chosen, arrival_day() == chosen.day, "left_semi")


class LogMerge:
    """Merge the rating log into a persistent current-ratings table, one arrival day after another."""

    def __init__(self, spark: SparkSession, root: str, days_per_merge: int | None = None):
        self.spark = spark
        self.table = CurrentRatingsTable(spark, root)
        self.rounds = DayRounds(spark, root, days_per_merge)

    def run(self, log: DataFrame, max_rounds: int | None = None) -> int:
        """Merge pending days; returns the number of rounds."""
        rounds = self.rounds.pending_rounds(log)[:max_rounds]
        for days in rounds:
            batch_id = self.table.next_batch()
            self.table.merge(rows_of_days(log, days), batch_id)
            self.rounds.record(days, batch_id)
        return len(rounds)


class IncrementalSimilarItems:
    """Seeded similar-title pairs kept current as arrival days are merged.

    Each round merges its days into the rater sets (a current-ratings table
    whose change log marks new raters), lowers the signatures of the titles
    that gained raters, and re-verifies only the candidate pairs that involve
    such a title; pairs between untouched titles keep their stored Jaccard,
    because neither rater set changed. A pair leaves the result when a new
    rater joins one of its titles and its Jaccard drops below the threshold.
    Signatures and pairs are written as a new version per round; the round's
    entry in the day log is the commit, and readers use the last committed
    version. New raters are those of every batch since that version, so a stop
    between merging raters and writing pairs leaves none out.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        family: HashFamily = SEEDED,
        *,
        threshold: float = 0.5,
        rows_per_band: int = 2,
        days_per_merge: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.family = family
        self.threshold = threshold
        self.rows_per_band = rows_per_band
        # Rater sets only; invalid events are quarantined by the rating jobs.
        self.raters = CurrentRatingsTable(spark, f"{self.root}/raters", quarantine=False)
        self.rounds = DayRounds(spark, self.root, days_per_merge)

    def _version_path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/v={batch_id}"

    def _last_version(self) -> int | None:
        return self.rounds.last_batch()

    def signatures(self, version: int | None = None) -> DataFrame:
        version = self._last_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], "item_id bigint, signature array<bigint>")
        return self.spark.read.parquet(self._version_path("signatures", version))

    def result(self, version: int | None = None) -> DataFrame:
        version = self._last_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], "item_a bigint, item_b bigint, jaccard double")
        return self.spark.read.parquet(self._version_path("pairs", version))

    def _round(self, rows: DataFrame, batch_id: int) -> None:
        previous = self._last_version()
        self.raters.merge(rows, batch_id)
        since = -1 if previous is None else previous
        new_raters = self.raters.changes().where((F.col("batch_id") > since) & F.col("is_new")).select("user_id", "item_id")
        lowered = sim.minhash_signatures(new_raters, self.family).withColumnRenamed("signature", "_new")
        old_sigs = self.signatures(previous)
        size = self.family.size
        merged = old_sigs.join(lowered, "item_id", "full_outer").select(
            "item_id",
            F.when(F.col("signature").isNull(), F.col("_new"))
            .when(F.col("_new").isNull(), F.col("signature"))
            .otherwise(F.zip_with("signature", "_new", lambda a, b: F.least(a, b)))
            .alias("signature"),
        )
        merged.write.parquet(self._version_path("signatures", batch_id))
        sigs = self.spark.read.parquet(self._version_path("signatures", batch_id))

        touched = lowered.select("item_id")
        bands = sim.lsh_bands(sigs, self.rows_per_band, size)
        touched_bands = bands.join(touched, "item_id", "left_semi")
        other = bands.select(F.col("item_id").alias("_other"), "band", "band_key")
        cands = (
            touched_bands.join(other, ["band", "band_key"])
            .where(F.col("item_id") != F.col("_other"))
            .select(F.least("item_id", "_other").alias("item_a"), F.greatest("item_id", "_other").alias("item_b"))
            .distinct()
        )
        involved = cands.select(F.col("item_a").alias("item_id")).union(cands.select(F.col("item_b").alias("item_id")))
        inter = self.raters.current().select("user_id", "item_id").join(involved, "item_id", "left_semi")
        fresh = sim.filter_similar(sim.score_pairs(cands, inter, min_jaccard=self.threshold), self.threshold)
        kept = (
            self.result(previous)
            .join(touched.withColumnRenamed("item_id", "item_a"), "item_a", "left_anti")
            .join(touched.withColumnRenamed("item_id", "item_b"), "item_b", "left_anti")
            .select("item_a", "item_b", "jaccard")
        )
        kept.unionByName(fresh).write.parquet(self._version_path("pairs", batch_id))

    def run(self, log: DataFrame, max_rounds: int | None = None) -> int:
        """Apply pending days; returns the number of rounds."""
        rounds = self.rounds.pending_rounds(log)[:max_rounds]
        for days in rounds:
            batch_id = self.raters.next_batch()
            self._round(rows_of_days(log, days), batch_id)
            self.rounds.record(days, batch_id)
        return len(rounds)
