"""Jobs over the legacy CSV exports: strict read, quarantine and restartable ingest."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ratewise.sources import legacy_csv as lc
from ratewise.sources.tables import read_rating_files, state_path

_TRIM = r"'^[ \t\r]+|[ \t\r]+$'"


def _field(k: int) -> str:
    return f"regexp_replace(coalesce(string_split(line, ',')[{k + 1}], ''), {_TRIM}, '', 'g')"


_PARSED_SQL = f"""SELECT file_name, line_no, line,
  len(string_split(line, ',')) AS n_fields,
  regexp_full_match({_field(0)}, '[+-]?[0-9]+') AS ok_user,
  regexp_full_match({_field(1)}, '[+-]?[0-9]+') AS ok_item,
  regexp_full_match({_field(2)}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST({_field(2)} AS DOUBLE)) AS ok_rating,
  TRY_CAST({_field(0)} AS BIGINT) AS user_id, TRY_CAST({_field(1)} AS BIGINT) AS item_id,
  TRY_CAST({_field(2)} AS DOUBLE) AS rating
FROM rating_files WHERE line_no > 1"""

RATING_FILE_REJECTS_SQL = f"""SELECT file_name, line_no, line,
  CASE WHEN n_fields < 3 THEN 'too_few_fields' WHEN NOT ok_user OR user_id IS NULL THEN 'bad_user_id'
       WHEN NOT ok_item OR item_id IS NULL THEN 'bad_item_id' ELSE 'bad_rating' END AS reason
FROM ({_PARSED_SQL})
WHERE NOT (n_fields >= 3 AND ok_user AND user_id IS NOT NULL AND ok_item AND item_id IS NOT NULL AND coalesce(ok_rating, false))"""

READ_RATINGS_SQL = f"""WITH bad AS (SELECT DISTINCT file_name FROM ({RATING_FILE_REJECTS_SQL})),
chosen AS (SELECT min(file_name) AS file_name FROM rating_files WHERE file_name NOT IN (SELECT file_name FROM bad))
SELECT line_no, user_id, item_id, rating FROM ({_PARSED_SQL}) WHERE file_name = (SELECT file_name FROM chosen)"""

INGEST_RATING_FILES_SQL = f"""SELECT file_name, line_no, user_id, item_id, rating FROM ({_PARSED_SQL})
WHERE n_fields >= 3 AND ok_user AND user_id IS NOT NULL AND ok_item AND item_id IS NOT NULL AND coalesce(ok_rating, false)"""


def first_clean_file(rating_files: DataFrame) -> str | None:
    """Name of the first export (by name) without malformed lines; one value to the driver."""
    bad = lc.rating_file_rejects(rating_files).select("file_name").distinct()
    clean = rating_files.select("file_name").distinct().join(bad, "file_name", "left_anti")
    row = clean.agg(F.min("file_name").alias("f")).first()
    return row["f"] if row else None


def read_ratings(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Strict read of one export (the first clean one when none is named); fails on a malformed line."""
    files = read_rating_files(spark, data_dir)
    if file_name is None:
        file_name = first_clean_file(files)
        if file_name is None:
            raise ValueError("no export without malformed lines")
    return lc.read_ratings(files, file_name)


def rating_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed data lines of every export with their first reason."""
    return lc.rating_file_rejects(read_rating_files(spark, data_dir))


class RatingFileIngest:
    """Restartable ingest of exports into a ratings table and a quarantine table.

    Pending files (those not yet recorded as done) are processed together in one
    pass over the lines, or in batches of about ``files_per_batch`` files chosen
    by a hash of the file name. No list of files passes through the driver. Each batch writes its good
    rows and its malformed lines under its own ``batch_id`` partition and then
    records ``(batch_id, file_name)`` for its files in the ``done`` table; that
    record is the commit. Readers keep only rows of committed batches, so a
    batch interrupted before its commit is invisible and its files are simply
    processed again by the next run. A run after completion finds nothing
    pending and adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_batch: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files_per_batch = files_per_batch

    @property
    def ratings_path(self) -> str:
        return f"{self.root}/ratings"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def done_path(self) -> str:
        return f"{self.root}/done"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def done(self) -> DataFrame:
        return self._read(self.done_path, "batch_id string, file_name string")

    def run(self, rating_files: DataFrame, max_batches: int | None = None) -> int:
        """Process pending files; returns the number of batches committed."""
        files = rating_files.select("file_name").distinct()
        pending = files.join(self.done().select("file_name"), "file_name", "left_anti").checkpoint()
        n_pending = pending.count()
        if n_pending == 0:
            return 0
        n_batches = max(1, math.ceil(n_pending / (self.files_per_batch or n_pending)))
        bucket = F.pmod(F.xxhash64("file_name"), F.lit(n_batches))
        committed = 0
        for b in range(n_batches):
            if max_batches is not None and committed >= max_batches:
                break
            chosen = pending.where(bucket == b)
            batch_id = uuid.uuid4().hex
            lines = rating_files.join(chosen, "file_name", "left_semi")
            parsed = lc.parse_lines(lc.data_lines(lines)).withColumn("batch_id", F.lit(batch_id))
            (lc.well_formed(parsed).withColumn("batch_id", F.lit(batch_id))
             .write.mode("append").partitionBy("batch_id").parquet(self.ratings_path))
            (lc.malformed(parsed).withColumn("batch_id", F.lit(batch_id))
             .write.mode("append").partitionBy("batch_id").parquet(self.rejects_path))
            chosen.select(F.lit(batch_id).alias("batch_id"), "file_name").write.mode("append").parquet(self.done_path)
            committed += 1
        return committed

    def _committed(self, df: DataFrame) -> DataFrame:
        return df.join(self.done(), ["batch_id", "file_name"], "left_semi")

    def ratings(self) -> DataFrame:
        df = self._read(
            self.ratings_path,
            "file_name string, line_no bigint, user_id bigint, item_id bigint, rating double, batch_id string",
        )
        return self._committed(df).select("file_name", "line_no", "user_id", "item_id", "rating")

    def rejects(self) -> DataFrame:
        df = self._read(
            self.rejects_path, "file_name string, line_no bigint, line string, reason string, batch_id string"
        )
        return self._committed(df).select("file_name", "line_no", "line", "reason")


def ingest_rating_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every export (resuming any earlier run) and return the ingested ratings."""
    ingest = RatingFileIngest(spark, root or state_path(spark, "rating_file_ingest", data_dir))
    ingest.run(read_rating_files(spark, data_dir))
    return ingest.ratings()
