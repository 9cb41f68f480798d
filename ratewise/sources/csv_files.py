"""CSV files at a given path: ratings, and prediction requests of two columns.

Line 1 of every file is a header and is dropped unread. The other lines are
read strictly: one that is malformed makes the job fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.validation import is_valid_event
from ratewise.sources import rating_log
from ratewise.sources.legacy_csv import parse_lines, parse_user_items, strict


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of each file, the first as null: (file, position, line).

    ``position`` grows along a file and is unique over all files.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )
    headers = lines.where("start = 0").groupBy("file").agg(F.min("position").alias("position")).withColumn("header", F.lit(True))
    return lines.join(headers, ["file", "position"], "left").select("file", "position", F.when(F.col("header").isNull(), F.col("value")).alias("line"))


def _data(parsed: DataFrame) -> DataFrame:
    """Parsed lines without headers, none of which may be malformed.

    Spark may check lines before it drops the headers, so a header is no failure in itself.
    """
    parsed = parsed.withColumn("reason", F.when(F.col("line").isNotNull(), F.col("reason")))
    return strict(parsed, F.col("file")).where(F.col("line").isNotNull())


def read_user_items(spark: SparkSession, path: str) -> DataFrame:
    """User and title ids, the first two fields of every data line."""
    return _data(parse_user_items(csv_lines(spark, path))).select("user_id", "item_id")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """User id, title id and rating, the first three fields of every data line, with its file and position."""
    return _data(parse_lines(csv_lines(spark, path))).select("file", "position", "user_id", "item_id", "rating")


def load_ratings(spark: SparkSession, path: str, csv: bool = False) -> DataFrame:
    """Each user's current rating of each title, from a rating log or from CSV files.

    CSV lines carry no time that can be relied on: of several ratings of one
    title by one user, the last line of the last file by name counts.
    """
    if not csv:
        return rating_log.current_ratings(spark.read.parquet(path))
    valid = read_ratings(spark, path).where(is_valid_event())
    return valid.groupBy("user_id", "item_id").agg(F.max_by("rating", F.struct("file", "position")).alias("rating"))


def load_requests(spark: SparkSession, path: str, csv: bool = False) -> DataFrame:
    """Prediction requests from a table or from CSV files, whose lines are numbered in their order within a file."""
    if not csv:
        return spark.read.parquet(path)
    requests = _data(parse_user_items(csv_lines(spark, path)))
    return requests.select(F.col("position").alias("request_id"), "user_id", "item_id")
