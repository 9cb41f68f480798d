"""Incremental and streaming jobs over the rating log, plus the text output of the search.

Persistent state lives below the session's checkpoint folder
(:func:`ratewise.sources.tables.state_path`), one folder per job and input,
so a second run resumes where the first stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.plans.cleaning import CURRENT_RATINGS_SQL, _VALID
from ratewise.plans.similarity import SIMILAR_ITEMS_SQL, similar_items
from ratewise.sources.sinks import write_similar_pairs as _write_similar_pairs
from ratewise.sources.tables import read_rating_log, state_path
from ratewise.streaming.current_table import CurrentRatingsTable
from ratewise.streaming.incremental import IncrementalSimilarItems, LogMerge
from ratewise.streaming.weekly import WeeklyPopularity
from ratewise.streaming.rating_stream import (
    SignatureStream,
    log_stream,
    running_item_raters,
    running_user_stats,
    stream_into_table,
)

LOG_FILE_PATTERN = "rating_log.parquet"

WRITE_SIMILAR_PAIRS_SQL = f"""SELECT CAST(item_a AS VARCHAR) || ', ' || CAST(item_b AS VARCHAR) || ', ' ||
  CAST(jaccard AS VARCHAR) AS line FROM ({SIMILAR_ITEMS_SQL})"""

STREAMING_USER_STATS_SQL = f"""SELECT user_id, count(*) AS n, sum(rating) AS total, sum(rating) / count(*) AS mean
FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id"""

STREAMING_ITEM_RATERS_SQL = f"""SELECT item_id, count(DISTINCT user_id) AS n_raters, max(rated_at) AS last_rated_at
FROM rating_log WHERE {_VALID} GROUP BY item_id"""

STREAMING_WEEKLY_POPULARITY_SQL = f"""SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week, item_id,
  count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating
FROM (SELECT DISTINCT ON (event_id) * FROM rating_log WHERE {_VALID}) GROUP BY ALL"""


def write_similar_pairs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the classic similar pairs as sorted ``a, b, jaccard`` lines; return the lines."""
    path = path or state_path(spark, "similar_pairs_text", data_dir)
    _write_similar_pairs(similar_items(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def merge_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a persistent current-ratings table by arrival day; return the table."""
    merge = LogMerge(spark, state_path(spark, "merge_rating_log", data_dir))
    merge.run(read_rating_log(spark, data_dir))
    return merge.table.current()


def incremental_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep seeded similar pairs current by arrival day; return the pairs after the last day."""
    job = IncrementalSimilarItems(spark, state_path(spark, "incremental_similar_items", data_dir))
    job.run(read_rating_log(spark, data_dir))
    return job.result()


def _rating_stream_table(spark: SparkSession, data_dir: str) -> CurrentRatingsTable:
    root = state_path(spark, "rating_stream", data_dir)
    table = CurrentRatingsTable(spark, root)
    stream_into_table(log_stream(spark, data_dir, LOG_FILE_PATTERN), table, f"{root}/_stream_checkpoint")
    return table


def streaming_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the current-ratings table; return the table once caught up."""
    return _rating_stream_table(spark, data_dir).current()


def streaming_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user count, total and mean of current ratings, once caught up."""
    return running_user_stats(_rating_stream_table(spark, data_dir))


def streaming_item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct raters and latest rating time per title, once caught up."""
    return running_item_raters(_rating_stream_table(spark, data_dir))


def streaming_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded signatures kept as streaming state; the stored table once caught up."""
    root = state_path(spark, "signature_stream", data_dir)
    job = SignatureStream(spark, root)
    job.run(log_stream(spark, data_dir, LOG_FILE_PATTERN), f"{root}/_stream_checkpoint")
    return job.read()


def streaming_weekly_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating of each title and week, kept by a stream; the figures once caught up."""
    root = state_path(spark, "weekly_popularity", data_dir)
    job = WeeklyPopularity(spark, root)
    job.run(log_stream(spark, data_dir, LOG_FILE_PATTERN), f"{root}/_stream_checkpoint")
    return job.read()
