"""Jobs over the rating log: current ratings, quarantine, profile, training set.

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import ratings as rops
from ratewise.operators import similarity as sim
from ratewise.sources import rating_log as rl
from ratewise.sources.tables import read_rating_log, read_requests

_VALID = "item_id IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

CURRENT_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, rated_at, event_id FROM (
  SELECT user_id, item_id, rating, rated_at, event_id,
         row_number() OVER (PARTITION BY user_id, item_id
                            ORDER BY rated_at DESC, event_id DESC) AS rn
  FROM rating_log WHERE {_VALID}
) WHERE rn = 1
"""

RATING_LOG_REJECTS_SQL = f"""
SELECT DISTINCT event_id, user_id, item_id, rating, rated_at,
  CASE WHEN item_id IS NULL THEN 'null_item'
       WHEN rating IS NULL THEN 'null_rating'
       WHEN isnan(rating) THEN 'nan_rating'
       ELSE 'off_scale' END AS reason
FROM rating_log WHERE NOT coalesce({_VALID}, false)
"""

HOLDOUT_TRAINING_SQL = f"""
SELECT c.user_id, c.item_id, c.rating FROM ({CURRENT_RATINGS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM rating_requests q
                  WHERE q.user_id = c.user_id AND q.item_id = c.item_id)
"""

TO_INTERACTIONS_SQL = f"SELECT DISTINCT user_id, item_id FROM rating_log WHERE {_VALID}"

DISTINCT_USERS_SQL = f"""
SELECT user_id, count(DISTINCT item_id) AS n_items FROM rating_log WHERE {_VALID} GROUP BY user_id
"""

ITEM_USERS_SQL = f"""
SELECT item_id, list_sort(list(DISTINCT user_id)) AS users, count(DISTINCT user_id) AS n_users
FROM rating_log WHERE {_VALID} GROUP BY item_id
"""

RATING_LOG_PROFILE_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM rating_log),
cur AS (SELECT user_id, item_id, count(*) AS n FROM ev WHERE {_VALID} GROUP BY user_id, item_id)
SELECT
  (SELECT count(*) FROM rating_log) AS n_rows,
  (SELECT count(*) FROM ev) AS events,
  (SELECT count(*) FROM rating_log) - (SELECT count(*) FROM ev) AS redelivered,
  (SELECT count(*) FROM ev WHERE NOT coalesce({_VALID}, false)) AS rejected,
  (SELECT count(*) FROM ev WHERE {_VALID}) AS valid,
  (SELECT count(*) FROM cur) AS pairs,
  (SELECT count(*) FROM cur WHERE n >= 2) AS rerated_pairs,
  (SELECT count(DISTINCT user_id) FROM cur) AS users,
  (SELECT count(DISTINCT item_id) FROM cur) AS items,
  (SELECT count(*) FROM ev WHERE loaded_at > rated_at + INTERVAL 86400 SECOND) AS late,
  (SELECT count(*) FROM ev WHERE loaded_at < rated_at) AS early
"""


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each title (valid events, latest wins)."""
    return rl.current_ratings(read_rating_log(spark, data_dir))


def rating_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rating events, once each, with the first rule they break."""
    return rl.rating_log_rejects(read_rating_log(spark, data_dir))


def rating_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality profile of the rating log."""
    return rl.rating_log_profile(read_rating_log(spark, data_dir))


def holdout_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings minus every requested (user, title) pair."""
    current = current_ratings(spark, data_dir)
    return rops.holdout(current, read_requests(spark, data_dir)).select("user_id", "item_id", "rating")


def to_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which users currently rate which titles, whatever the score.

    The pairs of current ratings are exactly the pairs with a valid event, so
    this skips picking the winning event and keeps only the distinct pairs.
    """
    return sim.to_interactions(rl.valid_events(read_rating_log(spark, data_dir)))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one valid rating and their number of distinct titles."""
    return sim.distinct_users(to_interactions(spark, data_dir))


def item_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated title's sorted list of distinct raters."""
    return sim.item_users(to_interactions(spark, data_dir))


def loved_interactions(spark: SparkSession, data_dir: str, score: float = 5.0) -> DataFrame:
    """Users whose current rating of a title is exactly ``score``."""
    return current_ratings(spark, data_dir).where(F.col("rating") == F.lit(score)).select("user_id", "item_id")
