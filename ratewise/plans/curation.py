"""Jobs that prepare ratings for training and audit: features in time, dense core, re-listings, exports, accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.validation import on_half_star_scale
from ratewise.operators import core, history, lockstep
from ratewise.operators import relisted as rel
from ratewise.plans.cleaning import _VALID, CURRENT_RATINGS_SQL, current_ratings
from ratewise.plans.legacy import INGEST_RATING_FILES_SQL, ingest_rating_files
from ratewise.plans.similarity import jaccard_exact
from ratewise.sources import rating_log as rl
from ratewise.sources.storage import save_version
from ratewise.sources.tables import read_rating_log, read_requests, read_titles, state_path

_KNOWN_SQL = """SELECT kind, id, count(*) AS n, avg(rating) AS mean FROM (
  SELECT a.kind, a.id, e.rating,
         row_number() OVER (PARTITION BY a.kind, a.id, e.{other} ORDER BY e.rated_at DESC, e.event_id DESC) AS rn
  FROM moments a JOIN events e ON e.{key} = a.{key} AND e.rated_at < a.t AND e.loaded_at < a.t
) WHERE rn = 1 GROUP BY kind, id"""

POINT_IN_TIME_FEATURES_SQL = f"""WITH events AS (SELECT DISTINCT ON (event_id) * FROM rating_log WHERE {_VALID}),
moments AS (SELECT 'rating' AS kind, event_id AS id, user_id, item_id, rating AS label, rated_at AS t FROM events
  UNION ALL SELECT 'request', request_id, user_id, item_id, NULL, requested_at FROM rating_requests),
users AS ({_KNOWN_SQL.format(key="user_id", other="item_id")}),
items AS ({_KNOWN_SQL.format(key="item_id", other="user_id")})
SELECT m.kind, m.id, m.user_id, m.item_id, m.label, coalesce(u.n, 0) AS user_n, u.mean AS user_mean,
       coalesce(i.n, 0) AS item_n, i.mean AS item_mean
FROM moments m LEFT JOIN users u ON u.kind = m.kind AND u.id = m.id LEFT JOIN items i ON i.kind = m.kind AND i.id = m.id"""

RECONCILE_RATING_EXPORTS_SQL = f"""WITH stated AS (SELECT user_id, item_id, rating, count(*) AS n_lines
  FROM ({INGEST_RATING_FILES_SQL}) GROUP BY ALL),
past AS (SELECT DISTINCT user_id, item_id, rating FROM rating_log WHERE {_VALID})
SELECT s.user_id, s.item_id, s.rating, s.n_lines, c.rating AS current_rating,
  CASE WHEN s.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'invalid'
       WHEN s.rating = c.rating THEN 'current' WHEN p.rating IS NOT NULL THEN 'superseded'
       WHEN c.rating IS NOT NULL THEN 'conflict' ELSE 'missing' END AS status
FROM stated s LEFT JOIN ({CURRENT_RATINGS_SQL}) c USING (user_id, item_id)
LEFT JOIN past p ON p.user_id = s.user_id AND p.item_id = s.item_id AND p.rating = s.rating"""

LOCKSTEP_RATER_GROUPS_SQL = f"""WITH RECURSIVE ratings AS ({CURRENT_RATINGS_SQL}),
pairs AS (SELECT a.user_id AS a, b.user_id AS b FROM ratings a JOIN ratings b
    ON a.item_id = b.item_id AND a.rating = b.rating AND a.user_id <> b.user_id
   AND abs(epoch(a.rated_at) - epoch(b.rated_at)) <= 604800
  GROUP BY ALL HAVING count(*) >= 3),
reached AS (SELECT DISTINCT a AS user_id, a AS other FROM pairs
  UNION SELECT r.user_id, p.b FROM reached r JOIN pairs p ON p.a = r.other),
groups AS (SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id)
SELECT g.*, (SELECT count(*) FROM pairs WHERE a = g.user_id) AS n_partners FROM groups g"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every rating and request from the ratings that were known just before it."""
    return history.point_in_time_features(read_rating_log(spark, data_dir), read_requests(spark, data_dir))


def ratings_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The current ratings of the dense core, in which every user and title has at least ``k``."""
    return core.ratings_core(current_ratings(spark, data_dir).select("user_id", "item_id", "rating"), k)


def merge_relisted_titles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Current ratings of works, whose listings under several ids count as one; saves the table of merged ids."""
    works = rel.relisted_works(jaccard_exact(spark, data_dir), read_titles(spark, data_dir))
    works = save_version(works, path or state_path(spark, "relisted_works", data_dir))
    return rl.current_ratings(rel.with_work_ids(read_rating_log(spark, data_dir), works))


def reconcile_exports(exported: DataFrame, log: DataFrame) -> DataFrame:
    """Where each exported (user, title, score) stands against the rating log.

    'invalid' scores are off the half-star scale; of the others, 'current' equals
    the pair's current rating, 'superseded' an earlier one, 'conflict' none of the
    pair's ratings, and 'missing' belongs to a pair that the log never rated.
    """
    stated = exported.groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("n_lines"))
    # One aggregation of the log gives the current rating and all scores a pair ever had, ten at most.
    pairs = rl.valid_events(log).groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "event_id", "rating"))["rating"].alias("current_rating"), F.collect_set("rating").alias("past")
    )
    status = (
        F.when(~on_half_star_scale(F.col("rating")), "invalid")
        .when(F.col("rating") == F.col("current_rating"), "current")
        .when(F.array_contains("past", F.col("rating")), "superseded")
        .when(F.col("current_rating").isNotNull(), "conflict")
        .otherwise("missing")
    )
    found = stated.join(pairs, ["user_id", "item_id"], "left")
    return found.select("user_id", "item_id", "rating", "n_lines", "current_rating", status.alias("status"))


def reconcile_rating_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ingested ratings of the legacy exports compared with the rating log."""
    return reconcile_exports(ingest_rating_files(spark, data_dir), read_rating_log(spark, data_dir))


def lockstep_rater_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that gave at least three titles the same score within a week of each other."""
    return lockstep.lockstep_groups(lockstep.lockstep_pairs(current_ratings(spark, data_dir)))
