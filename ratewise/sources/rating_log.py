"""Cleaning the rating event log.

The log is append-only and dirty: redelivered copies of events, re-ratings of
a title, broken scores and late arrivals. :func:`current_ratings` reduces it to
one row per (user, title), the user's current opinion; :func:`rating_log_rejects`
is the quarantine of invalid events. Both are single aggregations that combine
map-side, so a hot user or title never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.validation import event_reject_reason, is_valid_event

CURRENT_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "event_id"]


def valid_events(log: DataFrame) -> DataFrame:
    """Rows of the log that name a title and carry a half-star score."""
    return log.where(is_valid_event())


def latest_per_pair(events: DataFrame) -> DataFrame:
    """Keep, per (user_id, item_id), the row with the greatest (rated_at, event_id).

    A max over a struct is associative, so partial aggregation collapses
    redeliveries and re-ratings before the shuffle.
    """
    return (
        events.groupBy("user_id", "item_id")
        .agg(F.max(F.struct("rated_at", "event_id", "rating")).alias("w"))
        .select("user_id", "item_id", "w.rating", "w.rated_at", "w.event_id")
    )


def current_ratings(log: DataFrame) -> DataFrame:
    """Each user's current rating of each title: valid events only, latest wins.

    Exact repeats count once (they cannot change a maximum), invalid events
    never hide a valid one, and storage order or arrival time play no part.
    """
    return latest_per_pair(valid_events(log).select(*CURRENT_COLUMNS))


def rating_log_rejects(log: DataFrame) -> DataFrame:
    """One row per distinct invalid event with the first rule it breaks."""
    rejected = log.withColumn("reason", event_reject_reason()).where(F.col("reason").isNotNull())
    return rejected.select(
        "event_id", "user_id", "item_id", "rating", "rated_at", "reason"
    ).dropDuplicates(["event_id"])


def rating_log_profile(log: DataFrame) -> DataFrame:
    """One-row data-quality profile of the log.

    Counts deliveries, distinct events, redeliveries, rejects, current pairs,
    re-rated pairs, users, titles, late events (loaded over a day after being
    rated) and early events (loaded before being rated). Three aggregation
    levels (event, pair, whole log) each combine map-side; no row set is
    collected anywhere.
    """
    per_event = log.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("user_id").alias("user_id"),
        F.any_value("item_id").alias("item_id"),
        F.any_value(is_valid_event()).alias("valid"),
        F.any_value(
            F.col("loaded_at") > F.col("rated_at") + F.expr("INTERVAL 86400 SECONDS")
        ).alias("late"),
        F.any_value(F.col("loaded_at") < F.col("rated_at")).alias("early"),
    )
    per_pair = per_event.groupBy("user_id", "item_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(F.col("late")).alias("late"),
        F.count_if(F.col("early")).alias("early"),
    )
    current = F.col("valid") > 0
    totals = per_pair.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("events").alias("events"),
        F.sum("valid").alias("valid"),
        F.count_if(current).alias("pairs"),
        F.count_if(F.col("valid") >= 2).alias("rerated_pairs"),
        F.count_distinct(F.when(current, F.col("user_id"))).alias("users"),
        F.count_distinct(F.when(current, F.col("item_id"))).alias("items"),
        F.sum("late").alias("late"),
        F.sum("early").alias("early"),
    )
    return totals.select(
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("events", F.lit(0))).cast("long").alias("redelivered"),
        (F.coalesce("events", F.lit(0)) - F.coalesce("valid", F.lit(0))).cast("long").alias("rejected"),
        F.coalesce("valid", F.lit(0)).cast("long").alias("valid"),
        F.col("pairs").cast("long"),
        F.col("rerated_pairs").cast("long"),
        F.col("users").cast("long"),
        F.col("items").cast("long"),
        F.coalesce("late", F.lit(0)).cast("long").alias("late"),
        F.coalesce("early", F.lit(0)).cast("long").alias("early"),
    )
