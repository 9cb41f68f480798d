"""Accounts that gave the same scores to the same titles at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.components import connected_components
from ratewise.operators.pairs import DEFAULT_BLOCK_SIZE, pairs_within_groups
from ratewise.sources.storage import stored

MIN_TITLES = 3
MAX_SECONDS = 7 * 86_400


def lockstep_pairs(ratings: DataFrame, min_titles: int = MIN_TITLES, max_seconds: int = MAX_SECONDS, *, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs of users who agree on at least ``min_titles`` titles: (user_a, user_b, n_titles).

    Two users agree on a title if they gave it the same score within
    ``max_seconds``. Time is cut into spans of that length; a rating is compared
    with those of its own span and of the span before, and large groups of equal
    ratings are compared in blocks. ``ratings`` has one row per (user_id, item_id).
    """
    span = max_seconds * 1_000_000
    at = F.unix_micros("rated_at")
    timed = ratings.select("user_id", "item_id", "rating", at.alias("at"), F.floor(at / span).alias("own_span"))
    spans = timed.withColumn("span", F.explode(F.array(F.col("own_span"), F.col("own_span") + 1)))
    spans = spans.withColumn("late", F.col("span") > F.col("own_span"))

    def agree(a, b):
        # Two ratings of one span meet again in the next, where neither is at home.
        return (F.abs(a["at"] - b["at"]) <= span) & ~(a["late"] & b["late"])

    met = pairs_within_groups(spans, ["item_id", "rating", "span"], "user_id", ["at", "late"], block_size=block_size, pair_filter=agree)
    counted = met.groupBy(F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b")).agg(F.count(F.lit(1)).alias("n_titles"))
    return counted.where(F.col("n_titles") >= min_titles)


def lockstep_groups(pairs: DataFrame) -> DataFrame:
    """Users linked by a chain of ``pairs``: (user_id, group_id, group_size, n_partners).

    A group is named by its smallest user id.
    """
    pairs = stored(pairs.select("user_a", "user_b"), "lockstep_pairs")
    groups = connected_components(pairs.toDF("a", "b")).select(F.col("node").alias("user_id"), F.col("component").alias("group_id"))
    partners = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_partners"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").join(partners, "user_id").select("user_id", "group_id", "group_size", "n_partners")
