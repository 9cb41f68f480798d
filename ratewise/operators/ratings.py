"""Training-set operators: holdout, per-user statistics and profiles, baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def requested_pairs(requests: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs of the requests."""
    return requests.select("user_id", "item_id").distinct()


def holdout(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove every requested (user, title) pair from the ratings (anti join)."""
    return ratings.join(requested_pairs(requests), ["user_id", "item_id"], "left_anti")


def user_stats(train: DataFrame, *, rating_scale: int | None = 2) -> DataFrame:
    """Per user: number of training ratings, their sum and their mean.

    With ``rating_scale`` set (ratings are multiples of ``1 / rating_scale``,
    half stars by default) the sum is taken over exact integers, so totals
    carry no rounding error whatever the summation order; ``None`` sums
    doubles.
    """
    if rating_scale is None:
        summed = F.sum(F.col("rating").cast("double"))
        scale = 1.0
    else:
        summed = F.sum(F.round(F.col("rating") * rating_scale).cast("long"))
        scale = float(rating_scale)
    return (
        train.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), summed.alias("_scaled_total"))
        .select(
            "user_id",
            "n",
            (F.col("_scaled_total") / scale).alias("total"),
            (F.col("_scaled_total") / (scale * F.col("n"))).alias("mean"),
        )
    )


def user_profiles(train: DataFrame) -> DataFrame:
    """Each user's map from title to training rating (keys are unique in training)."""
    return train.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("item_id", "rating"))).alias("ratings")
    )


def user_mean_predictions(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Answer every request of a known user with that user's training mean."""
    return requests.join(stats.select("user_id", "mean"), "user_id").select(
        "request_id", "user_id", "item_id", F.col("mean").alias("prediction")
    )


def request_coverage(requests: DataFrame, train: DataFrame, current: DataFrame) -> DataFrame:
    """Flags per request: user in training, title in training, actual rating exists."""
    users = train.select("user_id").distinct().withColumn("user_known", F.lit(True))
    items = train.select("item_id").distinct().withColumn("item_known", F.lit(True))
    actual = current.select("user_id", "item_id").withColumn("has_actual", F.lit(True))
    return (
        requests.select("request_id", "user_id", "item_id")
        .join(users, "user_id", "left")
        .join(items, "item_id", "left")
        .join(actual, ["user_id", "item_id"], "left")
        .select(
            "request_id",
            "user_id",
            "item_id",
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.coalesce("item_known", F.lit(False)).alias("item_known"),
            F.coalesce("has_actual", F.lit(False)).alias("has_actual"),
        )
    )
