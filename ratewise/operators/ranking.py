"""Ranked lists of unseen titles, and how well they foresee what users went on to like."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.similarity import item_based_recommendations
from ratewise.sources.storage import stored

_POSITION_BITS = 33


def numbered(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` in the given order with a ``place`` from 1, sorted and numbered over many tasks."""
    ordered = stored(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_id", _POSITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each partition of the sort.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    placed = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return placed.withColumn("place", F.col("_offset") + position + 1).drop("_id", "_part", "_offset")


def popular_unseen(ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``users``, the ``k`` titles with most raters that they have not rated: (user_id, rank, item_id).

    Ties go to the smaller id. Titles are numbered by popularity, and a user's
    list holds the first numbers missing among those they rated, of which there
    are at most as many as titles in the catalog.
    """
    raters = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    titles = stored(numbered(raters, F.desc("n"), "item_id").select("item_id", "place"), "popular")
    seen = ratings.join(users, "user_id", "left_semi").join(titles, "item_id").groupBy("user_id").agg(F.collect_list("place").alias("seen"))
    first = F.sequence(F.lit(1).cast("long"), (F.size("seen") + k).cast("long"))
    unseen = F.slice(F.array_except(first, "seen"), 1, k)
    return seen.select("user_id", F.posexplode(unseen).alias("rank", "place")).join(titles, "place").select("user_id", (F.col("rank") + 1).alias("rank"), "item_id")


def similar_unseen(ratings: DataFrame, users: DataFrame, pairs: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``users``, the ``k`` unrated titles with the best score from similar titles: (user_id, rank, item_id).

    Scores are compared to nine decimals; ties go to the smaller id.
    """
    found = item_based_recommendations(ratings.join(users, "user_id", "left_semi"), pairs)
    order = Window.partitionBy("user_id").orderBy(F.desc(F.round("score", 9)), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "item_id")


def ranking_quality(lists: dict[str, DataFrame], relevant: DataFrame, k: int = 10) -> DataFrame:
    """Mean recall and NDCG at ``k`` of each named list over the users with relevant titles, in one row.

    ``relevant`` has each (user_id, item_id) once. A user whom a list does not
    serve counts 0; without any user the means are null.
    """
    gains = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    users = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
    best = F.element_at(F.array(*map(F.lit, gains)), F.least(F.lit(k), "n_relevant").cast("int"))
    means = []
    for name, ranked in lists.items():
        hits = ranked.where(F.col("rank") <= k).join(relevant, ["user_id", "item_id"]).groupBy("user_id")
        users = users.join(hits.agg(F.count(F.lit(1)).alias(f"{name}_hits"), F.sum(1 / F.log2(F.col("rank") + 1)).alias(f"{name}_gain")), "user_id", "left")
        means.append(F.avg(F.coalesce(f"{name}_hits", F.lit(0)) / F.col("n_relevant")).alias(f"{name}_recall"))
        means.append(F.avg(F.coalesce(f"{name}_gain", F.lit(0.0)) / best).alias(f"{name}_ndcg"))
    return users.agg(F.count(F.lit(1)).alias("n_users"), *means)
