"""How generously users rate and how well titles are liked, as exact damped biases.

The biases b and c minimise the squared error of ``mean + b(user) + c(title)``
plus a penalty on their squares. For given title biases the best user biases are
damped means, which leaves linear equations in the title biases alone. These are
solved by conjugate gradients: each step passes the ratings once from titles to
users and back, and the steps needed do not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.pairs import join_group_values
from ratewise.sources.storage import stored

PENALTY = 5.0
#: The equations' remaining error, as a part of the error at the start.
PRECISION = 1e-11
MAX_STEPS = 500


def _through_users(rows: DataFrame, value: Column, penalty: float) -> DataFrame:
    """Per title, the sum over its raters of each rater's damped mean of ``value``: (item_id, passed)."""
    users = rows.groupBy("user_id").agg((F.sum(value) / (F.count(F.lit(1)) + penalty)).alias("damped"))
    return join_group_values(rows.select("user_id", "item_id"), users, "user_id", "item_id").groupBy("item_id").agg(F.sum("damped").alias("passed"))


def fit_biases(train: DataFrame, penalty: float = PENALTY) -> tuple[float | None, DataFrame]:
    """The mean rating and every user's and title's bias: (side, id, bias), side 'user' or 'item'.

    ``train`` has one rating per (user_id, item_id). The mean of an empty table
    is None, and nobody has a bias. Fails if the biases do not settle.
    """
    rows = stored(train.select("user_id", "item_id", "rating"), "ratings")
    mean = rows.agg(F.avg("rating")).first()[0]
    rows = rows.withColumn("off", F.col("rating") - F.lit(mean).cast("double"))
    items = rows.groupBy("item_id").agg(F.sum("off").alias("off"), (F.count(F.lit(1)) + penalty).alias("weight"))
    start = items.join(_through_users(rows, F.col("off"), penalty), "item_id")
    error = F.col("off") - F.col("passed")
    state = start.select("item_id", "weight", F.lit(0.0).alias("bias"), error.alias("error"), (error / F.col("weight")).alias("way"))
    state = stored(state, "biases")
    first = None
    for _ in range(MAX_STEPS):
        passed = _through_users(join_group_values(rows, state.select("item_id", "way"), "item_id", "user_id"), F.col("way"), penalty)
        image = stored(state.join(passed, "item_id").withColumn("image", F.col("weight") * F.col("way") - F.col("passed")).drop("passed"), "biases")
        scaled = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("weight"))
        sums = image.agg(F.sum(F.col("way") * F.col("image")), scaled("error", "error"), scaled("error", "image"), scaled("image", "image")).first()
        curve, before, mixed, squared = sums
        first = before if first is None else first
        if not before or before <= PRECISION**2 * first:
            break
        step = before / curve
        after = max(before - 2 * step * mixed + step * step * squared, 0.0)
        error = F.col("error") - step * F.col("image")
        state = image.select(
            "item_id", "weight", (F.col("bias") + step * F.col("way")).alias("bias"), error.alias("error"), (error / F.col("weight") + after / before * F.col("way")).alias("way")
        )
    else:
        raise ArithmeticError("the biases did not settle")
    items = state.select("item_id", "bias")
    left = join_group_values(rows, items, "item_id", "user_id").withColumn("left", F.col("off") - F.col("bias"))
    users = left.groupBy("user_id").agg((F.sum("left") / (F.count(F.lit(1)) + penalty)).alias("bias"))
    named = lambda side, df: df.select(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), "bias")
    return mean, stored(named("user", users).unionByName(named("item", items)), "biases")


def bias_predictions(requests: DataFrame, mean: float | None, biases: DataFrame) -> DataFrame:
    """``mean`` plus the biases of user and title for every request; an unknown one has bias 0."""
    predicted = F.lit(mean).cast("double")
    for side in ("user", "item"):
        known = biases.where(F.col("side") == side).select(F.col("id").alias(f"{side}_id"), F.col("bias").alias(f"{side}_bias"))
        requests = requests.join(known, f"{side}_id", "left")
        predicted = predicted + F.coalesce(f"{side}_bias", F.lit(0.0))
    return requests.select("request_id", "user_id", "item_id", predicted.alias("prediction"))
