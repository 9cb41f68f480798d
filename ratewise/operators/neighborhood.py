"""User-based prediction with Pearson-weighted neighbourhoods.

The prediction for user ``u`` and title ``i`` is ``u``'s mean training rating
plus the weighted mean of the deviations of ``i``'s other raters, where each
rater ``v`` is weighted by the Pearson correlation ``w(u, v)`` over the titles
both rated, and a rater's deviation is its rating of ``i`` minus the mean of
its *other* ratings.

Weights come from one pass over co-ratings: from the six sums ``n, Σx, Σy, Σx²,
Σy², Σxy`` per user pair, the correlation is
``(nΣxy − ΣxΣy) / √((nΣx² − (Σx)²)(nΣy² − (Σy)²))``. From training ratings the
sums are made block by block (:mod:`ratewise.operators.user_blocks`), because
there are many times more co-ratings than ratings. Half-star ratings are
summed as exact integer half-star counts, so a correlation that is zero in
exact arithmetic is exactly zero here, whatever the summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.pairs import DEFAULT_BLOCK_SIZE, join_group_values, pairs_across, pairs_within_groups
from ratewise.operators.user_blocks import co_rating_sums, neighbor_sums

# Ratings are multiples of 1 / RATING_SCALE (half stars).
RATING_SCALE = 2


def _scaled(rating: Column, scale: int | None) -> Column:
    if scale is None:
        return rating.cast("double")
    return F.round(rating * scale).cast("long")


def co_ratings(train: DataFrame, *, users: DataFrame | None = None, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Both users' ratings of every title two users rated, one row per unordered user pair and title.

    Titles with more than ``block_size`` raters are split into blocks so that
    no single task pairs all raters of a popular title. With ``users`` (one row
    per user_id), only pairs that include one of them are made.
    """
    rows, payload, wanted = train.select("item_id", "user_id", "rating"), ["rating"], None
    if users is not None:
        rows = rows.join(users.select("user_id", F.lit(True).alias("listed")), "user_id", "left")
        rows, payload = rows.withColumn("listed", F.coalesce("listed", F.lit(False))), ["rating", "listed"]
        wanted = lambda a, b: a["listed"] | b["listed"]
    pairs = pairs_within_groups(rows, ["item_id"], "user_id", payload, block_size=block_size, pair_filter=wanted)
    return pairs.select(
        F.col("user_id_a").alias("user_a"),
        F.col("user_id_b").alias("user_b"),
        "item_id",
        "rating_a",
        "rating_b",
    )


def pearson_similarity(co: DataFrame, *, rating_scale: int | None = RATING_SCALE) -> DataFrame:
    """Pearson correlation per user pair, centred on the means over the shared titles.

    ``weight`` is 0 when fewer than two titles are shared or either side has
    zero variance on them. With ``rating_scale`` set, ratings must be
    multiples of ``1 / rating_scale`` and the sums are exact integers; with
    ``None`` the sums are doubles and a covariance within 1e-12 of zero
    (relative to the variances) counts as zero.
    """
    x = _scaled(F.col("rating_a"), rating_scale)
    y = _scaled(F.col("rating_b"), rating_scale)
    sums = co.groupBy("user_a", "user_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
        F.sum(x * y).alias("sxy"),
    )
    return sums.select("user_a", "user_b", F.col("n_common").cast("long"), _weight(rating_scale).alias("weight"))


def user_weights(train: DataFrame, *, rating_scale: int | None = RATING_SCALE) -> DataFrame:
    """:func:`pearson_similarity` of the :func:`co_ratings` of ``train``, without shuffling a row per co-rating."""
    sums = co_rating_sums(train, rating_scale=rating_scale)
    return sums.select("user_a", "user_b", "n_common", _weight(rating_scale).alias("weight"))


def _weight(rating_scale: int | None) -> Column:
    """The correlation of two users from the sums over their shared titles."""
    n = F.col("n_common")
    cov = n * F.col("sxy") - F.col("sx") * F.col("sy")
    vx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vy = n * F.col("syy") - F.col("sy") * F.col("sy")
    denom = F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double"))
    if rating_scale is None:
        zero = F.abs(cov) <= F.lit(1e-12) * denom
    else:
        zero = cov == 0
    defined = (n >= 2) & (vx > 0) & (vy > 0) & ~zero
    raw = cov.cast("double") / denom
    return F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw))).otherwise(F.lit(0.0))


def nonzero_weights(weights: DataFrame) -> DataFrame:
    """Pairs with a usable (non-zero) weight; negative weights are kept."""
    return weights.where(F.col("weight") != 0)


def user_neighbors(weights: DataFrame) -> DataFrame:
    """Both orientations of every non-zero weight: (user_id, neighbor_id, weight)."""
    both = F.array(
        F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("neighbor_id"), "weight"),
        F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("neighbor_id"), "weight"),
    )
    return nonzero_weights(weights).select(F.inline(both))


def leave_one_out_deviation(train: DataFrame, stats: DataFrame, *, rating_scale: int | None = RATING_SCALE) -> DataFrame:
    """Each training rating minus the mean of the same user's other training ratings.

    ``loo_mean`` and ``deviation`` are null for a user with a single rating.
    ``stats`` is :func:`ratewise.operators.ratings.user_stats` of ``train``.
    """
    joined = join_group_values(train, stats.select("user_id", "n", "total"), "user_id", "item_id")
    if rating_scale is None:
        others = F.col("total") - F.col("rating")
    else:
        s = float(rating_scale)
        others = (F.round(F.col("total") * s).cast("long") - _scaled(F.col("rating"), rating_scale)) / s
    loo = F.when(F.col("n") > 1, others / (F.col("n") - 1))
    return joined.select(
        "user_id",
        "item_id",
        "rating",
        loo.alias("loo_mean"),
        (F.col("rating") - loo).alias("deviation"),
    )


def pair_neighbors(
    pairs: DataFrame,
    deviations: DataFrame,
    weights: DataFrame | None = None,
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    rating_scale: int | None = RATING_SCALE,
) -> DataFrame:
    """For each requested (user_id, item_id): every other rater of the title with a non-zero weight.

    Other columns of ``pairs``, such as a request's id, are kept. Without
    ``weights``, users are weighed where their ratings meet. Saved ``weights``
    have each unordered pair of users once, the smaller id as user_a; with them,
    the requests and raters of a popular title meet in blocks of ``block_size``.
    """
    if weights is None:
        weighed = neighbor_sums(pairs, deviations, rating_scale=rating_scale).withColumn("weight", _weight(rating_scale))
        return nonzero_weights(weighed).select(*pairs.columns, "neighbor_id", "weight", "rating", "deviation")
    raters = deviations.select(
        "item_id", F.col("user_id").alias("neighbor_id"), "rating", "deviation"
    )
    return (
        pairs_across(pairs, raters, "item_id", "user_id", "neighbor_id", block_size=block_size)
        .where(F.col("neighbor_id") != F.col("user_id"))
        .withColumns({"user_a": F.least("user_id", "neighbor_id"), "user_b": F.greatest("user_id", "neighbor_id")})
        .join(nonzero_weights(weights).select("user_a", "user_b", "weight"), ["user_a", "user_b"])
        .select(*pairs.columns, "neighbor_id", "weight", "rating", "deviation")
    )


def request_neighbors(requests: DataFrame, stats: DataFrame, deviations: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Per request of a known user, each co-rater of the title with a non-zero weight."""
    known = requests.join(stats.select("user_id"), "user_id", "left_semi")
    return pair_neighbors(known.select("request_id", "user_id", "item_id"), deviations, weights)


def weighted_offsets(pair_rows: DataFrame) -> DataFrame:
    """Σ w·d / Σ |w| and the neighbour count per distinct (user_id, item_id)."""
    return pair_rows.groupBy("user_id", "item_id").agg(
        (F.sum(F.col("weight") * F.col("deviation")) / F.sum(F.abs("weight"))).alias("offset"),
        F.count(F.lit(1)).alias("n_neighbors"),
    )


def predict(requests: DataFrame, stats: DataFrame, offsets: DataFrame) -> DataFrame:
    """User mean plus offset, or the user mean alone when the pair has no neighbour.

    Requests of users without training ratings get no row.
    """
    return (
        requests.join(stats.select("user_id", "mean"), "user_id")
        .join(offsets.select("user_id", "item_id", "offset"), ["user_id", "item_id"], "left")
        .select(
            "request_id",
            "user_id",
            "item_id",
            (F.col("mean") + F.coalesce(F.col("offset"), F.lit(0.0))).alias("prediction"),
        )
    )


def clamp_predictions(predictions: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Bound predictions to [lo, hi]; null stays null."""
    p = F.col("prediction")
    return predictions.withColumn("prediction", F.when(p > hi, F.lit(hi)).when(p < lo, F.lit(lo)).otherwise(p))


def user_based_cf(
    requests: DataFrame,
    train: DataFrame,
    weights: DataFrame | None = None,
    *,
    block_size: int = DEFAULT_BLOCK_SIZE,
    rating_scale: int | None = RATING_SCALE,
) -> DataFrame:
    """Predict every request of a known user from Pearson-weighted neighbours.

    Saved ``weights`` (user_a, user_b, weight) are used as they are; without
    them, requesting users are weighed against the raters of the titles they ask for.
    """
    from ratewise.operators.ratings import user_stats

    stats = user_stats(train, rating_scale=rating_scale)
    deviations = leave_one_out_deviation(train, stats, rating_scale=rating_scale)
    pairs = requests.join(stats.select("user_id"), "user_id", "left_semi").select("user_id", "item_id").distinct()
    offsets = weighted_offsets(pair_neighbors(pairs, deviations, weights, block_size=block_size, rating_scale=rating_scale))
    return predict(requests, stats, offsets)
