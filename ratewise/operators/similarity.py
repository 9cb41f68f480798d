"""Similar-title search: MinHash signatures, banded LSH and exact Jaccard.

Two titles are similar when the sets of users who rated them have Jaccard
similarity at or above a threshold. The search hashes each title's rater set
into a short MinHash signature, cuts the signature into bands, takes as
candidates the titles that agree on a whole band of the same index, and
verifies every candidate exactly. Verification is exact, so the search never
returns a false positive; hashing only costs recall.

All stages are aggregations and equi-joins: signatures are one partial
aggregate per title, candidates are a bucket self-join with hot buckets split
into blocks (:mod:`ratewise.operators.pairs`), and verification joins rater rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.hashing import CLASSIC, HashFamily
from ratewise.operators.pairs import DEFAULT_BLOCK_SIZE, join_group_values, pairs_within_groups
from ratewise.operators.title_blocks import scored_candidates
from ratewise.sources.storage import stored


def to_interactions(ratings: DataFrame) -> DataFrame:
    """Binarise ratings: which users rated which titles, whatever the score."""
    return ratings.select("user_id", "item_id").distinct()


def distinct_users(interactions: DataFrame) -> DataFrame:
    """Every user with the number of distinct titles they rated."""
    return interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))


def item_sizes(interactions: DataFrame) -> DataFrame:
    """Number of distinct raters per title."""
    return interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"))


def item_users(interactions: DataFrame) -> DataFrame:
    """Inverted index: each title's sorted list of distinct raters, untruncated."""
    return interactions.groupBy("item_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("users"),
        F.count(F.lit(1)).alias("n_users"),
    )


def user_hashes(users: DataFrame, family: HashFamily = CLASSIC) -> DataFrame:
    """Every user with the array of its hash values under ``family``."""
    return users.select("user_id", family.hashes(F.col("user_id")).alias("hashes"))


def minhash_signatures(interactions: DataFrame, family: HashFamily = CLASSIC) -> DataFrame:
    """Per title and hash, the least hash value over its raters.

    The hashes are expressions on the user id, so nothing is broadcast; the
    twelve minima are one partial aggregate per title.
    """
    hashed = interactions.select(
        "item_id", *[h.alias(f"_h{k}") for k, h in enumerate(family.hash_columns(F.col("user_id")))]
    )
    return hashed.groupBy("item_id").agg(
        F.array(*[F.min(f"_h{k}") for k in range(family.size)]).alias("signature")
    )


def lsh_bands(signatures: DataFrame, rows_per_band: int = 2, signature_length: int | None = None) -> DataFrame:
    """Cut each signature into consecutive bands of ``rows_per_band`` values.

    Returns ``item_id, band, band_key``; ``rows_per_band`` must divide the
    signature length.
    """
    if signature_length is None:
        signature_length = CLASSIC.size
    if rows_per_band < 1 or signature_length % rows_per_band:
        raise ValueError(
            f"rows_per_band={rows_per_band} does not divide the signature length {signature_length}"
        )
    n_bands = signature_length // rows_per_band
    sig = F.col("signature")
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(n_bands - 1)),
        lambda t: F.slice(sig, t * rows_per_band + 1, rows_per_band),
    )
    return signatures.select("item_id", F.posexplode(bands).alias("band", "band_key")).select(
        "item_id", F.col("band").cast("int").alias("band"), "band_key"
    )


def lsh_candidates(bands: DataFrame, *, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Pairs ``item_a < item_b`` equal on a whole band of the same index, once each."""
    pairs = pairs_within_groups(bands, ["band", "band_key"], "item_id", block_size=block_size)
    return pairs.select("item_id_a", "item_id_b").distinct().select(
        F.col("item_id_a").alias("item_a"), F.col("item_id_b").alias("item_b")
    )


def lsh_bucket_sizes(bands: DataFrame) -> DataFrame:
    """Buckets (band, band_key) shared by two or more titles, with their pair counts."""
    return (
        bands.groupBy("band", "band_key")
        .agg(F.count(F.lit(1)).alias("n_items"))
        .where(F.col("n_items") >= 2)
        .withColumn("n_pairs", (F.col("n_items") * (F.col("n_items") - 1) / 2).cast("long"))
    )


def score_pairs(pairs: DataFrame, interactions: DataFrame, *, min_jaccard: float | None = None) -> DataFrame:
    """Exact overlap and Jaccard of each (item_a, item_b) pair.

    Adds ``n_a``, ``n_b`` (rater counts, 0 for unrated titles), ``n_common``
    and ``jaccard`` (null when both rater sets are empty). Each rater of the
    pair's less rated title is looked up among the other's, as rows of a join:
    the raters of a title are never gathered in one place.

    With ``min_jaccard`` set, pairs whose rater counts alone rule them out
    (Jaccard is at most ``min(n_a, n_b) / max(n_a, n_b)``) are dropped before
    any rater is looked up; every pair that could reach the threshold is kept.
    """
    sizes, sized = item_sizes(interactions), pairs
    for side, other in (("a", "b"), ("b", "a")):
        counts = sizes.select(F.col("item_id").alias(f"item_{side}"), F.col("n_users").alias(f"n_{side}"))
        sized = join_group_values(sized, counts, f"item_{side}", f"item_{other}", "left")
    sized = sized.withColumns({n: F.coalesce(n, F.lit(0)).cast("long") for n in ("n_a", "n_b")})
    if min_jaccard is not None:
        lo = F.least("n_a", "n_b").cast("double")
        hi = F.greatest("n_a", "n_b").cast("double")
        # The same division as in the final Jaccard, so that a pair exactly at the threshold stays.
        sized = sized.where(F.try_divide(lo, hi) >= F.lit(min_jaccard))
    a_is_less = F.col("n_a") <= F.col("n_b")
    lookups = sized.select(
        "item_a",
        "item_b",
        F.when(a_is_less, F.col("item_a")).otherwise(F.col("item_b")).alias("item_id"),
        F.when(a_is_less, F.col("item_b")).otherwise(F.col("item_a")).alias("other"),
    )
    raters = interactions.select("item_id", "user_id")
    common = (
        lookups.join(raters, "item_id")
        .join(raters.withColumnRenamed("item_id", "other"), ["other", "user_id"])
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("n_common"))
    )
    scored = sized.join(common, ["item_a", "item_b"], "left").withColumn("n_common", F.coalesce("n_common", F.lit(0)).cast("long"))
    union = F.col("n_a") + F.col("n_b") - F.col("n_common")
    return scored.withColumn("jaccard", F.when(union > 0, F.col("n_common") / union).cast("double"))


def lsh_scored_candidates(candidates: DataFrame, interactions: DataFrame, **kw) -> DataFrame:
    """Every candidate with its exact overlap and Jaccard, before any threshold."""
    return score_pairs(candidates, interactions, **kw).select("item_a", "item_b", "n_common", "jaccard")


def filter_similar(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep pairs at or above ``threshold`` (a pair exactly at it is kept)."""
    return scored.where(F.col("jaccard") >= F.lit(threshold)).select("item_a", "item_b", "jaccard")


def similar_items(
    interactions: DataFrame,
    family: HashFamily = CLASSIC,
    *,
    threshold: float = 0.5,
    rows_per_band: int = 2,
) -> DataFrame:
    """The whole search: signatures, bands, candidates, exact verification, threshold."""
    signatures = minhash_signatures(interactions, family)
    bands = lsh_bands(signatures, rows_per_band, family.size)
    return filter_similar(scored_candidates(bands, interactions, threshold), threshold)


def jaccard_exact(interactions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All title pairs with Jaccard at or above ``threshold``, without hashing.

    Similar titles share one of their rare raters, so only titles that do are
    compared. A bulk account or an avid user is among the rare raters of few
    titles: their long lists of titles are not paired with each other. The
    titles meet and are scored in blocks (:mod:`ratewise.operators.title_blocks`).
    """
    rare = stored(rare_raters(interactions, threshold), "rare_raters")
    shared = rare.select("item_id", F.lit(0).alias("band"), F.col("user_id").alias("band_key"))
    return filter_similar(scored_candidates(shared, interactions, threshold), threshold)


def rare_raters(interactions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For each title, the rarest of its raters, of whom similar titles must share one: (item_id, user_id, n_users).

    Order all users by the number of titles they rated. Two titles with Jaccard
    similarity of at least ``threshold`` then share a user among the first
    ``(1 - threshold) * n + 1`` of each one's ``n`` raters. The end of that part
    comes from a quantile sketch with some margin, so that a popular title is
    never sorted in one place; the part may be longer than needed, never shorter.
    """
    # A fraction drawn from the id tells apart users who rated equally many titles.
    active = distinct_users(interactions).select("user_id", (F.col("n_items") + F.pmod(F.xxhash64("user_id"), F.lit(1 << 20)) / (1 << 20)).alias("activity"))
    rows = join_group_values(interactions.select("user_id", "item_id"), active, "user_id", "item_id")
    part = F.percentile_approx("activity", F.lit(min(1.0, 1 - threshold + 0.01)), F.lit(10_000)).alias("last")
    ends = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"), part)
    return join_group_values(rows, ends, "item_id", "user_id").where("activity <= last").select("item_id", "user_id", "n_users")


def jaccard_by_rare_raters(interactions: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The pairs of :func:`jaccard_exact`, whose ``interactions`` are worked out once and kept."""
    return jaccard_exact(stored(interactions, "interactions"), threshold)


def item_based_recommendations(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Unrated titles similar to what a user rated: (user_id, item_id, n_similar, score).

    ``score`` is the mean of the user's ratings of the similar titles, weighted
    by Jaccard; low ratings count like high ones.
    """
    both = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("similar"), "jaccard"),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("similar"), "jaccard"),
    )
    seen = ratings.select("user_id", "item_id", "rating")
    found = seen.join(pairs.select(F.inline(both)), "item_id").select("user_id", F.col("similar").alias("item_id"), "rating", "jaccard")
    return found.join(seen.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti").groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_similar"),
        (F.sum(F.col("jaccard") * F.col("rating")) / F.sum("jaccard")).alias("score"),
    )
