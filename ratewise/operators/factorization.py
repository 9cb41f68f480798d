"""Matrix-factorisation prediction with Spark ML's alternating least squares.

Spark's ALS needs 32-bit integer ids, while user ids here are 64-bit. Ids are
therefore mapped through a dense index (0..n-1) built without any single-task
step: each distinct id gets its partition's offset plus its position in the
partition, where the offsets come from per-partition counts (one small row
per partition). The index is checkpointed, so fitting and predicting see the
same numbering even if a task is retried.

The fitted factors are stored back under the original ids as one table
(``side, id, features``); prediction is a join of requests to both factor
sides and a dot product, so a saved model predicts without refitting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.sources.tables import state_root

ALS_DEFAULTS = dict(rank=10, max_iter=10, reg=0.01, seed=42)

#: Users and titles whose predictions one matrix product computes.
TILE_ROWS = 2048
#: Tiles of users, and of titles, that a task works through: the fewer tasks a user is sent to, the less is shuffled.
TILES = 32

_POS_BITS = 33


def dense_index(ids: DataFrame, id_col: str, index_col: str = "idx") -> DataFrame:
    """Number the distinct values of ``id_col`` densely from 0, as ``int``.

    Uses the partition id and in-partition position carried by
    ``monotonically_increasing_id`` plus per-partition offsets; the result is
    checkpointed (lineage cut, numbering fixed).
    """
    state_root(ids.sparkSession)  # sets the checkpoint folder where the session has none
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    tagged = distinct.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single-partition window is fine.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    indexed = tagged.join(F.broadcast(offsets), "_pid").select(
        id_col, (F.col("_offset") + F.col("_pos")).cast("int").alias(index_col)
    )
    return indexed.checkpoint()


def als_fit(
    train: DataFrame,
    *,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.01,
    seed: int | None = 42,
    nonnegative: bool = False,
) -> DataFrame:
    """Fit explicit-feedback ALS on (user_id, item_id, rating); return the factor table.

    The table has ``side`` ('user' or 'item'), ``id`` (the original 64-bit
    id) and ``features`` (``rank`` doubles).
    """
    from pyspark.ml.recommendation import ALS

    users = dense_index(train, "user_id", "u")
    items = dense_index(train, "item_id", "i")
    data = (
        train.select("user_id", "item_id", F.col("rating").cast("float").alias("rating"))
        .join(users, "user_id")
        .join(items, "item_id")
        .select("u", "i", "rating")
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="u",
        itemCol="i",
        ratingCol="rating",
        implicitPrefs=False,
        nonnegative=nonnegative,
        coldStartStrategy="drop",
    )
    if seed is not None:
        als = als.setSeed(seed)
    model = als.fit(data)
    as_double = F.transform("features", lambda v: v.cast("double")).alias("features")
    user_f = model.userFactors.join(users, F.col("id") == F.col("u")).select(
        F.lit("user").alias("side"), F.col("user_id").alias("id"), as_double
    )
    item_f = model.itemFactors.join(items, F.col("id") == F.col("i")).select(
        F.lit("item").alias("side"), F.col("item_id").alias("id"), as_double
    )
    return user_f.unionByName(item_f)


def dot(a: str, b: str):
    """Dot product of two equal-length double arrays, as a built-in expression."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def als_predict(requests: DataFrame, factors: DataFrame) -> DataFrame:
    """Score requests whose user and title both have factors; others get no row."""
    uf = factors.where(F.col("side") == "user").select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))
    itf = factors.where(F.col("side") == "item").select(F.col("id").alias("item_id"), F.col("features").alias("_if"))
    return (
        requests.join(uf, "user_id")
        .join(itf, "item_id")
        .select("request_id", "user_id", "item_id", dot("_uf", "_if").alias("prediction"))
    )


def fold_in(ratings: DataFrame, factors: DataFrame, reg: float = ALS_DEFAULTS["reg"]) -> DataFrame:
    """Factors of users whom a saved model does not know, from their ratings and its titles: (side, id, features).

    They minimise the squared error over the user's ``n`` ratings of known titles
    plus ``reg * n`` times the factors' squares, as in fitting. The sums of these
    equations are aggregated in Spark, and each user's are solved on their own.
    Users who rated no known title get no row.
    """
    titles = factors.where(F.col("side") == "item").select(F.col("id").alias("item_id"), "features")
    first = titles.select(F.size("features").alias("rank")).first()
    rank = first["rank"] if first else 0
    rows, columns = np.triu_indices(rank)
    value = lambda i: F.col("features")[int(i)]
    sums = ratings.join(titles, "item_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(value(i) * value(j)) for i, j in zip(rows, columns)]).cast("array<double>").alias("squares"),
        F.array(*[F.sum(value(i) * F.col("rating")) for i in range(rank)]).cast("array<double>").alias("targets"),
    )

    @F.arrow_udf("array<double>")
    def solve(n: pa.Array, squares: pa.Array, targets: pa.Array) -> pa.Array:
        left = np.zeros((len(n), rank, rank))
        left[:, rows, columns] = left[:, columns, rows] = squares.flatten().to_numpy().reshape(len(n), -1)
        left += reg * n.to_numpy()[:, None, None] * np.eye(rank)
        found = np.linalg.solve(left, targets.flatten().to_numpy().reshape(len(n), rank, 1))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * rank, pa.int32()), pa.array(found.ravel()))

    return sums.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), solve("n", "squares", "targets").alias("features"))


def top_unseen(factors: DataFrame, ratings: DataFrame, k: int = 10, *, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` titles with the highest prediction that each user has not rated: (user_id, rank, item_id, prediction).

    Users and titles are dealt into parts of bounded size, and a task compares a
    part of each, tile by tile. It yields the best few of its titles for each of
    its users, and these short lists are merged.
    """
    users = factors.where("side = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("user_features"))
    items = factors.where("side = 'item'").select(F.col("id").alias("item_id"), F.col("features").alias("item_features"))
    n_users, n_items = users.count(), items.count()
    parts = lambda n, rows: max(1, -(-n // rows))
    # Small tables still give work to several tasks.
    user_parts = max(parts(n_users, tile_rows * TILES), min(TILES, parts(n_users, tile_rows)))
    item_parts = parts(n_items, tile_rows * TILES)
    part = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    seen = ratings.groupBy("user_id", part("item_id", item_parts).alias("item_part")).agg(F.collect_set("item_id").alias("seen"))
    users = users.withColumn("item_part", every(item_parts)).join(seen, ["user_id", "item_part"], "left")
    users = users.withColumn("user_part", part("user_id", user_parts))
    items = items.withColumn("item_part", part("item_id", item_parts)).withColumn("user_part", every(user_parts))

    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": [], "item_id": [], "prediction": []})
        titles = np.stack(items["item_features"])
        # Long vectors give the highest predictions: with them first, later tiles change few lists.
        order = np.argsort(-np.square(titles).sum(axis=1))
        titles, ids = titles[order], items["item_id"].to_numpy()[order]
        by_id, found = np.argsort(ids), []
        for start in range(0, len(users), tile_rows):
            tile = users.iloc[start : start + tile_rows]
            features = np.stack(tile["user_features"])
            rated = [[] if seen is None else seen for seen in tile["seen"]]
            row, item = np.repeat(np.arange(len(tile)), [len(seen) for seen in rated]), np.concatenate(rated).astype(np.int64)
            place = by_id[np.minimum(np.searchsorted(ids, item, sorter=by_id), len(ids) - 1)]
            known = ids[place] == item
            row, place = row[known], place[known]
            top, at = np.full((len(tile), k), -np.inf), np.zeros((len(tile), k), np.int64)
            for first in range(0, len(ids), tile_rows):
                scores = features @ titles[first : first + tile_rows].T
                here = (place >= first) & (place < first + tile_rows)
                scores[row[here], place[here] - first] = -np.inf
                better = np.flatnonzero(scores.max(axis=1) > top.min(axis=1))
                both = np.hstack([top[better], scores[better]])
                places = np.hstack([at[better], np.broadcast_to(np.arange(first, first + scores.shape[1]), (len(better), scores.shape[1]))])
                chosen = np.argpartition(-both, k - 1, axis=1)[:, :k]
                top[better], at[better] = np.take_along_axis(both, chosen, 1), np.take_along_axis(places, chosen, 1)
            found.append(pd.DataFrame({"user_id": np.repeat(tile["user_id"].to_numpy(), k), "item_id": ids[at].ravel(), "prediction": top.ravel()}))
        return pd.concat(found).loc[lambda rows: np.isfinite(rows["prediction"])]

    keys = ["user_part", "item_part"]
    found = users.groupBy(*keys).cogroup(items.groupBy(*keys)).applyInPandas(best, "user_id long, item_id long, prediction double")
    order = F.struct((-F.col("prediction")).alias("order"), "item_id", "prediction")
    merged = found.groupBy("user_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))
    return merged.select("user_id", F.posexplode("best").alias("rank", "hit")).select(
        "user_id", (F.col("rank") + 1).alias("rank"), F.col("hit.item_id").alias("item_id"), F.col("hit.prediction").alias("prediction")
    )
