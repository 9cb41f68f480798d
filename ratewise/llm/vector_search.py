"""Exact search for the vectors with the largest inner product.

Vectors are packed into shards of some thousand rows. Each tile, a block of
queries times a shard, is one matrix product that yields the best few of the
shard for each query; these lists are merged in a tree of bounded groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.storage import stored
from ratewise.sources.tables import read_table

SHARD_ROWS = 4096
FAN_IN = 64
SCALE = 256


def _packed(vectors: DataFrame, name: str) -> DataFrame:
    """Rows of (shard, ids, matrix) with up to ``SHARD_ROWS`` vectors of one length each."""

    def pack(batches):
        for batch in batches:
            values, ids = batch.column("vector").to_pylist(), batch.column("vec_id").to_numpy()
            sizes = np.array([len(v) for v in values])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for part in np.array_split(at, -(-len(at) // SHARD_ROWS)):
                    matrix = np.array([values[i] for i in part], dtype="<i8").reshape(len(part), size)
                    row = {"size": [int(size)], "ids": [ids[part].astype("<i8").tobytes()], "matrix": [matrix.tobytes()]}
                    yield pa.record_batch({"size": pa.array(row["size"], pa.int32()), "ids": pa.array(row["ids"], pa.binary()), "matrix": pa.array(row["matrix"], pa.binary())})

    packed = vectors.mapInArrow(pack, "size int, ids binary, matrix binary").withColumn("shard", F.monotonically_increasing_id())
    return stored(packed, name)


def _tile(k: int):
    def product(batches):
        for batch in batches:
            for size, query_ids, queries, ids, matrix in zip(*(batch.column(c).to_pylist() for c in ("size", "query_ids", "queries", "ids", "matrix"))):
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                q, x = np.frombuffer(queries, "<i8").reshape(-1, size), np.frombuffer(matrix, "<i8").reshape(-1, size)
                largest = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * size
                # Doubles hold whole numbers up to 2**53 exactly and multiply much faster.
                scores = (q.astype(float) @ x.astype(float).T).astype(np.int64) if largest < 2**53 else q @ x.T
                best = min(k + 1, len(ids))  # one more, for the query itself
                for i, query in enumerate(query_ids):
                    row = scores[i]
                    least = np.partition(row, len(row) - best)[len(row) - best]
                    at = np.flatnonzero(row >= least)
                    at = at[ids[at] != query]
                    at = at[np.lexsort((ids[at], -row[at]))][:k]
                    if len(at):
                        yield pa.record_batch({"query_id": pa.array(np.full(len(at), query)), "vec_id": pa.array(ids[at]), "score": pa.array(row[at])})

    return product


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: (query_id, rank, vec_id, score).

    Both tables have vec_id and vector, an array of whole numbers without nulls;
    a query is compared with vectors of its length and never with its own id.
    Null and empty vectors take no part.
    Ties go to the smaller vec_id; ranks count from 1.
    """
    shards, blocks = (_packed(side.where("size(vector) > 0"), name) for side, name in ((vectors, "shards"), (queries, "queries")))
    blocks = blocks.select("size", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    # Every query block meets every shard of its vector length: the tiles of one matrix product.
    lanes = max(1, shards.count() // 8)
    tiles = shards.withColumn("lane", F.pmod(F.xxhash64("shard"), F.lit(lanes))).join(
        blocks.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))), ["size", "lane"]
    )
    found = tiles.repartition("shard", F.xxhash64("query_ids")).mapInArrow(_tile(k), "query_id long, vec_id long, score long")
    best = F.struct((-F.col("score")).alias("order"), "vec_id")
    lists, groups = found, lanes * 16
    while groups > 1:
        groups = -(-groups // FAN_IN)
        merged = lists.groupBy("query_id", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part")).agg(F.slice(F.sort_array(F.collect_set(best)), 1, k).alias("best"))
        lists = merged.select("query_id", F.inline("best")).select("query_id", "vec_id", (-F.col("order")).alias("score"))
    return merged.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.order")).alias("score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five with the largest inner product after scaling to whole numbers."""
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = read_table(spark, data_dir, "embeddings").where(usable)
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)
