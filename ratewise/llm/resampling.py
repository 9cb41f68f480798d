"""Selecting the documents that resemble good text, by importance resampling.

Two generative models of hashed n-grams are counted: one over all documents and
one over documents labelled as good (Xie, Santurkar, Ma and Liang, "Data
selection for language models via importance resampling", 2023). The logarithm
of a document's importance weight is the sum over its n-grams of the log ratio
of both models. Adding Gumbel noise and keeping the k largest sums samples k
documents without replacement in proportion to their weights.

The n-grams are runs of four bytes and, for each word, whether it repeats the
word before it. As many documents are kept as look more like good text than
like the rest: those whose mean log ratio is at least ``LEAST_MEAN``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.text import hash_words, slices
from ratewise.sources.storage import stored
from ratewise.sources.tables import read_table

BUCKETS = 1 << 16
#: The target model is counted on at most this many labelled documents.
MAX_LABELLED = 20_000
LEAST_MEAN = -0.2
SEED = 17
#: Added to both counts of an n-gram, so that rare ones have a ratio near 1.
PRIOR = 5

_REPEAT = BUCKETS  # followed by the bucket of words that do not repeat


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every n-gram of a slice of texts."""
    words = hash_words(texts)
    data = words.data.astype(np.uint32)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    row_of = np.repeat(np.arange(len(sizes)), sizes)
    end = max(0, len(data) - 3)
    value = data[:end] | data[1 : end + 1] << 8 | data[2 : end + 2] << 16 | data[3 : end + 3] << 24
    value = (value * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inside = row_of[:end] == row_of[3 : end + 3]
    word_row = np.repeat(np.arange(len(sizes)), np.diff(words.rows))
    again = (words.hashes[1:] == words.hashes[:-1]) & (word_row[1:] == word_row[:-1])
    return np.concatenate([row_of[:end][inside], word_row[1:]]), np.concatenate([value[inside].astype(np.int64), np.where(again, _REPEAT, _REPEAT + 1)])


def fit_log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of the good and the general model for each n-gram bucket.

    The general model counts every document. The good one counts documents with
    ``quality`` 1, at most ``MAX_LABELLED`` of them in hash order. Without any,
    all ratios are 0 and every document weighs the same.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED).withColumn("good", F.lit(True))
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))

    def count(batches):
        found = np.zeros((2, BUCKETS + 2), dtype=np.int64)
        for batch in batches:
            is_good, at = batch.column("good").to_numpy(zero_copy_only=False), 0
            for texts in slices(batch.column("text")):
                of, bucket = _grams(texts)
                found[0] += np.bincount(bucket, minlength=BUCKETS + 2)
                found[1] += np.bincount(bucket[is_good[at : at + len(texts)][of]], minlength=BUCKETS + 2)
                at += len(texts)
        at = np.flatnonzero(found[0])
        for part in np.array_split(at, max(1, len(at) // 10_000)):
            yield pa.record_batch({"bucket": pa.array(part), "n": pa.array(found[0][part]), "good": pa.array(found[1][part])})

    sums = rows.mapInArrow(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toArrow()
    counts = np.zeros((2, BUCKETS + 2))
    at = sums.column("bucket").to_numpy()
    counts[0, at], counts[1, at] = sums.column("n").to_numpy(), sums.column("good").to_numpy()
    if not counts[1].sum():
        return np.zeros(BUCKETS + 2)
    ratios = np.zeros(BUCKETS + 2)
    for part in (slice(0, BUCKETS), slice(BUCKETS, None)):  # two models: of bytes, of repeats
        general, good = counts[:, part]
        expected = general / max(1, general.sum()) * good.sum()
        ratios[part] = np.log((good + PRIOR) / (expected + PRIOR))  # rare n-grams say little
    return ratios


def log_weights(ratios) -> Column:
    """(log_weight, n_grams) of column ``text``; both 0 for null and texts without n-grams."""

    @F.arrow_udf("struct<log_weight: double, n_grams: long>")
    def weigh(column: pa.Array) -> pa.Array:
        sums, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
        for texts in slices(column):
            of, bucket = _grams(texts)
            sums.append(np.bincount(of, ratios.value[bucket], minlength=len(texts)))
            counts.append(np.bincount(of, minlength=len(texts)))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(sums)), pa.array(np.concatenate(counts))], ["log_weight", "n_grams"])

    return weigh(F.col("text").cast("string"))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest number of the column ``value``, found by ever finer counts."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        width = (high - low) / 1024
        if low + width == low:
            break
        cell = F.least(F.lit(1023), F.floor((F.col("value") - low) / width)).alias("cell")
        inside = values.where(F.col("value").between(low, high))
        for row in sorted(inside.groupBy(cell).agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect(), reverse=True):
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def gumbel_noise(seed: int) -> Column:
    """Standard Gumbel noise that depends on ``doc_id`` and ``seed``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with log_weight, priority (log weight plus noise) and selected.

    The noise depends on doc_id and ``seed`` alone, so a repeated run selects the
    same documents; rows that repeat a doc_id and text share their fate. Null and
    empty texts, and others without n-grams, have weight 0 (a ratio of 1) and are
    never selected. Columns of ``docs`` that bear one of
    these names are replaced.
    """
    spark = docs.sparkSession
    ratios = spark.sparkContext.broadcast(fit_log_ratios(docs, labels))
    weighed = docs.withColumn("weighed", log_weights(ratios)).withColumn("log_weight", F.col("weighed.log_weight"))
    weighed = weighed.withColumn("priority", F.col("log_weight") + gumbel_noise(seed))
    known = stored(weighed.select("weighed.*", F.col("priority").alias("value")).where("n_grams > 0"), "weights")
    k = known.where(F.col("log_weight") >= LEAST_MEAN * F.col("n_grams")).count()
    least = kth_largest(known.select("value"), k) if k else float("inf")
    selected = (F.col("weighed.n_grams") > 0) & (F.col("priority") >= least)
    return weighed.withColumn("selected", selected).drop("weighed")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document and whether it was selected."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, data_dir, "labels")).drop("text")
