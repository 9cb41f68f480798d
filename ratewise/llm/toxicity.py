"""Toxic documents and the sentences that make them so, learnt from document labels.

Labels say whether a document is toxic, not where. Each sentence gets a
probability from its words, and a document is toxic if any sentence is:
``1 - prod(1 - p)`` (noisy-or). Training this on document labels drives up the
sentences that only toxic documents have, which then locate the offence.
A word counts as itself and by its first four to six bytes, which its inflected
forms share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.text import PUNCTUATION, Words, hash_words, mix, slices
from ratewise.sources.storage import stored
from ratewise.sources.tables import read_table

BUCKETS = 1 << 18
PREFIXES = (4, 5, 6)
THRESHOLD = 0.7
#: The model is fitted on at most this many labelled documents, fewer if together they exceed this length.
MAX_LABELLED = 6_000
MAX_CHARS = 20_000_000
STEPS = 100
#: Parts of the labelled documents that are scored by a model of the others, to set the bias.
FOLDS = 3
SHIFTS = np.arange(0, 6.01, 0.25)

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n")] = True


def _features(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a slice, each sentence's first word and row, and the sentence and bucket of each feature."""
    words = hash_words(pc.utf8_lower(texts), PUNCTUATION)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    stops = np.cumsum(_ENDS[words.data])[words.starts] if len(rows) else rows
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (stops[1:] != stops[:-1]) | (rows[1:] != rows[:-1])
    sentence = np.cumsum(new) - 1
    of, buckets = [sentence], [words.hashes]
    for size in PREFIXES:
        long = np.flatnonzero(words.ends - words.starts >= size)
        value = np.full(len(long), size, dtype=np.uint64)
        for step in range(size):
            value = value * np.uint64(0x100000001B3) ^ words.data[words.starts[long] + step].astype(np.uint64)
        of.append(sentence[long])
        buckets.append(mix(value))
    keys = np.unique((np.concatenate(of).astype(np.int64) << 18) | (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64))
    return words, np.flatnonzero(new), rows[new], keys >> 18, keys & (BUCKETS - 1)


def _train(doc: np.ndarray, of: np.ndarray, bucket: np.ndarray, toxic: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Weights of the features and the bias, by gradient descent on the documents ``used``.

    ``doc`` is the document of each sentence, ``of`` and ``bucket`` are the sentence and value of each feature.
    """
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = -5
    share = used / used.sum()
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        logit = np.bincount(of, weights[bucket], minlength=len(doc)) + weights[-1]
        p = 1 / (1 + np.exp(-logit))
        clean = np.bincount(doc, np.logaddexp(0, logit), minlength=len(toxic))  # - log P(no sentence is toxic)
        pull = np.where(toxic, -1 / np.expm1(np.clip(clean, 1e-6, 50)), 1.0)
        slope = p * (pull * share)[doc]
        gradient = np.append(np.bincount(bucket, slope[of], minlength=BUCKETS), slope.sum())
        gradient[:-1] += 1e-6 * weights[:-1] + 2e-5 * np.sign(weights[:-1])
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return weights


def _best_shift(doc: np.ndarray, of: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> float:
    """What to add to the bias so that ``THRESHOLD`` parts unseen documents best, by their F0.5 score.

    A model of few labels is too careful: it ranks toxic documents first, but scores them low.
    The F0.5 score weighs a clean document flagged more than a toxic one missed.
    """
    fold = np.arange(len(toxic)) % FOLDS
    logit = np.zeros(len(doc))
    for k in range(FOLDS):
        if not toxic[fold != k].any():
            return 0.0
        weights = _train(doc, of, bucket, toxic, fold != k)
        unseen = fold[doc] == k
        logit[unseen] = (np.bincount(of, weights[bucket], minlength=len(doc)) + weights[-1])[unseen]
    scores = []
    for shift in SHIFTS:
        found = -np.expm1(-np.bincount(doc, np.logaddexp(0, logit + shift), minlength=len(toxic))) >= THRESHOLD
        scores.append(1.25 * (found & toxic).sum() / max(1, found.sum() + 0.25 * toxic.sum()))
    return float(SHIFTS[np.argmax(scores)])


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of the features, and last the bias, fitted on a bounded sample of labelled documents.

    Documents are drawn by a hash of their id, long ones like short ones, until
    ``MAX_LABELLED`` documents or ``MAX_CHARS`` characters are reached.
    ``labels`` has doc_id and toxic (0 or 1); other values and nulls are ignored.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    texts = stored(docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id"), "labelled")
    sizes = texts.groupBy("doc_id").agg(F.sum(F.length("text")).alias("size"))
    before = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    drawn = sizes.select("doc_id", F.coalesce(before, F.lit(0)).alias("before")).where(F.col("before") < MAX_CHARS)
    sample = texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic")

    def extract(batches):
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                _, _, row, sentence, bucket = _features(texts)
                toxic = batch.column("toxic").to_pylist()[at : at + len(texts)]
                at += len(texts)
                cut = np.searchsorted(row[sentence], np.arange(len(texts) + 1))
                lists = lambda x: pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(x, pa.int32()))
                yield pa.record_batch({"sentence": lists(sentence), "bucket": lists(bucket), "toxic": pa.array(toxic, pa.int32())})

    table = sample.mapInArrow(extract, "sentence array<int>, bucket array<int>, toxic int").toArrow()
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = -5
    sizes = pc.list_value_length(table.column("bucket")).to_numpy()
    if not len(sizes) or not sizes.sum():
        return weights
    bucket = pc.list_flatten(table.column("bucket")).to_numpy()
    sentence = pc.list_flatten(table.column("sentence")).to_numpy()
    doc = np.repeat(np.arange(len(sizes)), sizes)
    begins = np.flatnonzero(np.concatenate([[True], (sentence[1:] != sentence[:-1]) | (doc[1:] != doc[:-1])]))
    of = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(bucket))))
    doc, toxic = doc[begins], table.column("toxic").to_numpy().astype(bool)
    common = np.bincount(bucket, minlength=BUCKETS) >= 5
    kept = common[bucket]
    of, bucket = of[kept], bucket[kept]
    weights = _train(doc, of, bucket, toxic, np.ones(len(toxic), dtype=bool))
    weights[:-1][~common] = 0
    weights[-1] += _best_shift(doc, of, bucket, toxic)
    return weights


def toxicity(model) -> Column:
    """Probability that column ``text`` is toxic; 0 for null and texts without words."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for texts in slices(column):
            _, _, row, sentence, bucket = _features(texts)
            logit = np.bincount(sentence, model.value[bucket], minlength=len(row)) + model.value[-1]
            out.append(-np.expm1(-np.bincount(row, np.logaddexp(0, logit), minlength=len(texts))))
        return pa.array(np.concatenate(out))

    return score(F.col("text").cast("string"))


def offending_sentences(docs: DataFrame, model, threshold: float = THRESHOLD) -> DataFrame:
    """Sentences of at least ``threshold``: (doc_id, sentence, score), the text in lower case."""

    def find(batches):
        for batch in batches:
            ids, at = batch.column("doc_id").to_pylist(), 0
            for texts in slices(batch.column("text")):
                words, first, row, sentence, bucket = _features(texts)
                logit = np.bincount(sentence, model.value[bucket], minlength=len(row)) + model.value[-1]
                found = np.flatnonzero(logit >= np.log(threshold / (1 - threshold)))
                last = np.append(first[1:], len(words.starts)) - 1
                data = words.data.tobytes()
                sentences = [data[words.starts[first[i]] : words.ends[last[i]]].decode() for i in found]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([ids[at + r] for r in row[found]], pa.int64()),
                        "sentence": pa.array(sentences, pa.string()),
                        "score": pa.array(1 / (1 + np.exp(-logit[found]))),
                    }
                )
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, "doc_id long, sentence string, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of held-out ones.

    A third of the documents, by the CRC-32 of their id, is held out.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = spark.sparkContext.broadcast(fit(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
