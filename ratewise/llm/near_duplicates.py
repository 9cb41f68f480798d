"""Near-duplicate documents by weighted word shingles.

A document is a weighted set: its shingles of five words, each weighing
(1 + log of its count) times its rarity among all documents. The rarity is a damped inverse
document frequency between ``LEAST_RARITY`` and 1: what a large group of near
copies has in common is frequent for that very reason and must still count. Improved consistent weighted
sampling (Ioffe, 2010) draws samples that two documents share with a
probability equal to their weighted Jaccard similarity. Samples are banded:
texts that agree on a whole band are candidates, and the weighted Jaccard
similarity of their shingles decides.

Most candidates are unlike each other and told apart by their samples: a byte of
each is kept, and a pair that agrees on too few of them is not read. At the
threshold, fewer than one pair in ``1 / MISSED`` is lost this way, which is less
than banding loses.

Exact copies are one text from the start. In a bucket every text is compared
with the bucket's pivot, another one in each band; only where that leaves a
bucket in several classes are its texts compared across these classes, so a
large group of copies costs a few comparisons per text. These texts meet in
blocks of bounded size, in which each text is read once for all its partners.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.text import PUNCTUATION, hash_words, mix, shingles, slices
from ratewise.operators.components import connected_components
from ratewise.sources.storage import stored
from ratewise.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 12
SAMPLES_PER_BAND = 3
#: Document frequencies are counted for this many hash values of shingles.
FREQUENCY_BUCKETS = 1 << 18

LEAST_RARITY = 0.8
#: A shingle is rare if at most one document in this many has it.
RARE = 1000
#: Share of pairs at the threshold that may agree on too few samples.
MISSED = 1e-4
#: Texts, and their bytes, of a bucket that form one block.
BLOCK_TEXTS = 128
BLOCK_BYTES = 8 << 20

_ROW_SHIFT = np.uint64(48)
_SHINGLE_MASK = np.uint64((1 << 48) - 1)
_LEVELS = 1 << 16


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, by bisection of 1 - (1 + x) exp(-x)."""
    at = (np.arange(_LEVELS) + 0.5) / _LEVELS
    low, high = np.zeros(_LEVELS), np.full(_LEVELS, 40.0)
    for _ in range(50):
        middle = (low + high) / 2
        below = -np.expm1(-middle) - middle * np.exp(-middle) < at
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low.astype(np.float32)


GAMMA = _gamma_quantiles()
LOG_GAMMA = np.log(GAMMA)
#: Samples whose bytes are kept in one number; six fill 48 bits, so that sums of bytes never overflow.
SAMPLES_PER_NUMBER = 6
SKETCH = BANDS * SAMPLES_PER_BAND // SAMPLES_PER_NUMBER
KEYS = np.random.default_rng(7).integers(1, 2**63, BANDS * SAMPLES_PER_BAND, dtype=np.uint64) | np.uint64(1)


def counted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 48-bit hash and damped count of each distinct shingle of a slice of texts, in row order."""
    rows, values = shingles(hash_words(pc.utf8_lower(texts), PUNCTUATION), SHINGLE_WORDS)
    keys = np.sort((rows.astype(np.uint64) << _ROW_SHIFT) | (values >> np.uint64(16)))
    if not len(keys):
        return np.zeros(0, np.int64), keys, np.zeros(0, np.float32)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    counts = 1 + np.log(np.diff(np.append(first, len(keys))).astype(np.float32))
    keys = keys[first]
    return (keys >> _ROW_SHIFT).astype(np.int64), keys & _SHINGLE_MASK, counts


def _bucket(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Damped inverse document frequency by hash value of a shingle, over all documents.

    It depends on the share of documents that have the shingle, not on their
    number. Rare shingles fill all buckets evenly, so the median count is taken
    as theirs and only what a bucket has beyond it as a frequent shingle. Each task counts into one array; the arrays are summed in Spark, and the
    result has ``FREQUENCY_BUCKETS`` numbers whatever the corpus.
    """

    def count(batches):
        found = np.zeros(FREQUENCY_BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                rows, values, _ = counted_shingles(texts)
                found[:-1] += np.bincount(_bucket(values), minlength=FREQUENCY_BUCKETS)
                found[-1] += len(np.unique(rows))
        at = np.flatnonzero(found)
        for part in np.array_split(at, max(1, len(at) // 10_000)):
            yield pa.record_batch({"bucket": pa.array(part, pa.int64()), "n": pa.array(found[part], pa.int64())})

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(FREQUENCY_BUCKETS + 1)
    found[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    frequent = np.maximum(found[:-1] - np.median(found[:-1]), 0)
    rarity = np.minimum(1, np.log1p((found[-1] + 1) / (frequent + 1)) / np.log1p(RARE))
    return (LEAST_RARITY + (1 - LEAST_RARITY) * rarity).astype(np.float32)


def signatures(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """For each text of a slice, ``BANDS`` band hashes and ``SKETCH`` numbers of sample bytes; all 0 for a text without words."""
    bands = np.zeros((len(texts), BANDS + SKETCH), dtype=np.uint64)
    rows, values, counts = counted_shingles(texts)
    if not len(rows):
        return bands
    begins = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    log_weight = np.log(counts * rarity[_bucket(values)])
    level = np.uint64(_LEVELS - 1)
    for k, key in enumerate(KEYS):
        drawn = values * key
        drawn ^= drawn >> np.uint64(31)
        drawn *= np.uint64(0x9E3779B97F4A7C15)
        r = GAMMA[drawn >> np.uint64(48)]
        log_c = LOG_GAMMA[(drawn >> np.uint64(32)) & level]
        beta = ((drawn >> np.uint64(16)) & level).astype(np.float32) * np.float32(1 / _LEVELS)
        t = np.floor(log_weight / r + beta)
        rank = (log_c - r * (t - beta + 1)).view(np.int32)
        rank ^= (rank >> 31) & 0x7FFFFFFF  # the order of integers is now that of the numbers
        sample = (drawn ^ (t.astype(np.int64).view(np.uint64) * np.uint64(0x85EBCA6B))) & np.uint64(0xFFFFFFFF)
        least = np.minimum.reduceat((rank.astype(np.int64) << 32) | sample.astype(np.int64), begins)
        band = k // SAMPLES_PER_BAND
        at = rows[begins]
        bands[at, BANDS + k // SAMPLES_PER_NUMBER] |= (least & 0xFF).astype(np.uint64) << np.uint64(8 * (k % SAMPLES_PER_NUMBER))
        bands[at, band] = mix(bands[at, band] * key + (least & 0xFFFFFFFF).astype(np.uint64) + np.uint64(k + 1))
    return bands


def _signature(rarity) -> Column:
    @F.arrow_udf("array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        parts = [signatures(part, rarity.value) for part in slices(texts)]
        found = np.concatenate(parts) if parts else np.zeros((0, BANDS + SKETCH), np.uint64)
        return pa.FixedSizeListArray.from_arrays(pa.array(found.view(np.int64).ravel()), BANDS + SKETCH).cast(pa.list_(pa.int64()))

    return sign(F.col("text"))


def least_agreement(threshold: float) -> int:
    """Samples on which all but a share ``MISSED`` of the pairs with similarity ``threshold`` agree."""
    n, missed = BANDS * SAMPLES_PER_BAND, 0.0
    for least in range(n + 1):
        missed += math.comb(n, least) * threshold**least * (1 - threshold) ** (n - least)
        if missed > MISSED:
            return least
    return n


def _agreement(a: str, b: str) -> Column:
    """Number of equal bytes in two sketches."""
    low, high = (F.lit(int(byte * SAMPLES_PER_NUMBER, 16)) for byte in ("7f", "80"))
    different = F.lit(0)
    for i in range(SKETCH):
        bits = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        different += F.bit_count((bits.bitwiseAND(low) + low).bitwiseOR(bits).bitwiseAND(high))
    return BANDS * SAMPLES_PER_BAND - different


def weighted_jaccard(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text on the left and its partner; 0 if neither has a word."""
    sides = []
    for texts in (left, right):
        rows, values, counts = counted_shingles(pc.fill_null(texts.cast(pa.large_string()), ""))
        sides.append((rows, (rows.astype(np.uint64) << _ROW_SHIFT) | values, counts * rarity[_bucket(values)]))
    (rows, x, wx), (others, y, wy) = sides
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    total = lambda rows, weights: np.bincount(rows, weights, minlength=len(left))
    shared = total(rows[i], np.minimum(wx[i], wy[j]))
    return shared / np.maximum(total(rows, wx) + total(others, wy) - shared, 1e-9)


def _similarity(rarity) -> Column:
    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        parts = [weighted_jaccard(left.slice(at, 16), right.slice(at, 16), rarity.value) for at in range(0, len(left), 16)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return compare(F.col("text_a"), F.col("text_b"))


def similarities(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of every two of some texts, as a matrix with zeros on its diagonal."""
    parts, at = [], 0
    for part in slices(texts):
        rows, values, counts = counted_shingles(part)
        parts.append((rows + at, values, counts * rarity[_bucket(values)]))
        at += len(part)
    rows, values, weights = (np.concatenate(column) for column in zip(*parts))
    total = np.bincount(rows, weights, minlength=at)
    order = np.argsort(values, kind="stable")
    rows, values, weights = rows[order], values[order], weights[order]
    shared, one, apart = np.zeros(at * at), np.arange(len(rows)), 0
    while len(one):  # equal shingles stand together; pair those that stand 1, 2, 3 … apart
        apart += 1
        one = one[: np.searchsorted(one, len(rows) - apart)]
        one = one[values[one] == values[one + apart]]
        shared += np.bincount(rows[one] * at + rows[one + apart], np.minimum(weights[one], weights[one + apart]), minlength=at * at)
    shared = shared.reshape(at, at)
    shared = shared + shared.T
    return shared / np.maximum(total[:, None] + total - shared, 1e-9)


def _links_within(members: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """Pairs (a, b, similarity) of similar members of a bucket that differ in ``part``.

    ``members`` has bucket, member and part; ``texts`` has member and text. Every
    block of a bucket meets every other, so that no task holds a whole large bucket.
    """
    rows = stored(members.join(texts, "member"), "texts")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES)).cast("int")
    rows = rows.join(stored(rows.groupBy("bucket").agg(blocks.alias("blocks")), "blocks"), "bucket")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("member"), F.col("blocks").cast("long")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(group: pa.Table) -> pa.Table:
        ids, part = group.column("member").to_numpy(), group.column("part").to_numpy()
        found = similarities(group.column("text"), rarity.value)
        a, b = np.nonzero((found >= threshold) & (ids[:, None] < ids) & (part[:, None] != part))
        return pa.table({"a": pa.array(ids[a]), "b": pa.array(ids[b]), "similarity": pa.array(found[a, b])})

    keys = [F.col("bucket"), F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    linked = rows.groupBy(*keys).applyInArrow(compare, "a long, b long, similarity double")
    return stored(linked.dropDuplicates(["a", "b"]), "links")


def duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class of every document: (doc_id, class_id, content), named by the class's least doc_id.

    Documents are in one class if a chain of texts of at least ``threshold``
    weighted Jaccard similarity links them; case and punctuation do not count,
    and a text of fewer than five words is one shingle. Texts that are null or
    have no word, and rows without doc_id, are alike with nothing: their class
    is their own doc_id. Each input row gives one row; ``content`` is the MD5 of its
    text. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(docs))
    signed = stored(docs.select("doc_id", F.md5("text").alias("content"), _signature(rarity).alias("signature")), "signatures")
    usable = signed.where("doc_id is not null and exists(signature, x -> x != 0)")
    texts = stored(usable.groupBy("content").agg(F.min(F.struct("doc_id", "signature")).alias("first")).select("content", "first.*"), "texts")

    members = texts.select(F.col("doc_id").alias("member"), F.posexplode(F.slice("signature", 1, BANDS))).select("member", F.xxhash64("pos", "col").alias("bucket"))
    several = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(stored(several, "buckets"), "bucket"), "members")
    sketches = texts.select(F.col("doc_id").alias("member"), F.slice("signature", BANDS + 1, SKETCH).alias("sketch"))
    members = stored(members.join(sketches, "member"), "members")
    pivot = F.min(F.struct(F.xxhash64("bucket", "member").alias("order"), "member", "sketch")).alias("pivot")
    members = stored(members.join(stored(members.groupBy("bucket").agg(pivot), "pivots"), "bucket"), "members")

    def texts_of(ids: DataFrame, name: str) -> DataFrame:
        """Column ``name`` of ``ids`` without repeats, each with its text."""
        ids = stored(ids.select(name).distinct(), "ids")
        return docs.withColumnRenamed("doc_id", name).join(ids, name, "left_semi")

    def links(pairs: DataFrame) -> DataFrame:
        """Of distinct pairs (a, b), those whose texts are similar enough."""
        for side in ("b", "a"):
            pairs = pairs.join(texts_of(pairs, side).withColumnRenamed("text", f"text_{side}"), side)
        return stored(pairs.select("a", "b", _similarity(rarity).alias("similarity")).where(F.col("similarity") >= threshold), "links")

    alike = _agreement("sketch", "pivot.sketch") >= least_agreement(threshold)
    stars = members.where((F.col("member") != F.col("pivot.member")) & alike)
    stars = stars.select(F.least("pivot.member", "member").alias("a"), F.greatest("pivot.member", "member").alias("b"))
    linked = links(stored(stars.distinct(), "pairs"))
    classes = connected_components(linked)

    rest = members.where(F.col("member") != F.col("pivot.member")).join(classes.withColumnRenamed("node", "member"), "member", "left")
    rest = stored(rest.select("bucket", "member", F.coalesce("component", "member").alias("part")), "rest")
    mixed = rest.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("bucket")
    rest = stored(rest.join(stored(mixed, "mixed"), "bucket"), "rest")
    across = _links_within(rest, texts_of(rest, "member"), rarity, threshold)
    if not across.isEmpty():
        classes = connected_components(linked.union(across).select("a", "b"))

    named = stored(
        texts.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("content", F.coalesce("component", "doc_id").alias("class")),
        "classes",
    )
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("class_id")
    return signed.join(named, "content", "left").select("doc_id", class_id, "content")


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class, the one of the least doc_id.

    Rows without doc_id stay. Rows that repeat a doc_id and its text are one
    document; if the texts differ, each is judged by itself.
    """
    extra = duplicate_classes(docs, threshold).where("doc_id != class_id").select("doc_id", "content").distinct().alias("extra")
    copy = (docs["doc_id"] == F.col("extra.doc_id")) & (F.md5(docs["text"].cast("string")) == F.col("extra.content"))
    return docs.join(extra, copy, "left_anti").select(*[F.col(f"`{column}`") for column in docs.columns]).dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")
