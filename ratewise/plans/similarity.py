"""Similar-title jobs over the rating log, the catalog and the editors' pairs.

Rater sets come from the current ratings: a user belongs to a title's set
when they have a valid rating of it, whatever the score. The ``*_SQL``
constants restate deterministic results in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.hashing import CLASSIC, SEEDED, HashFamily, random_family
from ratewise.operators import evaluation as ev
from ratewise.operators import similarity as sim
from ratewise.operators.components import connected_components
from ratewise.plans.cleaning import _VALID, CURRENT_RATINGS_SQL, current_ratings, distinct_users, loved_interactions, to_interactions
from ratewise.sources import truth_pairs as tp
from ratewise.sources.csv_files import load_ratings
from ratewise.sources.sinks import write_similar_pairs as _write_similar_pairs
from ratewise.sources.storage import stored
from ratewise.sources.tables import read_editor_pairs, read_titles

BAND_WIDTHS = (1, 2, 3, 4, 6, 12)


# ------------------------------------------------- results stated in SQL

def _hash_sql(family: HashFamily, k: int, user: str = "user_id") -> str:
    a, b = family.coefficients[k]
    m = family.modulus
    return f"(({a} * ({user} % {m}) + {b}) % {m})"


def _interactions_sql(source: str = "valid") -> str:
    if source == "loved":
        return f"""(SELECT user_id, item_id FROM (
  SELECT user_id, item_id, rating, row_number() OVER (PARTITION BY user_id, item_id
         ORDER BY rated_at DESC, event_id DESC) AS rn
  FROM rating_log WHERE {_VALID}) WHERE rn = 1 AND rating = 5.0)"""
    return f"(SELECT DISTINCT user_id, item_id FROM rating_log WHERE {_VALID})"


def signatures_sql(family: HashFamily, source: str = "valid") -> str:
    mins = ", ".join(f"min({_hash_sql(family, k)})" for k in range(family.size))
    return f"SELECT item_id, [{mins}] AS signature FROM {_interactions_sql(source)} GROUP BY item_id"


def user_hashes_sql(family: HashFamily) -> str:
    hs = ", ".join(_hash_sql(family, k) for k in range(family.size))
    return f"SELECT user_id, [{hs}] AS hashes FROM (SELECT DISTINCT user_id FROM rating_log WHERE {_VALID})"


def bands_sql(family: HashFamily, rows_per_band: int, source: str = "valid") -> str:
    n_bands = family.size // rows_per_band
    parts = [
        f"SELECT item_id, {t} AS band, signature[{t * rows_per_band + 1}:{(t + 1) * rows_per_band}] AS band_key FROM sig"
        for t in range(n_bands)
    ]
    return f"WITH sig AS ({signatures_sql(family, source)}) " + " UNION ALL ".join(parts)


def candidates_sql(family: HashFamily, rows_per_band: int, source: str = "valid") -> str:
    return f"""WITH bands AS ({bands_sql(family, rows_per_band, source)})
SELECT DISTINCT x.item_id AS item_a, y.item_id AS item_b FROM bands x JOIN bands y
  ON x.band = y.band AND x.band_key = y.band_key AND x.item_id < y.item_id"""


def scored_sql(pairs_sql: str, source: str = "valid") -> str:
    inter = _interactions_sql(source)
    return f"""WITH p AS ({pairs_sql}), inter AS {inter},
sz AS (SELECT item_id, count(*) AS n FROM inter GROUP BY item_id),
common AS (SELECT p.item_a, p.item_b, count(*) AS n_common FROM p
  JOIN inter x ON x.item_id = p.item_a JOIN inter y ON y.item_id = p.item_b AND y.user_id = x.user_id
  GROUP BY p.item_a, p.item_b)
SELECT p.item_a, p.item_b, coalesce(c.n_common, 0) AS n_common,
  coalesce(c.n_common, 0) / (coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(c.n_common, 0)) AS jaccard
FROM p LEFT JOIN common c ON c.item_a = p.item_a AND c.item_b = p.item_b
LEFT JOIN sz a ON a.item_id = p.item_a LEFT JOIN sz b ON b.item_id = p.item_b"""


def similar_sql(family: HashFamily, rows_per_band: int = 2, threshold: float = 0.5, source: str = "valid") -> str:
    scored = scored_sql(candidates_sql(family, rows_per_band, source), source)
    return f"SELECT item_a, item_b, jaccard FROM ({scored}) WHERE jaccard >= {threshold}"


JACCARD_EXACT_SQL = f"""WITH inter AS {_interactions_sql()},
sz AS (SELECT item_id, count(*) AS n FROM inter GROUP BY item_id),
common AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS k FROM inter x
  JOIN inter y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2)
SELECT item_a, item_b, k / (a.n + b.n - k) AS jaccard FROM common
JOIN sz a ON a.item_id = item_a JOIN sz b ON b.item_id = item_b
WHERE k / (a.n + b.n - k) >= 0.5"""

USER_HASHES_SQL = user_hashes_sql(CLASSIC)
MINHASH_SIGNATURES_SQL = signatures_sql(CLASSIC)
MINHASH_SIGNATURES_SEEDED_SQL = signatures_sql(SEEDED)
LSH_BANDS_SQL = bands_sql(CLASSIC, 2)
LSH_CANDIDATES_SQL = candidates_sql(CLASSIC, 2)
LSH_SCORED_CANDIDATES_SQL = scored_sql(LSH_CANDIDATES_SQL)
SIMILAR_ITEMS_SQL = similar_sql(CLASSIC)
SIMILAR_ITEMS_SEEDED_SQL = similar_sql(SEEDED)
SIMILAR_LOVED_ITEMS_SQL = similar_sql(CLASSIC, source="loved")
FILTER_SIMILAR_SQL = similar_sql(CLASSIC, threshold=0.8)
LSH_BUCKET_SIZES_SQL = f"""WITH bands AS ({LSH_BANDS_SQL})
SELECT band, band_key, count(*) AS n_items, count(*) * (count(*) - 1) // 2 AS n_pairs
FROM bands GROUP BY band, band_key HAVING count(*) >= 2"""

READ_TRUTH_PAIRS_SQL = """SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
FROM editor_pairs WHERE item_b IS NOT NULL AND item_a <> item_b"""

CANONICAL_PAIRS_SQL = """SELECT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
FROM editor_pairs WHERE item_b IS NOT NULL"""

PAIR_CONFUSION_SQL = f"""WITH f AS ({SIMILAR_ITEMS_SQL}), g AS ({READ_TRUTH_PAIRS_SQL})
SELECT coalesce(f.item_a, g.item_a) AS item_a, coalesce(f.item_b, g.item_b) AS item_b,
  CASE WHEN f.item_a IS NOT NULL AND g.item_a IS NOT NULL THEN 'tp'
       WHEN f.item_a IS NOT NULL THEN 'fp' ELSE 'fn' END AS outcome
FROM f FULL OUTER JOIN g ON f.item_a = g.item_a AND f.item_b = g.item_b"""

SIMILAR_ITEMS_EVAL_SQL = f"""WITH c AS ({PAIR_CONFUSION_SQL}),
k AS (SELECT count(*) FILTER (WHERE outcome = 'tp') AS tp, count(*) FILTER (WHERE outcome = 'fp') AS fp,
  count(*) FILTER (WHERE outcome = 'fn') AS fn FROM c)
SELECT tp, fp, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM k"""

TRUTH_PAIR_SCORES_SQL = f"""WITH g AS ({READ_TRUTH_PAIRS_SQL}), s AS ({scored_sql(READ_TRUTH_PAIRS_SQL)}),
inter AS {_interactions_sql()}, sz AS (SELECT item_id, count(*) AS n FROM inter GROUP BY item_id),
f AS ({SIMILAR_ITEMS_SQL})
SELECT g.item_a, g.item_b, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, s.n_common,
  CASE WHEN coalesce(a.n, 0) + coalesce(b.n, 0) > 0 THEN s.jaccard END AS jaccard,
  f.item_a IS NOT NULL AS found
FROM g JOIN s ON s.item_a = g.item_a AND s.item_b = g.item_b
LEFT JOIN sz a ON a.item_id = g.item_a LEFT JOIN sz b ON b.item_id = g.item_b
LEFT JOIN f ON f.item_a = g.item_a AND f.item_b = g.item_b"""

SIMILAR_TITLES_REPORT_SQL = f"""WITH f AS ({SIMILAR_ITEMS_SQL})
SELECT f.item_a, ta.title AS title_a, f.item_b, tb.title AS title_b, f.jaccard FROM f
LEFT JOIN titles ta ON ta.item_id = f.item_a LEFT JOIN titles tb ON tb.item_id = f.item_b"""

LSH_RECALL_BY_FAMILY_SQL = f"""WITH e AS (SELECT count(*) AS n FROM ({JACCARD_EXACT_SQL})),
c AS (SELECT count(*) AS n FROM ({SIMILAR_ITEMS_SQL})), s AS (SELECT count(*) AS n FROM ({SIMILAR_ITEMS_SEEDED_SQL}))
SELECT 'classic' AS family, c.n AS found, e.n AS exact_pairs, CASE WHEN e.n > 0 THEN c.n / e.n END AS recall FROM c, e
UNION ALL
SELECT 'seeded', s.n, e.n, CASE WHEN e.n > 0 THEN s.n / e.n END FROM s, e"""

LSH_BAND_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT {r} AS rows_per_band, {12 // r} AS bands,
  (SELECT count(*) FROM ({candidates_sql(CLASSIC, r)})) AS candidates,
  (SELECT count(*) FROM ({similar_sql(CLASSIC, r)})) AS found,
  (SELECT count(*) FROM ({JACCARD_EXACT_SQL})) AS exact_pairs,
  CASE WHEN (SELECT count(*) FROM ({JACCARD_EXACT_SQL})) > 0 THEN
    (SELECT count(*) FROM ({similar_sql(CLASSIC, r)})) / (SELECT count(*) FROM ({JACCARD_EXACT_SQL})) END AS recall"""
    for r in BAND_WIDTHS
)

ITEM_BASED_RECOMMENDATIONS_SQL = f"""WITH r AS ({CURRENT_RATINGS_SQL}), p AS ({SIMILAR_ITEMS_SQL}),
s AS (SELECT item_a AS rated, item_b AS item_id, jaccard FROM p UNION ALL SELECT item_b, item_a, jaccard FROM p)
SELECT r.user_id, s.item_id, count(*) AS n_similar, sum(s.jaccard * r.rating) / sum(s.jaccard) AS score
FROM r JOIN s ON s.rated = r.item_id
WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.user_id = r.user_id AND o.item_id = s.item_id)
GROUP BY r.user_id, s.item_id"""


# ------------------------------------------------------------------- jobs

def user_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve classic hash values of every user with a valid rating."""
    return sim.user_hashes(distinct_users(spark, data_dir).select("user_id"), CLASSIC)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic-family MinHash signature of every rated title."""
    return sim.minhash_signatures(to_interactions(spark, data_dir), CLASSIC)


def minhash_signatures_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded-family MinHash signature (modulo 2^31 - 1) of every rated title."""
    return sim.minhash_signatures(to_interactions(spark, data_dir), SEEDED)


def lsh_bands(spark: SparkSession, data_dir: str, rows_per_band: int = 2) -> DataFrame:
    """Classic signatures cut into bands of ``rows_per_band`` values."""
    return sim.lsh_bands(minhash_signatures(spark, data_dir), rows_per_band, CLASSIC.size)


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title pairs that agree on a whole classic band of the same index."""
    return sim.lsh_candidates(lsh_bands(spark, data_dir))


def lsh_scored_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classic candidate with its exact overlap and Jaccard."""
    interactions = stored(to_interactions(spark, data_dir), "interactions")
    return sim.scored_candidates(sim.lsh_bands(sim.minhash_signatures(interactions)), interactions)


def filter_similar(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Scored classic candidates at or above ``threshold`` (0.8 here)."""
    interactions = stored(to_interactions(spark, data_dir), "interactions")
    return sim.similar_items(interactions, threshold=threshold)


def lsh_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic LSH buckets held by two or more titles."""
    return sim.lsh_bucket_sizes(lsh_bands(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title pairs with rater-set Jaccard >= 0.5 found by classic MinHash LSH."""
    return sim.similar_items(stored(to_interactions(spark, data_dir), "interactions"), CLASSIC)


def similar_items_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same search with the seeded family modulo 2^31 - 1."""
    return sim.similar_items(to_interactions(spark, data_dir), SEEDED)


def similar_items_random_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same search with twelve freshly drawn random hashes modulo 2^31 - 1."""
    return sim.similar_items(to_interactions(spark, data_dir), random_family())


def similar_loved_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic search over the sets of users whose current rating is 5.0."""
    return sim.similar_items(stored(loved_interactions(spark, data_dir), "interactions"), CLASSIC)


def jaccard_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title pair with rater-set Jaccard >= 0.5, without hashing."""
    return sim.jaccard_by_rare_raters(to_interactions(spark, data_dir), 0.5)


def similar_titles_exact(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """All pairs of titles whose rater sets have Jaccard of at least ``threshold``, found through rare raters."""
    return sim.jaccard_by_rare_raters(to_interactions(spark, data_dir), threshold)


def _with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row of ``df`` (equi-join on a constant)."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(one_row.withColumn("_k", F.lit(1))), "_k").drop("_k")


def lsh_recall_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found pairs and recall of the classic and seeded searches against the exact pairs."""
    inter = stored(to_interactions(spark, data_dir), "interactions")
    found = (
        sim.similar_items(inter, CLASSIC).select(F.lit("classic").alias("family"))
        .unionByName(sim.similar_items(inter, SEEDED).select(F.lit("seeded").alias("family")))
        .groupBy("family").agg(F.count(F.lit(1)).alias("found"))
    )
    families = spark.createDataFrame([("classic",), ("seeded",)], "family string")
    exact = sim.jaccard_exact(inter, 0.5).agg(F.count(F.lit(1)).alias("exact_pairs"))
    out = _with_one_row(families.join(found, "family", "left"), exact)
    return out.select(
        "family",
        F.coalesce("found", F.lit(0)).cast("long").alias("found"),
        F.col("exact_pairs").cast("long"),
        F.try_divide(F.coalesce("found", F.lit(0)).cast("double"), F.col("exact_pairs")).alias("recall"),
    )


def lsh_band_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates, found pairs and recall of the classic search for every band width dividing 12."""
    inter = stored(to_interactions(spark, data_dir), "interactions")
    signatures = stored(sim.minhash_signatures(inter, CLASSIC), "signatures")
    per_width = None
    for r in BAND_WIDTHS:
        scores = sim.scored_candidates(sim.lsh_bands(signatures, r, CLASSIC.size), inter)
        counts = scores.agg(F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("jaccard") >= 0.5).alias("found"))
        counts = counts.withColumn("rows_per_band", F.lit(r))
        per_width = counts if per_width is None else per_width.unionByName(counts)
    widths = spark.createDataFrame([(r, 12 // r) for r in BAND_WIDTHS], "rows_per_band int, bands int")
    exact = sim.jaccard_exact(inter, 0.5).agg(F.count(F.lit(1)).alias("exact_pairs"))
    out = _with_one_row(widths.join(per_width, "rows_per_band", "left"), exact)
    found = F.coalesce("found", F.lit(0)).cast("long")
    return out.select(
        "rows_per_band",
        "bands",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        found.alias("found"),
        F.col("exact_pairs").cast("long"),
        F.try_divide(found.cast("double"), F.col("exact_pairs")).alias("recall"),
    )


def read_truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors' pairs as a clean set of unordered title pairs."""
    return tp.read_truth_pairs(read_editor_pairs(spark, data_dir))


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every editors' pair with a second title, smaller id first, repeats kept."""
    return tp.canonical_pairs(read_editor_pairs(spark, data_dir))


def pair_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each found or truth pair labelled tp, fp or fn."""
    return ev.pair_confusion(similar_items(spark, data_dir), read_truth_pairs(spark, data_dir))


def similar_items_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the classic search against the editors' pairs."""
    return ev.pair_metrics(pair_confusion(spark, data_dir))


def truth_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rater counts, overlap, Jaccard and found flag of every editors' pair."""
    truth = read_truth_pairs(spark, data_dir)
    inter = to_interactions(spark, data_dir)
    scored = sim.score_pairs(truth, inter)
    found = similar_items(spark, data_dir).select("item_a", "item_b", F.lit(True).alias("found"))
    return scored.join(found, ["item_a", "item_b"], "left").select(
        "item_a", "item_b", "n_a", "n_b", "n_common", "jaccard",
        F.coalesce("found", F.lit(False)).alias("found"),
    )


def similar_titles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic similar pairs with both catalog titles as stored."""
    titles = read_titles(spark, data_dir).select("item_id", "title")
    pairs = similar_items(spark, data_dir)
    return (
        pairs.join(titles.select(F.col("item_id").alias("item_a"), F.col("title").alias("title_a")), "item_a", "left")
        .join(titles.select(F.col("item_id").alias("item_b"), F.col("title").alias("title_b")), "item_b", "left")
        .select("item_a", "title_a", "item_b", "title_b", "jaccard")
    )


def similar_titles_for_title(spark: SparkSession, data_dir: str, item_id: int | None = None) -> DataFrame:
    """For a title page: similar titles with names and Jaccard, of one title or of every title."""
    pairs = similar_items(spark, data_dir)
    both = pairs.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("similar_item_id"), "jaccard").unionByName(
        pairs.select(F.col("item_b").alias("item_id"), F.col("item_a").alias("similar_item_id"), "jaccard")
    )
    if item_id is not None:
        both = both.where(F.col("item_id") == item_id)
    titles = read_titles(spark, data_dir).select(F.col("item_id").alias("similar_item_id"), F.col("title").alias("similar_title"))
    return both.join(titles, "similar_item_id", "left").select("item_id", "similar_item_id", "similar_title", "jaccard")


def title_groups(pairs: DataFrame) -> DataFrame:
    """Groups of titles that chains of similar pairs connect: (item_id, group_id, group_size)."""
    grouped = connected_components(pairs.select(F.col("item_a").alias("a"), F.col("item_b").alias("b")))
    grouped = grouped.select(F.col("node").alias("item_id"), F.col("component").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("item_id", "group_id", "group_size")


def similar_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and re-listings: the groups of the classic similar pairs."""
    return title_groups(similar_items(spark, data_dir))


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user, the unrated titles similar to rated ones, scored by the user's ratings of those."""
    return sim.item_based_recommendations(current_ratings(spark, data_dir), similar_items(spark, data_dir))


def similar_items_job(spark: SparkSession, ratings_path: str, output_path: str, family: HashFamily = CLASSIC, *, csv: bool = False) -> DataFrame:
    """Run the search over the ratings at ``ratings_path`` and write its text output.

    The ratings are a rating log, or with ``csv`` CSV files. Writes one
    ``a, b, jaccard`` line per pair sorted by pair (replacing earlier output)
    and returns the pairs as read back from the written lines.
    """
    pairs = sim.similar_items(sim.to_interactions(load_ratings(spark, ratings_path, csv)), family)
    _write_similar_pairs(pairs, output_path)
    return _read_similar_lines(spark, output_path)


def similar_items_eval_job(spark: SparkSession, ratings_path: str, editor_pairs_path: str, output_path: str, *, csv: bool = False) -> DataFrame:
    """Run the classic search, write its output and return its precision and recall."""
    written = similar_items_job(spark, ratings_path, output_path, csv=csv)
    truth = tp.read_truth_pairs(spark.read.parquet(editor_pairs_path))
    return ev.pair_metrics(ev.pair_confusion(written, truth))


def _read_similar_lines(spark: SparkSession, path: str) -> DataFrame:
    parts = F.split(F.col("value"), ", ")
    return spark.read.text(path).select(
        parts[0].cast("long").alias("item_a"), parts[1].cast("long").alias("item_b"),
        parts[2].cast("double").alias("jaccard"),
    )
