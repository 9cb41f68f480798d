"""Quality rules for documents, in built-in expressions only.

Base rules count words, symbols, repeated lines and repeated three-word runs.
The main rule compares two histograms of a text, of character classes and of its
language's common words and all others, with those of all documents in that
language, by Jensen-Shannon distance. Texts too short for a histogram to mean
anything are not judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import read_table

#: Frequent function words by language code.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
MIN_WORDS = 50
MIN_CHARS = 200
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.2
#: Over the square root of a text's number of words: how far chance alone takes a good text from its language's words.
WORD_CHANCE = 2.2

_SPACE = "[\\x20\\x09-\\x0D]+"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _hits_of(word: str) -> Column:
    return F.size(F.filter("_hits", lambda w: w == word)).cast("double")


def _others_than(words: list[str]) -> Column:
    return (F.size("_words") - F.size(F.filter("_hits", lambda w: w.isin(words)))).cast("double")


def _histograms(docs: DataFrame) -> DataFrame:
    """``docs`` with its words, the language group and both histograms, as arrays of counts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("")
    split = docs.withColumns({"_text": text, "_lang": known, "_words": F.filter(F.split(text, _SPACE), lambda w: w != "")})
    split = split.withColumn("_chars", F.length(F.array_join("_words", "")))
    upper, digits, marks = (F.regexp_count("_text", F.lit(p)) for p in ("\\p{Lu}", "[0-9]", "[^\\p{L}\\p{N}\\s]"))
    split = split.withColumns({"_upper": upper, "_digits": digits, "_marks": marks})
    every = sorted(set().union(*COMMON_WORDS.values()))
    longest = max(map(len, every))
    hits = F.filter("_words", lambda w: (F.length(w) <= longest) & F.lower(w).isin(every))
    split = split.withColumn("_hits", F.transform(hits, F.lower))
    per_language = [
        F.when(F.col("_lang") == lang, F.array(*[_hits_of(word) for word in words], _others_than(words)))
        for lang, words in COMMON_WORDS.items()
    ]
    rest = F.greatest(F.lit(0), F.col("_chars") - F.col("_upper") - F.col("_digits") - F.col("_marks"))
    return split.withColumns(
        {
            "_classes": F.array(*[c.cast("double") for c in (F.col("_upper"), F.col("_digits"), F.col("_marks"), rest)]),
            "_common": F.coalesce(*per_language, F.array().cast("array<double>")),
        }
    )


def language_references(docs: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Summed histograms of all documents by language: one row per supported language and one for the rest."""
    bins = {lang: len(words) + 1 for lang, words in COMMON_WORDS.items()}
    sums = [F.sum(F.get("_classes", F.lit(i))).alias(f"class_{i}") for i in range(4)]
    sums += [F.sum(F.get("_common", F.lit(i))).alias(f"word_{i}") for i in range(max(bins.values()))]
    rows = _histograms(docs.select("text", "lang")).groupBy("_lang").agg(*sums).collect()
    return {r._lang: ([r[f"class_{i}"] for i in range(4)], [r[f"word_{i}"] or 0.0 for i in range(bins.get(r._lang, 0))]) for r in rows}


def _distance(counts: str, references: dict[str, list[float]]) -> Column:
    """Jensen-Shannon distance (0 to 1) of an array of counts from its language's histogram; 0 if either is empty."""
    shares = {lang: [n / sum(reference) for n in reference] for lang, reference in references.items() if sum(reference)}
    if not shares:
        return F.lit(0.0)
    reference = F.coalesce(*[F.when(F.col("_lang") == lang, F.array(*map(F.lit, share))) for lang, share in shares.items()])
    add = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    # A one-element array binds the total and the reference, so that neither is computed per bin.
    bound = F.array(F.struct(F.greatest(add(counts), F.lit(1.0)).alias("total"), reference.alias("reference")))
    divergence = F.transform(bound, lambda x: add(F.zip_with(counts, x["reference"], lambda n, q: part(n / x["total"], q) + part(q, n / x["total"]))) / 2)
    return F.when(add(counts) > 0, F.sqrt(F.greatest(F.lit(0.0), F.coalesce(divergence[0], F.lit(0.0))))).otherwise(0.0)


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with counts, distances and verdicts.

    Adds n_words, word_chars (their characters), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in three-word
    runs that occur twice or more), base_failed, class_distance, word_distance
    and kept. Null texts count as empty and fail for want of words; documents of
    a null or unknown language are compared with each other by character classes
    only. Columns of ``docs`` that bear one of these names are replaced.
    """
    references = language_references(docs)
    out = _histograms(docs)
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.col("_chars").cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
            "_lines": lines,
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    )
    run = lambda i: F.struct(F.xxhash64(*[F.get("_hashes", i + k) for k in range(3)]).alias("run"), i.alias("at"))
    runs = F.when(F.size("_hashes") >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("_hashes") - 3), run)))
    out = out.withColumns({"n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "_runs": runs})
    same = lambda x, i: (F.get("_runs", i - 1)["run"] == x["run"]) | (F.get("_runs", i + 1)["run"] == x["run"])
    out = out.withColumn("_again", F.sort_array(F.transform(F.filter("_runs", same), lambda x: x["at"])))
    covered = F.transform("_again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_again", i + 1) - at, F.lit(3))))
    out = out.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))

    classes = _distance("_classes", {lang: counts for lang, (counts, _) in references.items()})
    words = _distance("_common", {lang: counts for lang, (_, counts) in references.items()})
    out = out.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "class_distance": F.when(F.col("word_chars") >= MIN_CHARS, classes),
            "word_distance": F.when(F.col("n_words") >= MIN_WORDS, words),
        }
    )
    most = F.greatest(F.lit(MAX_WORD_DISTANCE), WORD_CHANCE / F.sqrt(F.greatest(F.lit(1), F.col("n_words"))))
    near = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= most)
    out = out.withColumn("kept", ~F.col("base_failed") & near)
    added = [*_COUNTS, "base_failed", "class_distance", "word_distance", "kept"]
    # A generated row keeps later filters on these columns from being computed anew inside the expressions above.
    return out.select(*[c for c in docs.columns if c not in added], F.inline(F.array(F.struct(*added))))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return judge(docs).select("doc_id", *_COUNTS, "base_failed", "kept", "class_distance", "word_distance")
