"""From raw documents to training windows: rules, resampling, near-duplicates, packing.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage
before it kept. All stages but the last return their rows as they came, with every
column, whatever its name. Null, empty and very short texts fail the rules. Rows
that repeat a doc_id and its text become one. An empty table gives no windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.encoding import vocabulary_path
from ratewise.llm.near_duplicates import without_near_duplicates
from ratewise.llm.packing import pack_documents
from ratewise.llm.quality import judge
from ratewise.llm.resampling import resample
from ratewise.sources.storage import stored
from ratewise.sources.tables import read_table


TEXT_COLUMNS = ["doc_id", "text", "lang"]


def _kept(docs: DataFrame, verdicts: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """The rows of ``docs`` with a true ``verdict``; their other columns stay out of reach of ``verdicts``."""
    others = [column for column in docs.columns if column not in TEXT_COLUMNS]
    rows = docs.select(*TEXT_COLUMNS, F.struct(F.lit(0).alias("_"), *[F.col(f"`{column}`") for column in others]).alias("other_columns"))
    back = lambda column: F.col(column) if column in TEXT_COLUMNS else F.col("other_columns")[column].alias(column)
    return verdicts(rows).where(verdict).select(*map(back, docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _kept(docs, judge, "kept")


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents selected for their likeness to documents labelled as good."""
    labels = read_table(spark, sf_dir, "labels")
    return _kept(docs, lambda rows: resample(rows, labels), "selected")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training windows."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
