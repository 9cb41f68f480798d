"""Editors' truth pairs: titles that belong together, for scoring the search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.evaluation import canonical_pairs as _canonical


def canonical_pairs(editor_pairs: DataFrame) -> DataFrame:
    """Every listed pair with a second title, smaller id first; repeats and self pairs kept."""
    return _canonical(editor_pairs.where(F.col("item_b").isNotNull()))


def read_truth_pairs(editor_pairs: DataFrame) -> DataFrame:
    """A clean set of unordered pairs: no missing or self pairs, each pair once."""
    return canonical_pairs(editor_pairs).where(F.col("item_a") != F.col("item_b")).distinct()
