"""Titles that were listed again under a new id, brought together by their raters and names."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.operators.components import connected_components

_YEAR = re.compile(r" \([0-9]{4}\)\Z")


def plain_name(title: str) -> str:
    """A title without differences of case, width and white space, and without its year."""
    folded = unicodedata.normalize("NFKC", title).casefold()
    return _YEAR.sub("", " ".join(folded.split()))


def same_work(a: str, b: str) -> Column:
    """Whether two plain names are equal, or one is the other with a suffix after ' [' or ' - '."""
    continues = lambda longer, shorter: F.startswith(longer, F.concat(shorter, F.lit(" ["))) | F.startswith(longer, F.concat(shorter, F.lit(" - ")))
    a, b = F.col(a), F.col(b)
    return ((a == b) & (a != "")) | continues(a, b) | continues(b, a)


def relisted_works(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """The work of each title that has a re-listing: (item_id, work_id), the work's id being its smallest.

    ``pairs`` (item_a, item_b) are titles with similar raters. Those whose names
    match too are re-listings; chains of them are one work.
    """

    @F.arrow_udf("string")
    def plain_names(column: pa.Array) -> pa.Array:
        return pa.array([None if title is None else plain_name(title) for title in column.to_pylist()], pa.string())

    names = pairs.select("item_a", "item_b")
    for side in ("a", "b"):
        names = names.join(titles.select(F.col("item_id").alias(f"item_{side}"), F.col("title").alias(f"title_{side}")), f"item_{side}")
    names = names.withColumns({f"name_{side}": plain_names(f"title_{side}") for side in ("a", "b")})
    links = names.where(same_work("name_a", "name_b")).select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    return connected_components(links).select(F.col("node").alias("item_id"), F.col("component").alias("work_id"))


def with_work_ids(log: DataFrame, works: DataFrame) -> DataFrame:
    """The rating log with each re-listed title replaced by its work; other titles keep their id."""
    found = log.join(works, "item_id", "left")
    return found.withColumn("item_id", F.coalesce("work_id", "item_id")).select(*log.columns)
