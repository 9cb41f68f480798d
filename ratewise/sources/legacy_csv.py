"""Legacy CSV rating exports, held as (file_name, line_no, line) rows.

Each file's first line is a header and is dropped unread. A data line is split
on every comma (no quoting) and needs three fields: a user id and a title id
(optionally signed runs of ASCII digits) and a finite decimal rating; fields
are trimmed of spaces, tabs and carriage returns, and anything after the
third field is ignored. Parsing is a handful of built-in string expressions,
so it runs inside whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a data line is malformed, in the order they are tested.
LINE_REJECT_REASONS = ["too_few_fields", "bad_user_id", "bad_item_id", "bad_rating"]

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _trim(field: Column) -> Column:
    return F.regexp_replace(field, r"^[ \t\r]+|[ \t\r]+$", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add parsed fields and the first reject reason (null for a good line) to data lines."""
    fields = F.split(F.col("line"), ",", -1)
    f0, f1, f2 = (_trim(F.get(fields, k)) for k in range(3))
    user = F.when(f0.rlike(_INTEGER), f0.try_cast("long"))
    item = F.when(f1.rlike(_INTEGER), f1.try_cast("long"))
    rating = F.when(f2.rlike(_DECIMAL), f2.try_cast("double"))
    finite = rating.isNotNull() & ~F.isnan(rating) & (F.abs(rating) != F.lit(float("inf")))
    reason = (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(user.isNull(), F.lit("bad_user_id"))
        .when(item.isNull(), F.lit("bad_item_id"))
        .when(~finite, F.lit("bad_rating"))
    )
    return lines.select(
        "*",
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        reason.alias("reason"),
    )


def parse_user_items(lines: DataFrame) -> DataFrame:
    """Add the first two fields as ids and the first reject reason to data lines."""
    fields = F.split(F.col("line"), ",", -1)
    user, item = (F.when(f.rlike(_INTEGER), f.try_cast("long")) for f in (_trim(F.get(fields, k)) for k in range(2)))
    reason = (
        F.when(F.size(fields) < 2, F.lit("too_few_fields"))
        .when(user.isNull(), F.lit("bad_user_id"))
        .when(item.isNull(), F.lit("bad_item_id"))
    )
    return lines.select("*", user.alias("user_id"), item.alias("item_id"), reason.alias("reason"))


def strict(parsed: DataFrame, place: Column) -> DataFrame:
    """Parsed lines, of which none may be malformed: the job fails and names the ``place``.

    The failure is raised inside the tasks (``raise_error``), so no line is
    brought to the driver to be checked. It is raised in a filter, so that a
    count or a selection of some columns fails too.
    """
    message = F.concat(F.lit("malformed line in "), place, F.lit(" ("), F.col("reason"), F.lit(")"))
    failure = F.when(F.col("reason").isNotNull(), F.raise_error(message))
    return parsed.where(F.coalesce(failure.cast("boolean"), F.lit(True)))


def data_lines(rating_files: DataFrame) -> DataFrame:
    """Every line but each file's header (line 1)."""
    return rating_files.where(F.col("line_no") > 1)


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "item_id", "rating"
    )


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def read_ratings(rating_files: DataFrame, file_name: str) -> DataFrame:
    """One export read strictly: every data line parsed, the job fails on any malformed line."""
    lines = data_lines(rating_files.where(F.col("file_name") == F.lit(file_name)))
    place = F.concat(F.lit(f"{file_name}: line "), F.col("line_no").cast("string"))
    return strict(parse_lines(lines), place).select("line_no", "user_id", "item_id", "rating")


def rating_file_rejects(rating_files: DataFrame) -> DataFrame:
    """Malformed data lines of all exports with the first reason each fails."""
    return malformed(parse_lines(data_lines(rating_files)))


def ingested_ratings(rating_files: DataFrame) -> DataFrame:
    """Well-formed data lines of all exports as ratings, repeated lines included."""
    return well_formed(parse_lines(data_lines(rating_files)))
