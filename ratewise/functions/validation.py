"""Validity rules for rating events.

A rating event is usable when it names a title and carries a score on the
half-star scale. Everything else is quarantined with the first reason that
applies, so that a reject report and the clean table always partition the
input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The half-star rating scale: 0.5, 1.0, 1.5, ..., 5.0.
HALF_STAR_SCALE = [k / 2 for k in range(1, 11)]

# Reject reasons for rating events, in the order they are tested.
EVENT_REJECT_REASONS = ["null_item", "null_rating", "nan_rating", "off_scale"]


def on_half_star_scale(rating: Column) -> Column:
    """True when ``rating`` is one of 0.5, 1.0, ..., 5.0; false for null and NaN."""
    return F.coalesce(rating.isin(HALF_STAR_SCALE), F.lit(False))


def is_valid_event(item_col: str = "item_id", rating_col: str = "rating") -> Column:
    """A rating event is valid when it names a title and has a half-star score."""
    return F.col(item_col).isNotNull() & on_half_star_scale(F.col(rating_col))


def event_reject_reason(item_col: str = "item_id", rating_col: str = "rating") -> Column:
    """First failing rule of an event, or null for a valid event."""
    rating = F.col(rating_col)
    return (
        F.when(F.col(item_col).isNull(), F.lit("null_item"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when(F.isnan(rating), F.lit("nan_rating"))
        .when(~on_half_star_scale(rating), F.lit("off_scale"))
    )
