"""The dense core of a ratings table: every user and every title keeps enough ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.storage import stored


def ratings_core(ratings: DataFrame, k: int = 5) -> DataFrame:
    """The largest subset of ``ratings`` in which every user and every title has at least ``k`` rows.

    Users and titles below ``k`` are dropped in turns until none is left. A turn
    looks up the few that fall short, who have fewer than ``k`` rows each, so no
    popular title or bulk account is gathered anywhere. Repeated rows count each
    time; rows with a null id belong to no core.
    """
    core = stored(ratings.where("user_id is not null and item_id is not null"), "core")
    settled, turn = 0, 0
    keys = ("user_id", "item_id")
    while settled < len(keys):
        key = keys[turn % len(keys)]
        short = stored(core.groupBy(key).count().where(F.col("count") < k).select(key), "short")
        if short.isEmpty():
            settled += 1
        else:
            core, settled = stored(core.join(short, key, "left_anti"), "core"), 1
        turn += 1
    return core
