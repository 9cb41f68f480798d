"""Rating figures as they were known at a moment, from a log with re-ratings and late arrivals.

An event is known once it was both given and delivered. As events become known,
a pair's current rating appears or changes; the figures of a user or title at a
moment are the sums of these changes before it. Each event is shuffled once with
its pair, where its change is found, and once for its user and its title. A bulk
account or popular title is summed in two steps, within days and over the totals
of days, so that no task has to go through all of its ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.sources.rating_log import valid_events

#: Ratings and requests of a user or title from which on its sums are made day by day.
CROWDED = 100_000

_BEFORE = (Window.unboundedPreceding, -1)


def _half_stars(rating) -> F.Column:
    return F.round(rating * 2).cast("long")


def known_changes(events: DataFrame) -> DataFrame:
    """Each event once, with when it became known (``known_at``) and what it changed then.

    ``n`` is 1 where a user's first rating of a title became known, else 0, and
    ``half_stars`` is the difference to the rating it replaced. An event that is
    older than the known one changes nothing; both are null.
    """
    pair = ["user_id", "item_id"]
    # Copies of an event have its user and title, so one shuffle serves both steps.
    once = events.select(*pair, "event_id", "rating", "rated_at", "loaded_at").repartition(*pair).dropDuplicates([*pair, "event_id"])
    event = F.struct("rated_at", "event_id", "rating")
    known = once.withColumns({"event": event, "known_at": F.greatest("rated_at", "loaded_at")})
    # Of events that became known together, only the latest can be a change.
    before = Window.partitionBy(*pair).orderBy("known_at", F.desc("event")).rowsBetween(*_BEFORE)
    found = known.withColumn("earlier", F.max("event").over(before))
    changed = F.col("earlier").isNull() | (F.col("event") > F.col("earlier"))
    difference = _half_stars(F.col("rating")) - F.coalesce(_half_stars(F.col("earlier.rating")), F.lit(0))
    return found.select(
        *pair, "event_id", "rating", "rated_at", "known_at", F.when(changed, F.col("earlier").isNull().cast("long")).alias("n"), F.when(changed, difference).alias("half_stars")
    )


def _earlier_days(events: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """For every day on which a key has a change or a moment, the sums of its changes on earlier days: (key, day, n_days, half_stars_days)."""
    none = [F.lit(0).cast("long").alias(c) for c in ("n", "half_stars")]
    changed = F.struct(F.to_date("known_at").alias("day"), "n", "half_stars")
    steps = known_changes(events).select(key, F.inline(F.array(changed, F.struct(F.to_date("rated_at").alias("day"), *none))))
    steps = steps.unionByName(requests.select(key, F.to_date("requested_at").alias("day"), *none))
    days = steps.groupBy(key, "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "half_stars")])
    before = Window.partitionBy(key).orderBy("day").rowsBetween(*_BEFORE)
    return days.select(key, "day", *[F.sum(c).over(before).alias(f"{c}_days") for c in ("n", "half_stars")])


def _with_totals(rows: DataFrame, events: DataFrame, requests: DataFrame, key: str, name: str, crowded: int) -> DataFrame:
    """``rows`` with the number and mean of the ratings of their ``key`` that were known strictly before ``at``."""
    keys = events.select(key).unionByName(requests.select(key)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # At most one key for every so many rows of the tables.
    keys = F.broadcast(keys.where(F.col("_n") > crowded).select(key))
    days = _earlier_days(events.join(keys, key, "left_semi"), requests.join(keys, key, "left_semi"), key)

    # A row is needed where its moment is and where it changed something, which are two places for a crowded key only.
    days_of_row = F.array_distinct(F.array(F.to_date("at"), F.to_date(F.when(F.col("n").isNotNull(), F.col("known_at")).otherwise(F.col("at")))))
    placed = rows.join(keys.withColumn("crowded", F.lit(True)), key, "left")
    placed = placed.withColumn("day", F.explode(F.when(F.col("crowded"), days_of_row).otherwise(F.array(F.lit(None).cast("date"))))).drop("crowded")
    is_change = F.col("is_change")
    steps = placed.repartition(key, "day").withColumn("is_change", F.explode(F.array(F.lit(False), F.lit(True)))).where(~is_change | F.col("n").isNotNull())
    steps = steps.withColumn("at", F.when(is_change, F.col("known_at")).otherwise(F.col("at"))).where(F.col("day").isNull() | (F.col("day") == F.to_date("at")))
    before = Window.partitionBy(key, "day").orderBy(F.unix_micros("at")).rangeBetween(*_BEFORE)
    steps = steps.withColumns({f"{c}_before": F.sum(F.when(is_change, F.col(c))).over(before) for c in ("n", "half_stars")})
    found = steps.where(~is_change).join(days, [key, "day"], "left")
    n, half_stars = (F.coalesce(f"{c}_before", F.lit(0)) + F.coalesce(f"{c}_days", F.lit(0)) for c in ("n", "half_stars"))
    n = F.when(F.col(key).isNotNull() & F.col("at").isNotNull(), n).otherwise(F.lit(0))
    return found.select(*rows.columns, n.alias(f"{name}_n"), F.when(n > 0, half_stars / (2 * n)).alias(f"{name}_mean"))


def point_in_time_features(log: DataFrame, requests: DataFrame, *, crowded: int = CROWDED) -> DataFrame:
    """For every valid event and every request, the user's and the title's ratings known just before.

    ``kind`` is 'rating' for events, with the score as ``label``, and 'request'
    for requests, without one. ``user_n`` and ``item_n`` count current ratings as
    of the moment, ``user_mean`` and ``item_mean`` are their means, null for none.
    Redelivered events count once; storage order plays no part.
    """
    events = valid_events(log)
    rows = known_changes(events).withColumnsRenamed({"event_id": "id", "rating": "label", "rated_at": "at"})
    rows = rows.unionByName(requests.select("user_id", "item_id", F.col("request_id").alias("id"), F.col("requested_at").alias("at")), allowMissingColumns=True)
    for key, name in (("user_id", "user"), ("item_id", "item")):
        rows = _with_totals(rows, events, requests, key, name, crowded)
    # Valid events have a score.
    kind = F.when(F.col("label").isNull(), "request").otherwise("rating")
    return rows.select(kind.alias("kind"), "id", "user_id", "item_id", "label", "user_n", "user_mean", "item_n", "item_mean")
