"""Weekly popularity of titles, kept current while rating events stream in.

Every micro-batch appends its valid events, then counts the weeks and titles it
touched again over all their events and appends the new figures; the latest
figures of a week and title count. A late event thereby corrects a week that was
reported long ago. Events are told apart by their id, so a batch that runs again
after a failure, or a copy delivered much later, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.validation import is_valid_event
from ratewise.streaming.current_table import read_or_empty
from ratewise.streaming.rating_stream import run_until_caught_up

EVENTS_SCHEMA = "event_id bigint, user_id bigint, item_id bigint, rating double, week date, month date"
FIGURES_SCHEMA = "week date, item_id bigint, n_ratings bigint, n_raters bigint, mean_rating double, batch_id bigint"


def week_of(time: str) -> F.Column:
    """The Monday, in UTC, of the week that holds a timestamp."""
    day = F.floor(F.unix_seconds(F.col(time)) / 86_400).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday


def weekly_figures(events: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating of each week and title, copies of an event counted once."""
    per_user = events.dropDuplicates(["event_id"]).groupBy("week", "item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.round(F.col("rating") * 2).cast("long")).alias("half_stars")
    )
    return per_user.groupBy("week", "item_id").agg(
        F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_raters"), (F.sum("half_stars") / (2 * F.sum("n"))).alias("mean_rating")
    )


class WeeklyPopularity:
    """Events and weekly figures below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.events_path = f"{root.rstrip('/')}/events"
        self.figures_path = f"{root.rstrip('/')}/figures"

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's valid events and count the weeks and titles they touch again."""
        events = batch.where(is_valid_event()).withColumn("week", week_of("rated_at")).withColumn("month", F.trunc("week", "month"))
        events = events.select("event_id", "user_id", "item_id", "rating", "week", "month").dropDuplicates(["event_id"])
        events.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(self.events_path)
        months = [row.month for row in events.select("month").distinct().collect()]  # one for each month of the calendar at most
        kept = read_or_empty(self.spark, self.events_path, EVENTS_SCHEMA).where(F.col("month").isin(months))
        touched = events.select("week", "item_id").distinct()
        figures = weekly_figures(kept.join(touched, ["week", "item_id"], "left_semi"))
        figures.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.figures_path)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Take in everything that is available and was not taken in before."""
        run_until_caught_up(stream.writeStream.foreachBatch(self.add), checkpoint)

    def read(self) -> DataFrame:
        """The latest figures: (week, item_id, n_ratings, n_raters, mean_rating)."""
        rows = read_or_empty(self.spark, self.figures_path, FIGURES_SCHEMA)
        latest = rows.groupBy("week", "item_id").agg(F.max(F.struct("batch_id", "n_ratings", "n_raters", "mean_rating")).alias("latest"))
        return latest.select("week", "item_id", "latest.n_ratings", "latest.n_raters", "latest.mean_rating")
