"""One title with most raters and one user with most ratings: their rows are worked on in several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators import neighborhood as nb
from ratewise.operators import similarity as sim
from ratewise.operators.pairs import join_group_values, pairs_across
from ratewise.operators.ratings import user_stats


@pytest.fixture()
def plain_joins(spark):
    """Shuffled joins whose partitions stay as they are, so that a task's rows can be told apart."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


def tasks(df, condition: str) -> int:
    return df.where(condition).select(F.spark_partition_id()).distinct().count()


def test_group_values_reach_the_rows_of_a_hot_key_in_many_tasks(plain_joins):
    rows = plain_joins.range(4000).select(F.when(F.col("id") < 3000, 7).otherwise(F.col("id")).alias("item_id"), F.col("id").alias("user_id"))
    sizes = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    joined = join_group_values(rows, sizes, "item_id", "user_id")
    assert joined.count() == 4000 and joined.where("item_id = 7 and n = 3000").count() == 3000
    assert tasks(joined, "item_id = 7") > 4
    assert tasks(rows.join(sizes, "item_id"), "item_id = 7") == 1


def test_deviations_of_a_bulk_account_come_from_many_tasks(plain_joins):
    ratings = plain_joins.range(3000).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("item_id"), (F.col("id") % 10 / 2 + 0.5).alias("rating"))
    found = nb.leave_one_out_deviation(ratings, user_stats(ratings))
    assert found.count() == 3000 and tasks(found, "user_id = 1") > 4


def test_pairs_across_meet_once_in_many_tasks(plain_joins):
    wanted = plain_joins.range(300).select(F.lit(5).alias("item_id"), F.col("id").alias("user_id")).union(plain_joins.sql("select 6, 1L union all select 9, 2L"))
    raters = plain_joins.range(500).select(F.lit(5).alias("item_id"), F.col("id").alias("neighbor_id")).union(plain_joins.sql("select 6, 3L union all select 8, 4L"))
    met = pairs_across(wanted, raters, "item_id", "user_id", "neighbor_id", block_size=64)
    assert met.count() == met.distinct().count() == 300 * 500 + 1
    assert tasks(met, "item_id = 5") > 4


def test_scored_pairs_of_a_hot_title(plain_joins):
    # Title 0 has 400 raters and is paired with 300 titles that have one each; title 999 has none.
    rows = [(u, 0) for u in range(400)] + [(i, i) for i in range(1, 301)]
    pairs = [(0, i) for i in range(1, 301)] + [(0, 999), (998, 999)]
    interactions = plain_joins.createDataFrame(rows, "user_id long, item_id long")
    scored = sim.score_pairs(plain_joins.createDataFrame(pairs, "item_a long, item_b long"), interactions)
    rows = {(r.item_a, r.item_b): (r.n_a, r.n_b, r.n_common, r.jaccard) for r in scored.collect()}
    assert len(rows) == 302 and rows[0, 7] == (400, 1, 1, 1 / 400)
    assert rows[0, 999] == (400, 0, 0, 0.0) and rows[998, 999] == (0, 0, 0, None)
