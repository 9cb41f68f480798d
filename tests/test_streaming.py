"""Incremental maintenance: merges, restarts, replays, streams and incremental pairs."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ratewise.functions.hashing import SEEDED
from ratewise.operators import similarity as sim
from ratewise.sources import rating_log as rl
from ratewise.streaming.current_table import CurrentRatingsTable
from ratewise.streaming.incremental import IncrementalSimilarItems, LogMerge
from ratewise.streaming.rating_stream import (
    SignatureStream,
    log_stream,
    running_item_raters,
    running_user_stats,
    stream_into_table,
)

SCHEMA = (
    "event_id long, user_id long, item_id long, rating double, rated_at timestamp, "
    "loaded_at timestamp, client string"
)


def made_up_log(n=400, days=6, seed=1):
    """A small made-up log over a few arrival days with late, early, repeated and broken events."""
    rng = random.Random(seed)
    rows = []
    for e in range(n):
        day = rng.randrange(days)
        loaded = dt.datetime(2021, 3, 1) + dt.timedelta(days=day, seconds=rng.randrange(86400))
        rated = loaded - dt.timedelta(days=rng.choice([0, 0, 0, 1, 40]), seconds=rng.randrange(-50, 3600))
        rating = rng.choice([k / 2 for k in range(1, 11)] + [None, float("nan"), 6.0])
        item = rng.choice(list(range(1, 25)) + [None])
        rows.append((e, rng.randrange(1, 30), item, rating, rated, loaded, "web"))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    return rows


def as_set(df, cols):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()}


CUR = ["user_id", "item_id", "rating", "rated_at", "event_id"]


def test_table_merge_is_idempotent_and_order_free(spark, scratch_dir):
    log = spark.createDataFrame(made_up_log(), SCHEMA)
    want = as_set(rl.current_ratings(log), CUR)
    table = CurrentRatingsTable(spark, scratch_dir)
    halves = log.randomSplit([0.5, 0.5], seed=3)
    table.merge(halves[1], 1)
    table.merge(halves[0], 2)
    table.merge(halves[0], 2)  # replayed batch
    assert as_set(table.current(), CUR) == want
    assert as_set(table.rejects(), ["event_id"]) == as_set(rl.rating_log_rejects(log), ["event_id"])


def test_day_merge_resumes_after_last_day(spark, scratch_dir):
    log = spark.createDataFrame(made_up_log(), SCHEMA)
    want = as_set(rl.current_ratings(log), CUR)
    merge = LogMerge(spark, scratch_dir, days_per_merge=1)
    assert merge.run(log, max_rounds=2) == 2  # stop after two days
    assert merge.rounds.merged_days().count() == 2
    resumed = LogMerge(spark, scratch_dir, days_per_merge=1)
    assert resumed.run(log) == 4
    assert as_set(resumed.table.current(), CUR) == want
    assert resumed.run(log) == 0


def test_stream_in_several_batches(spark, scratch_dir):
    rows = made_up_log()
    log = spark.createDataFrame(rows, SCHEMA)
    src = os.path.join(scratch_dir, "log")
    for day, part in enumerate(log.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()):
        log.where(F.to_date("loaded_at") == part.d).write.mode("append").parquet(src)
    table = CurrentRatingsTable(spark, os.path.join(scratch_dir, "t"))
    ck = os.path.join(scratch_dir, "ck")
    stream_into_table(log_stream(spark, src, max_files_per_trigger=1), table, ck)
    current = rl.current_ratings(log)
    assert as_set(table.current(), CUR) == as_set(current, CUR)
    stats = current.groupBy("user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    assert as_set(running_user_stats(table), ["user_id", "n", "total"]) == as_set(stats, ["user_id", "n", "total"])
    raters = current.groupBy("item_id").agg(F.count("*").alias("n_raters"), F.max("rated_at").alias("last_rated_at"))
    assert as_set(running_item_raters(table), ["item_id", "n_raters", "last_rated_at"]) == as_set(
        raters, ["item_id", "n_raters", "last_rated_at"]
    )
    # A restart with nothing new changes nothing.
    stream_into_table(log_stream(spark, src, max_files_per_trigger=1), table, ck)
    assert as_set(table.current(), CUR) == as_set(current, CUR)
    sig = SignatureStream(spark, os.path.join(scratch_dir, "s"))
    sig.run(log_stream(spark, src, max_files_per_trigger=2), os.path.join(scratch_dir, "ck2"))
    want = as_set(sim.minhash_signatures(sim.to_interactions(rl.valid_events(log)), SEEDED), ["item_id", "signature"])
    assert as_set(sig.read(), ["item_id", "signature"]) == want


@pytest.mark.parametrize("days_per_merge", [1, 3])
def test_incremental_pairs_equal_batch_search(spark, scratch_dir, days_per_merge):
    rng = random.Random(9)
    rows = []
    groups = [list(range(g * 5, g * 5 + 5)) for g in range(4)]
    for e in range(300):
        item = rng.randrange(1, 16)
        pool = groups[item % 4]
        user = rng.choice(pool) if rng.random() < 0.85 else rng.randrange(100, 130)
        loaded = dt.datetime(2022, 5, 1) + dt.timedelta(days=rng.randrange(5), seconds=rng.randrange(86400))
        rows.append((e, user, item, 4.0, loaded, loaded, "web"))
    log = spark.createDataFrame(rows, SCHEMA)
    job = IncrementalSimilarItems(spark, scratch_dir, days_per_merge=days_per_merge)
    job.run(log, max_rounds=1)
    job.run(log)
    want = as_set(sim.similar_items(sim.to_interactions(rl.valid_events(log)), SEEDED), ["item_a", "item_b", "jaccard"])
    assert as_set(job.result(), ["item_a", "item_b", "jaccard"]) == want
    assert len(want) > 0


def test_late_rows_of_a_merged_day_and_rows_without_arrival_time_are_merged(spark, scratch_dir):
    rows = [r if r[0] % 9 else (*r[:5], None, r[6]) for r in made_up_log()]
    merge = LogMerge(spark, scratch_dir)
    merge.run(spark.createDataFrame(rows[::2], SCHEMA))
    log = spark.createDataFrame(rows, SCHEMA)
    merge.run(log)
    assert as_set(merge.table.current(), CUR) == as_set(rl.current_ratings(log), CUR)
    stats = rl.current_ratings(log).groupBy("user_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    assert as_set(running_user_stats(merge.table), ["user_id", "n", "total"]) == as_set(stats, ["user_id", "n", "total"])


def test_a_backlog_records_the_same_changes_as_daily_merges(spark, scratch_dir):
    log = spark.createDataFrame(made_up_log(), SCHEMA)
    daily, backlog = LogMerge(spark, f"{scratch_dir}/daily", days_per_merge=1), LogMerge(spark, f"{scratch_dir}/backlog")
    assert (daily.run(log), backlog.run(log)) == (6, 1)
    columns = ["day", *CUR, "old_rating", "is_new"]
    assert as_set(daily.table.changes(), columns) == as_set(backlog.table.changes(), columns)


def test_a_merge_stopped_before_its_commit_runs_again(spark, scratch_dir, monkeypatch):
    log = spark.createDataFrame(made_up_log(), SCHEMA)
    merge = LogMerge(spark, scratch_dir)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(spark, "createDataFrame", lambda rows, schema: stop() if rows else spark.sql("select 1").limit(0).selectExpr(
            *[f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in schema.split(", ")]))
        with pytest.raises(KeyboardInterrupt):
            merge.run(log)
    assert merge.table.current().isEmpty()
    merge.run(log)
    assert as_set(merge.table.current(), CUR) == as_set(rl.current_ratings(log), CUR)


def test_pairs_after_a_stop_between_raters_and_pairs(spark, scratch_dir, monkeypatch):
    at = dt.datetime(2022, 5, 1)
    first = [(i, user, item, 4.0, at, at, "web") for i, (user, item) in enumerate([(1, 1), (2, 1), (1, 2), (2, 2)])]
    later = at + dt.timedelta(days=1)
    second = [(9 + i, user, item, 4.0, later, later, "web") for i, (user, item) in enumerate([(5, 8), (6, 8), (5, 9), (6, 9)])]
    job = IncrementalSimilarItems(spark, scratch_dir)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(sim, "minhash_signatures", stop)
        with pytest.raises(KeyboardInterrupt):
            job.run(spark.createDataFrame(first, SCHEMA))
    job.run(spark.createDataFrame(first + second, SCHEMA))
    assert as_set(job.result(), ["item_a", "item_b"]) == {(1, 2), (8, 9)}


def test_a_batch_is_sorted_once_to_find_its_changes(spark, scratch_dir):
    events = spark.createDataFrame([(e, e % 7, e % 5, 4.0, at := dt.datetime(2022, 5, 1 + e % 9), at, "web") for e in range(90)], SCHEMA)
    changed = CurrentRatingsTable(spark, scratch_dir)._changed(events)
    assert changed.collect()
    ran = changed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("Sort [user_id") == 1
