"""Features in time, the dense core, re-listed titles, lockstep accounts and weekly figures on hand-built ratings."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from ratewise.operators.core import ratings_core
from ratewise.operators.history import point_in_time_features
from ratewise.operators.lockstep import lockstep_groups, lockstep_pairs
from ratewise.operators.relisted import plain_name, relisted_works, with_work_ids
from ratewise.plans.curation import reconcile_exports
from ratewise.sources.rating_log import current_ratings
from ratewise.streaming.rating_stream import LOG_SCHEMA, log_stream
from ratewise.streaming.weekly import WeeklyPopularity

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)  # a Monday
REQUESTS = "request_id long, user_id long, item_id long, requested_at timestamp"


def day(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


def log_of(spark, events: list[tuple]):
    """Rating log of (event_id, user_id, item_id, rating, rated on day, loaded on day)."""
    return spark.createDataFrame([(e, u, i, r, day(t), day(l), "web") for e, u, i, r, t, l in events], LOG_SCHEMA)


def test_features_hold_what_was_known_before(spark):
    events = [
        (1, 10, 100, 4.0, 0, 0),
        (2, 10, 101, 2.0, 1, 9),  # arrives eight days late
        (3, 10, 100, 1.0, 5, 5),  # replaces event 1
        (4, 11, 100, 5.0, 5, 5),  # at the same moment as event 3
        (5, 11, 101, 0.7, 6, 6),  # off the scale
        (4, 11, 100, 5.0, 5, 5),  # delivered again
    ]
    asked = spark.createDataFrame([(1, 10, 100, day(5)), (2, 10, 101, day(9)), (3, 10, 101, day(10)), (4, 12, 7, day(10))], REQUESTS)
    rows = {(r.kind, r.id): tuple(r)[4:] for r in point_in_time_features(log_of(spark, events), asked).collect()}
    assert rows == {
        ("rating", 1): (4.0, 0, None, 0, None),
        ("rating", 2): (2.0, 1, 4.0, 0, None),
        ("rating", 3): (1.0, 1, 4.0, 1, 4.0),
        ("rating", 4): (5.0, 0, None, 1, 4.0),
        ("request", 1): (None, 1, 4.0, 1, 4.0),
        ("request", 2): (None, 1, 1.0, 0, None),
        ("request", 3): (None, 2, 1.5, 1, 2.0),
        ("request", 4): (None, 0, None, 0, None),
    }


def test_an_older_event_that_arrives_later_changes_nothing(spark):
    log = log_of(spark, [(1, 1, 1, 5.0, 3, 3), (2, 1, 1, 1.0, 2, 6)])
    asked = spark.createDataFrame([(1, 1, 1, day(4)), (2, 1, 1, day(8))], REQUESTS)
    found = point_in_time_features(log, asked).where("kind = 'request'").collect()
    assert [(r.user_n, r.user_mean) for r in found] == [(1, 5.0), (1, 5.0)]


def test_sums_made_day_by_day_equal_those_in_one_go(spark):
    rng = random.Random(5)
    events = [(e, rng.randrange(4), rng.randrange(5), rng.randrange(1, 11) / 2, t := rng.randrange(80) / 8, t + rng.choice([0, 0, 0.5, 3])) for e in range(150)]
    asked = spark.createDataFrame([(r, rng.randrange(5), rng.randrange(6), day(rng.randrange(160) / 8)) for r in range(60)], REQUESTS)
    log = log_of(spark, events + events[:20])
    found = [sorted(map(tuple, point_in_time_features(log, asked, crowded=n).collect()), key=str) for n in (0, 35, 1000)]
    assert found[0] == found[1] == found[2]
    assert len(found[0]) == 210


def test_features_shuffle_the_rows_three_times(spark, scratch_dir):
    log_of(spark, [(e, e % 30, e % 7, 4.0, e / 50, e / 50) for e in range(300)]).write.parquet(f"{scratch_dir}/log")
    spark.createDataFrame([(1, 1, 1, day(5))], REQUESTS).write.parquet(f"{scratch_dir}/requests")
    features = point_in_time_features(spark.read.parquet(f"{scratch_dir}/log"), spark.read.parquet(f"{scratch_dir}/requests"))
    assert len(features.collect()) == 301
    ran = features._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("Exchange hashpartitioning") == 3


def peeled(rows: set[tuple], k: int) -> set[tuple]:
    while True:
        users, items = Counter(u for u, _ in rows), Counter(i for _, i in rows)
        left = {(u, i) for u, i in rows if users[u] >= k and items[i] >= k}
        if left == rows:
            return rows
        rows = left


@pytest.mark.parametrize("k", [1, 3, 4, 50])
def test_core_equals_peeling_by_hand(spark, k):
    rng = random.Random(4)
    rows = {(int(rng.paretovariate(0.7)) % 60, int(rng.paretovariate(0.7)) % 50) for _ in range(700)}
    ratings = spark.createDataFrame([(u, i, 1.0) for u, i in rows] + [(None, 1, 1.0), (1, None, 1.0)], "user_id long, item_id long, rating double")
    core = ratings_core(ratings, k)
    assert {(r.user_id, r.item_id) for r in core.collect()} == peeled(rows, k)
    assert ratings_core(core, k).count() == core.count()


def test_core_follows_a_chain_of_removals(spark):
    # Each user shares one title with the next; taking away the first user undoes all others in turn.
    rows = [(u, i, 1.0) for u in range(8) for i in (u, u + 1)]
    assert ratings_core(spark.createDataFrame(rows, "user_id long, item_id long, rating double"), 2).count() == 0


def test_plain_names():
    assert plain_name(" VELMORA  (1972)") == "velmora"
    assert plain_name("Ｖｅｌｍｏｒａ　[Remastered]") == "velmora [remastered]"
    assert plain_name("Große Straße (12345)") == "grosse strasse (12345)"
    assert plain_name("(1999)") == "(1999)" and plain_name(" ") == ""


def test_relisted_titles_become_one_work(spark):
    names = {5: "Velmora (1972)", 3: " VELMORA [Remastered]", 9: "velmora [remastered] - Extended", 2: "Velmora II", 7: " ", 8: ""}
    titles = spark.createDataFrame(list(names.items()), "item_id long, title string")
    pairs = spark.createDataFrame([(3, 5), (3, 9), (2, 5), (7, 8), (5, 77)], "item_a long, item_b long")
    works = relisted_works(pairs, titles)
    assert {tuple(r) for r in works.collect()} == {(3, 3), (5, 3), (9, 3)}
    log = log_of(spark, [(1, 1, 5, 4.0, 0, 0), (2, 1, 9, 2.0, 1, 1), (3, 1, 2, 3.0, 0, 0), (4, 2, 77, 1.0, 0, 0), (5, 2, None, 1.0, 0, 0)])
    merged = with_work_ids(log, works)
    assert merged.columns == log.columns and merged.count() == 5
    assert {(r.user_id, r.item_id, r.rating) for r in current_ratings(merged).collect()} == {(1, 3, 2.0), (1, 2, 3.0), (2, 77, 1.0)}


def test_lockstep_needs_three_titles_within_a_week(spark):
    rows = []
    for item in range(3):
        rows += [(1, item, 4.0, day(6.5 + item)), (2, item, 4.0, day(13.5 + item)), (3, item, 4.0, day(20.5 + item))]  # a week apart, to the second
        rows += [(4, item, 4.5, day(6.5)), (5, item, 4.0, day(30)), (6, item, 4.0, day(37) + dt.timedelta(seconds=1))]
        rows += [(8, 50 + item, 1.0, day(3)), (7, 50 + item, 1.0, day(3 if item else 90))]  # only two titles
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp")
    for block_size in (1, 1024):
        groups = lockstep_groups(lockstep_pairs(ratings, block_size=block_size))
        assert {tuple(r) for r in groups.collect()} == {(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)}
    assert lockstep_groups(lockstep_pairs(ratings.limit(0))).count() == 0


def test_exports_are_compared_with_the_log(spark):
    log = log_of(spark, [(1, 1, 1, 4.0, 0, 0), (2, 1, 1, 5.0, 1, 1), (3, 2, 1, 9.0, 0, 0)])
    lines = [(1, 1, 5.0), (1, 1, 5.0), (1, 1, 4.0), (1, 1, 3.0), (1, 1, 8.0), (2, 1, 3.0)]
    found = reconcile_exports(spark.createDataFrame(lines, "user_id long, item_id long, rating double"), log)
    assert {(r.user_id, r.rating): (r.n_lines, r.current_rating, r.status) for r in found.collect()} == {
        (1, 5.0): (2, 5.0, "current"),
        (1, 4.0): (1, 5.0, "superseded"),
        (1, 3.0): (1, 5.0, "conflict"),
        (1, 8.0): (1, 5.0, "invalid"),
        (2, 3.0): (1, None, "missing"),
    }


def test_late_events_correct_a_reported_week(spark, scratch_dir):
    source, root = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "weekly")

    def take_in(events: list[tuple]) -> dict:
        log_of(spark, events).coalesce(1).write.mode("append").parquet(source)
        job = WeeklyPopularity(spark, root)  # as after a restart
        job.run(log_stream(spark, source), os.path.join(root, "_stream_checkpoint"))
        return {(str(r.week), r.item_id): tuple(r)[2:] for r in job.read().collect()}

    first = [(1, 1, 7, 4.0, 0, 0), (2, 2, 7, 3.0, 6.99, 7), (3, 1, 7, 5.0, 7, 7), (4, 3, 7, 9.9, 0, 0)]
    assert take_in(first) == {("2024-01-01", 7): (2, 2, 3.5), ("2024-01-08", 7): (1, 1, 5.0)}
    late = [(1, 1, 7, 4.0, 0, 0), (5, 1, 7, 1.0, 3, 400), (6, 4, 8, 2.0, 401, 401)]
    assert take_in(late) == {("2024-01-01", 7): (3, 2, 8 / 3), ("2024-01-08", 7): (1, 1, 5.0), ("2025-02-03", 8): (1, 1, 2.0)}
    job = WeeklyPopularity(spark, root)
    before = sorted(map(tuple, job.read().collect()))
    job.add(log_of(spark, late), 1)  # the same batch once more, as after a failure
    assert sorted(map(tuple, job.read().collect())) == before
