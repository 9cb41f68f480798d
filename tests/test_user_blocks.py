"""Users weighed block by block: the results of a plain join, without shuffling a row per co-rating."""

from __future__ import annotations

import random

import pytest

from ratewise.operators import neighborhood as nb
from ratewise.operators import ratings as rops
from ratewise.operators import user_blocks


@pytest.fixture(scope="module")
def train(spark):
    rng = random.Random(7)
    rows = [(u, i, rng.randrange(1, 11) / 2) for u in range(1, 60) for i in range(1, 15) if rng.random() < 0.5]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double").localCheckpoint()


def exchanges(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Exchange" in line)


def test_weights_equal_those_of_joined_co_ratings(train):
    found = nb.user_weights(train)
    assert "user_id_a" not in exchanges(found) and "user_a" not in exchanges(found)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, nb.pearson_similarity(nb.co_ratings(train)).collect()))


def test_neighbors_equal_those_of_saved_weights(spark, train):
    # User 99 has no ratings and title 77 no raters; user 1 asks for a title they rated.
    asked = [(u, i) for u in range(1, 60, 4) for i in (2, 5, 77)] + [(99, 2)]
    pairs = spark.createDataFrame(asked, "user_id long, item_id long")
    deviations = nb.leave_one_out_deviation(train, rops.user_stats(train))
    found = nb.pair_neighbors(pairs, deviations)
    assert "user_a" not in exchanges(found)
    saved = nb.pair_neighbors(pairs, deviations, nb.user_weights(train))
    rows = sorted(map(tuple, found.collect()))
    assert rows and rows == sorted(map(tuple, saved.collect()))


def test_predictions_shuffle_no_pairs_of_users(spark, train):
    requests = spark.createDataFrame([(1, 1, 20), (2, 5, 3)], "request_id long, user_id long, item_id long")
    assert "user_id_a" not in exchanges(nb.user_based_cf(requests, train))


def test_runs_hold_whole_users(monkeypatch):
    import numpy as np

    monkeypatch.setattr(user_blocks, "RUN", 10)
    users, count = np.repeat([3, 4, 8, 9], [5, 1, 30, 2]), np.ones(38, int)
    runs = list(user_blocks._runs(users, count))
    assert [n for run in runs for n in range(run.start, run.stop)] == list(range(38))
    assert len(runs) > 1 and all(run.stop == 38 or users[run.stop - 1] != users[run.stop] for run in runs)


def test_copies_for_all_blocks_are_packed(train):
    dealt = user_blocks._dealt(train, 12)
    assert dealt.count() < train.count()
    low, high, two = user_blocks._sides(dealt.where("low = 2 and high = 5").toArrow().to_batches())
    assert two and low.num_rows and high.num_rows
    own = user_blocks._sides(dealt.where("low = high").orderBy("low").toArrow().to_batches())[0]
    assert sorted(zip(*own.to_pydict().values())) == sorted(map(tuple, train.collect()))


def test_neighbors_of_requests_are_not_joined_to_them_again(spark, train):
    # One pair is asked for twice, and user 99 has no ratings.
    requests = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 5, 3), (4, 99, 2)], "request_id long, user_id long, item_id long")
    stats = rops.user_stats(train)
    deviations = nb.leave_one_out_deviation(train, stats)
    found = nb.request_neighbors(requests, stats, deviations)
    assert "neighbor_id" not in exchanges(found)
    rows = sorted(map(tuple, found.collect()))
    assert [r[1:] for r in rows if r[0] == 1] == [r[1:] for r in rows if r[0] == 2] != []
    assert rows == sorted(map(tuple, nb.request_neighbors(requests, stats, deviations, nb.user_weights(train)).collect()))
