"""Cleaning the rating log: validity, latest wins, quarantine, profile."""

from __future__ import annotations

import datetime as dt

import pytest

from ratewise.sources import rating_log as rl
from ratewise.sources import truth_pairs as tp

SCHEMA = (
    "event_id long, user_id long, item_id long, rating double, rated_at timestamp, "
    "loaded_at timestamp, client string"
)


def t(day, sec=0):
    return dt.datetime(2020, 1, day, 0, 0, sec)


@pytest.fixture()
def log(spark):
    # Made-up events covering re-ratings, ties, redeliveries and broken scores.
    rows = [
        (1, 100, 7, 4.0, t(1), t(1), "web"),
        (2, 100, 7, 2.5, t(3), t(3), "ios"),        # later re-rating wins
        (2, 100, 7, 2.5, t(3), t(3), "ios"),        # redelivered copy
        (3, 100, 7, 6.0, t(9), t(9), "web"),        # later but off scale: ignored
        (4, 101, 7, 3.0, t(2), t(2), None),
        (5, 101, 7, 1.0, t(2), t(2), "tv"),         # same rated_at, greater event id wins
        (6, 101, 8, float("nan"), t(2), t(2), "tv"),
        (7, 101, None, 3.0, t(2), t(2), "tv"),
        (8, 102, 8, None, t(2), t(2), "tv"),
        (9, 102, 9, 0.5, t(5), t(1), "import"),     # loaded before rated: early
        (10, 102, 9, 5.0, t(1), t(4), "import"),    # arrives late, older rating: loses
        (11, 103, 9, 4.3, t(1), t(1), "web"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_current_ratings(log):
    got = {(r.user_id, r.item_id): (r.rating, r.event_id) for r in rl.current_ratings(log).collect()}
    assert got == {(100, 7): (2.5, 2), (101, 7): (1.0, 5), (102, 9): (0.5, 9)}


def test_rejects(log):
    got = {r.event_id: r.reason for r in rl.rating_log_rejects(log).collect()}
    assert got == {3: "off_scale", 6: "nan_rating", 7: "null_item", 8: "null_rating", 11: "off_scale"}


def test_profile(log):
    p = rl.rating_log_profile(log).first().asDict()
    assert p == {
        "n_rows": 12, "events": 11, "redelivered": 1, "rejected": 5, "valid": 6, "pairs": 3,
        "rerated_pairs": 3, "users": 3, "items": 2, "late": 1, "early": 1,
    }


def test_truth_pairs(spark):
    pairs = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 3), (4, None), (5, 6), (5, 6)], "item_a long, item_b long"
    )
    assert sorted(tuple(r) for r in tp.read_truth_pairs(pairs).collect()) == [(1, 2), (5, 6)]
    assert sorted(tuple(r) for r in tp.canonical_pairs(pairs).collect()) == [(1, 2), (1, 2), (3, 3), (5, 6), (5, 6)]
