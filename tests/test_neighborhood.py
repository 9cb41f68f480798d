"""User-based prediction on hand-sized inputs, plus evaluation."""

from __future__ import annotations

import math
import random

import pytest
from ratewise.operators import neighborhood as nb
from ratewise.operators import ratings as rops

# Ratings table of seven users; the last entry per row marks whether it is requested.
F2 = [
    (1, 10, 5.0, False), (1, 20, 3.0, False), (1, 30, 4.0, False), (1, 40, 4.0, True), (1, 50, 1.0, True), (1, 60, 2.0, True),
    (2, 10, 4.0, False), (2, 20, 2.0, False), (2, 30, 3.0, False), (2, 40, 5.0, False),
    (3, 10, 1.0, False), (3, 20, 5.0, False), (3, 30, 3.0, False), (3, 40, 2.0, False),
    (4, 10, 3.0, False), (4, 20, 3.0, False), (4, 30, 3.5, True), (4, 40, 3.0, False), (4, 50, 4.0, False),
    (5, 50, 5.0, False),
    (6, 10, 4.0, False), (6, 20, 3.0, False), (6, 30, 2.0, False), (6, 40, 3.0, False),
    (7, 10, 2.0, True),
]


@pytest.fixture()
def f2(spark):
    ratings = spark.createDataFrame([(u, i, r) for u, i, r, _ in F2], "user_id long, item_id long, rating double")
    req = [(u, i) for u, i, _, q in F2 if q] + [(5, 10)]
    requests = spark.createDataFrame(
        [(k + 1, u, i) for k, (u, i) in enumerate(req)], "request_id long, user_id long, item_id long"
    )
    train = rops.holdout(ratings, requests)
    return ratings, requests, train


def test_holdout_removes_requests(f2):
    ratings, requests, train = f2
    assert train.count() == 20
    assert train.join(requests, ["user_id", "item_id"]).count() == 0


def test_f2_weights(f2):
    _, _, train = f2
    w = {(r.user_a, r.user_b): r.weight for r in nb.pearson_similarity(nb.co_ratings(train)).collect()}
    expected = {(1, 2): 1.0, (1, 3): -1.0, (1, 6): 0.5, (2, 3): -0.831522, (2, 6): 0.316228, (3, 6): -0.478091}
    for k, v in expected.items():
        assert w[k] == pytest.approx(v, abs=1e-6)
    for other in (1, 2, 3, 6):
        assert w[(min(4, other), max(4, other))] == 0.0
    assert w[(4, 5)] == 0.0
    nonzero = {k for k, v in w.items() if v != 0}
    assert nonzero == set(expected)


def test_double_sums_match_exact_sums(f2):
    _, requests, train = f2
    exact = {r.request_id: r.prediction for r in nb.user_based_cf(requests, train).collect()}
    plain = {r.request_id: r.prediction for r in nb.user_based_cf(requests, train, rating_scale=None).collect()}
    assert exact.keys() == plain.keys()
    for k in exact:
        assert exact[k] == pytest.approx(plain[k], abs=1e-9)


def test_blocked_co_ratings_give_same_weights(spark):
    rng = random.Random(5)
    rows = {(u, i): rng.randrange(1, 11) / 2 for u in range(1, 40) for i in range(1, 12) if rng.random() < 0.6}
    train = spark.createDataFrame([(u, i, r) for (u, i), r in rows.items()], "user_id long, item_id long, rating double")
    a = {tuple(r) for r in nb.pearson_similarity(nb.co_ratings(train)).collect()}
    b = {tuple(r) for r in nb.pearson_similarity(nb.co_ratings(train, block_size=3)).collect()}
    assert a == b
    for ua, ub, n, w in a:
        assert -1.0 <= w <= 1.0
        xs = [(rows[(ua, i)], rows[(ub, i)]) for i in range(1, 12) if (ua, i) in rows and (ub, i) in rows]
        assert n == len(xs)
        if n >= 2:
            mx = sum(x for x, _ in xs) / n
            my = sum(y for _, y in xs) / n
            cov = sum((x - mx) * (y - my) for x, y in xs)
            vx = sum((x - mx) ** 2 for x, _ in xs)
            vy = sum((y - my) ** 2 for _, y in xs)
            want = cov / math.sqrt(vx * vy) if vx > 0 and vy > 0 and abs(cov) > 1e-12 else 0.0
            assert w == pytest.approx(want, abs=1e-9)


def test_neighbors_are_symmetric(f2):
    _, _, train = f2
    rows = {tuple(r) for r in nb.user_neighbors(nb.pearson_similarity(nb.co_ratings(train))).collect()}
    assert rows == {(v, u, w) for u, v, w in rows}
    assert all(u != v and w != 0 for u, v, w in rows)


def test_leave_one_out(spark):
    train = spark.createDataFrame([(1, 1, 4.0), (1, 2, 2.0), (1, 3, 3.0), (2, 1, 5.0)], "user_id long, item_id long, rating double")
    rows = {(r.user_id, r.item_id): (r.loo_mean, r.deviation) for r in nb.leave_one_out_deviation(train, rops.user_stats(train)).collect()}
    assert rows[(1, 1)] == (2.5, 1.5)
    assert rows[(2, 1)] == (None, None)


def test_clamp(spark):
    df = spark.createDataFrame([(1, 6.2), (2, -0.4), (3, 2.5), (4, None)], "request_id long, prediction double")
    got = {r.request_id: r.prediction for r in nb.clamp_predictions(df).collect()}
    assert got == {1: 5.0, 2: 0.0, 3: 2.5, 4: None}


def test_prediction_plan_has_no_cartesian_or_python(f2):
    _, requests, train = f2
    plan = nb.user_based_cf(requests, train)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
