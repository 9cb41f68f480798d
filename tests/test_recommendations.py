"""Biases, factors for new users and ranking measures against plain numpy and hand counts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ratewise.operators import biases as bi
from ratewise.operators import factorization as fz
from ratewise.operators import ranking as rk
from ratewise.plans import recommendations as rec

from .test_curation import day, log_of

RATINGS = "user_id long, item_id long, rating double"


@pytest.mark.parametrize("penalty", [5.0, 0.01])
def test_biases_are_the_exact_minimum(spark, penalty):
    rng = np.random.default_rng(8)
    users, items = np.unique(np.stack([rng.zipf(1.4, 900) % 70, rng.zipf(1.4, 900) % 40]), axis=1)
    ratings = rng.integers(1, 11, len(users)) / 2
    train = spark.createDataFrame(list(zip(users.tolist(), items.tolist(), ratings.tolist())), RATINGS)
    mean, biases = bi.fit_biases(train, penalty)
    design = np.zeros((len(users), 110))
    design[np.arange(len(users)), users] = design[np.arange(len(users)), 70 + items] = 1
    want = np.linalg.solve(design.T @ design + penalty * np.eye(110), design.T @ (ratings - ratings.mean()))
    assert math.isclose(mean, ratings.mean())
    found = {(r.side, r.id): r.bias for r in biases.collect()}
    assert len(found) == len(set(users)) + len(set(items))
    assert all(math.isclose(bias, want[id + 70 * (side == "item")], abs_tol=1e-8) for (side, id), bias in found.items())


def test_unknown_users_and_titles_get_the_mean(spark):
    requests = spark.createDataFrame([(1, 1, 1), (2, 1, 9), (3, 9, 9), (4, 9, 9)], "request_id long, user_id long, item_id long")
    mean, biases = bi.fit_biases(spark.createDataFrame([(1, 1, 4.0), (1, 2, 4.0)], RATINGS))
    assert {r.prediction for r in bi.bias_predictions(requests, mean, biases).collect()} == {4.0}
    mean, biases = bi.fit_biases(spark.createDataFrame([], RATINGS))
    assert [r.prediction for r in bi.bias_predictions(requests, mean, biases).collect()] == [None] * 4


def test_new_users_are_predicted_from_saved_titles(spark, scratch_dir):
    # A matrix of rank 3, of which users 51 to 60 join late and every tenth rating is asked for.
    score = lambda u, i: 1 + (u % 5) * (i % 4) / 6 + (u % 3) * (i % 7) / 6
    pairs = [(u, i) for u in range(1, 61) for i in range(1, 41)]
    rows = [(u, i, score(u, i), day(600 if u > 50 else 0)) for u, i in pairs if (u + i) % 10]
    training = spark.createDataFrame(rows + [(1, 1, score(1, 1), day(601))], RATINGS + ", rated_at timestamp")
    asked = [(k, u, i) for k, (u, i) in enumerate(pairs) if not (u + i) % 10]
    requests = spark.createDataFrame(asked + [(9000, 51, 999), (9001, 999, 1)], "request_id long, user_id long, item_id long")
    newcomers = rec.fit_earlier_users(spark, training, scratch_dir)
    model = rec.read_model(spark, scratch_dir)
    assert {r.id for r in model.where("side = 'user'").collect()} == set(range(1, 51))
    found = rec.predict_from_saved_titles(requests, newcomers, model).collect()
    assert {(r.user_id, r.item_id) for r in found} == {(u, i) for _, u, i in asked if u > 50}
    assert math.sqrt(np.mean([(r.prediction - score(r.user_id, r.item_id)) ** 2 for r in found])) < 0.05


def test_folding_in_solves_each_user(spark):
    factors = spark.createDataFrame([("item", 1, [1.0, 0.5]), ("item", 2, [0.2, 2.0]), ("user", 8, [9.0, 9.0])], "side string, id long, features array<double>")
    found = fz.fold_in(spark.createDataFrame([(5, 1, 4.0), (5, 2, 3.0), (5, 99, 1.0), (6, 99, 1.0)], RATINGS), factors, reg=0.1).collect()
    y = np.array([[1, 0.5], [0.2, 2]])
    assert [(r.side, r.id) for r in found] == [("user", 5)]
    assert np.allclose(found[0].features, np.linalg.solve(y.T @ y + 0.2 * np.eye(2), y.T @ [4, 3]))


def test_popular_titles_skip_rated_ones(spark):
    rows = [(u, i, 1.0) for i, n in {10: 5, 11: 4, 12: 4, 13: 1}.items() for u in range(n)] + [(50, 13, 1.0)]
    ratings = spark.createDataFrame(rows, RATINGS).repartition(4)
    users = spark.createDataFrame([(0,), (4,), (50,)], "user_id long")
    found = {(r.user_id, r.rank): r.item_id for r in rk.popular_unseen(ratings, users, 2).collect()}
    assert found == {(4, 1): 11, (4, 2): 12, (50, 1): 10, (50, 2): 11}


def test_ranking_quality(spark):
    relevant = spark.createDataFrame([(1, 7), (1, 8), (1, 9), (2, 7)], "user_id long, item_id long")
    ranked = spark.createDataFrame([(1, 1, 7), (1, 2, 5), (1, 3, 9), (3, 1, 7)], "user_id long, rank int, item_id long")
    row = rk.ranking_quality({"a": ranked}, relevant, 3).first()
    gain = (1 + 1 / math.log2(4)) / (1 + 1 / math.log2(3) + 1 / math.log2(4))
    assert row.n_users == 2 and math.isclose(row.a_recall, (2 / 3) / 2) and math.isclose(row.a_ndcg, gain / 2)


def test_backtest_without_later_likes(spark):
    row = rec.backtest(log_of(spark, [(1, 1, 1, 5.0, 0, 0)])).first()
    assert row.n_users == 0 and row.als_ndcg is None and len(row) == 7
