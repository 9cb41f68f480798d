"""Matrix factorisation on a rank-3 matrix, dense ids and saved factors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from ratewise.operators import factorization as fz
from ratewise.operators import ratings as rops


@pytest.fixture(scope="module")
def rank3(spark):
    rows = [
        (u, i, 1 + (u % 5) * (i % 4) / 6 + (u % 3) * (i % 7) / 6)
        for u in range(1, 61)
        for i in range(1, 41)
    ]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    held = [(u, i) for u, i, _ in rows if (u * 31 + i * 17) % 101 < 20] + [(999, 1), (1, 999)]
    requests = spark.createDataFrame(
        [(k, u, i) for k, (u, i) in enumerate(held)], "request_id long, user_id long, item_id long"
    )
    train = rops.holdout(ratings, requests)
    factors = fz.als_fit(train, **fz.ALS_DEFAULTS).checkpoint()
    return ratings, requests, train, factors


def test_factor_table(rank3):
    _, _, train, factors = rank3
    assert factors.where("side = 'user'").count() == train.select("user_id").distinct().count()
    assert factors.where("side = 'item'").count() == train.select("item_id").distinct().count()
    assert factors.where(F.size("features") != 10).count() == 0
    row = factors.first()
    assert all(math.isfinite(v) for v in row.features)


def test_dense_index_handles_64_bit_ids(spark):
    ids = spark.createDataFrame([(2**40 + k,) for k in range(50)] + [(5,)] * 3, "user_id long").repartition(7)
    idx = fz.dense_index(ids, "user_id", "u").collect()
    assert sorted(r.u for r in idx) == list(range(51))
    assert len({r.user_id for r in idx}) == 51


@pytest.mark.parametrize("tile_rows", [7, 2048])
def test_top_unseen_finds_the_missing_titles(rank3, tile_rows):
    ratings = rank3[0]
    train = ratings.where("(user_id + item_id) % 10 != 0")
    factors = fz.als_fit(train, **fz.ALS_DEFAULTS).checkpoint()
    top = fz.top_unseen(factors, train, 10, tile_rows=tile_rows)
    rows = top.join(ratings, ["user_id", "item_id"]).orderBy("user_id", "rank").collect()
    assert len(rows) == top.count() == 60 * 4
    assert all((r.user_id + r.item_id) % 10 == 0 for r in rows)
    assert [r["rank"] for r in rows] == [1, 2, 3, 4] * 60
    assert all(a.prediction >= b.prediction for a, b in zip(rows, rows[1:]) if a.user_id == b.user_id)
    assert math.sqrt(sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows)) < 0.05


@pytest.mark.parametrize("tiles", [1, 3])
def test_top_unseen_sends_users_to_few_tasks(rank3, monkeypatch, tiles):
    monkeypatch.setattr(fz, "TILES", tiles)
    ratings, _, _, factors = rank3
    top = fz.top_unseen(factors, ratings.where("item_id % 4 != 0"), 5, tile_rows=4)
    plan = top._jdf.queryExecution().analyzed().toString()
    assert f"explode(sequence(0, {-(-40 // (4 * tiles)) - 1}" in plan
    users, titles = ({r.id: r.features for r in factors.where(F.col("side") == side).collect()} for side in ("user", "item"))
    found = {(r.user_id, r["rank"]): r.prediction for r in top.collect()}
    for user, features in users.items():
        scores = sorted((sum(a * b for a, b in zip(features, titles[i])) for i in titles if i % 4 == 0), reverse=True)
        assert [found[user, rank] for rank in range(1, 6)] == pytest.approx(scores[:5])


def test_comparison_and_sweep_score_the_same_requests(spark, sf_small):
    from ratewise.plans import factorization

    methods = {r.method: r for r in factorization.model_comparison(spark, sf_small).collect()}
    sweep = {r.reg: r for r in factorization.als_regularisation_sweep(spark, sf_small).collect()}
    assert set(methods) == {"user_mean", "user_based", "als"} and set(sweep) == {0.01, 0.1}
    assert methods["user_mean"].n == methods["user_based"].n >= methods["als"].n == sweep[0.01].n == sweep[0.1].n > 0
    assert all(0 < r.rmse < 5 for r in [*methods.values(), *sweep.values()])
