"""Candidates scored block by block: the results of joins, without shuffling a row per candidate."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ratewise.operators import similarity as sim
from ratewise.operators import title_blocks
from ratewise.plans import similarity as plans


def test_scored_candidates_equal_those_of_joins(spark):
    rng = random.Random(3)
    rows = {(u, i) for i in range(80) for u in rng.sample(range(1, 40), rng.randrange(1, 12))} | {(99, i) for i in range(60)}
    interactions = spark.createDataFrame(sorted(rows), "user_id long, item_id long").localCheckpoint()
    bands = sim.lsh_bands(sim.minhash_signatures(interactions))
    found = sim.scored_candidates(bands, interactions)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "item_a" in line]
    joined = sim.lsh_scored_candidates(sim.lsh_candidates(bands), interactions)
    rows = sorted(map(tuple, found.collect()))
    assert rows and rows == sorted(map(tuple, joined.collect()))


@pytest.mark.parametrize("bulk", [0, 3, 1000])
def test_users_of_many_titles_count_like_others(monkeypatch, bulk):
    monkeypatch.setattr(title_blocks, "BULK", bulk)
    monkeypatch.setattr("ratewise.operators.user_blocks.RUN", 20)
    rng = random.Random(4)
    raters = {i: set(rng.sample(range(12), 5)) | {50} for i in range(30)}
    rows = [(i, u, False) for i, users in raters.items() for u in users] + [(i, 7, True) for i in raters]
    table = pa.table({name: np.array(column) for name, column in zip(("item_id", "value", "is_band"), zip(*rows))})
    found = {(a, b): (n, total) for run in title_blocks._scored(table, table, True, 0.0) for a, b, n, total in zip(*run)}
    assert found == {(a, b): (len(raters[a] & raters[b]), len(raters[a] | raters[b])) for a in raters for b in raters if a < b}


@pytest.mark.parametrize("search", [plans.similar_loved_items, plans.pair_confusion])
def test_search_reduces_the_log_once(spark, scratch_dir, search):
    rows = [(10 * i + u, u, i, 5.0) for i in (1, 2, 3) for u in range(1, 4 + i // 3)]
    log = spark.createDataFrame(rows, "event_id long, user_id long, item_id long, rating double")
    log.selectExpr("*", "timestamp '2024-01-01' as rated_at").write.parquet(f"{scratch_dir}/rating_log.parquet")
    editors = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "item_a long, item_b long")
    editors.write.parquet(f"{scratch_dir}/editor_pairs.parquet")
    found = search(spark, scratch_dir)
    assert "rating_log" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.item_a, r.item_b): r[2] for r in found.collect()}[1, 2] in (1.0, "tp")
