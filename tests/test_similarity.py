"""Similar-title search on hand-sized inputs: hashing, bands, candidates, verification."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ratewise.functions.hashing import CLASSIC, MERSENNE_31, SEEDED, HashFamily
from ratewise.operators import similarity as sim
from ratewise.operators.pairs import pairs_within_groups

# Rater sets of six titles: 10 and 20 are equal, 30 and 50 share part of them.
F1_RATERS = {10: [1, 2, 3, 4], 20: [1, 2, 3, 4], 30: [1, 2], 40: [3, 4], 50: [1, 5, 6], 60: [6]}


def interactions(spark, raters):
    rows = [(u, i) for i, us in raters.items() for u in us]
    return spark.createDataFrame(rows, "user_id long, item_id long")


def test_classic_family_constants():
    assert CLASSIC.modulus == 671
    assert [a for a, _ in CLASSIC.coefficients] == [1, 3, 5, 7, 9, 27, 13, 15, 17, 19, 21, 23]
    assert [b for _, b in CLASSIC.coefficients] == list(range(1, 13))


def test_seeded_family_constants():
    assert SEEDED.modulus == MERSENNE_31
    assert SEEDED.coefficients[0] == (1373158607, 239081663)
    assert SEEDED.coefficients[11] == (1085242217, 1292825378)


def test_f1_signatures(spark):
    sigs = {r.item_id: r.signature for r in sim.minhash_signatures(interactions(spark, F1_RATERS)).collect()}
    assert sigs[10] == [2, 5, 8, 11, 14, 33, 20, 23, 26, 29, 32, 35]
    assert sigs[20] == sigs[10] and sigs[30] == sigs[10] and sigs[50] == sigs[10]
    assert sigs[40] == [4, 11, 18, 25, 32, 87, 46, 53, 60, 67, 74, 81]
    assert sigs[60] == [7, 20, 33, 46, 59, 168, 85, 98, 111, 124, 137, 150]


def test_classic_modulus_wraps(spark):
    inter = interactions(spark, {1: [30, 100, 671]})
    assert sim.minhash_signatures(inter).first().signature == list(range(1, 13))


def test_hashes_are_exact_for_large_ids(spark):
    ids = [4294967338, 2**62 + 12345, 8589935947, 1]
    df = spark.createDataFrame([(u,) for u in ids], "user_id long")
    for fam in (CLASSIC, SEEDED):
        got = {r.user_id: r.hashes for r in sim.user_hashes(df, fam).collect()}
        for u in ids:
            assert got[u] == [(a * u + b) % fam.modulus for a, b in fam.coefficients]


def test_f1_candidates_and_result(spark):
    inter = interactions(spark, F1_RATERS)
    bands = sim.lsh_bands(sim.minhash_signatures(inter), 2)
    cands = {(r.item_a, r.item_b) for r in sim.lsh_candidates(bands).collect()}
    assert cands == {(10, 20), (10, 30), (10, 50), (20, 30), (20, 50), (30, 50)}
    found = {(r.item_a, r.item_b, r.jaccard) for r in sim.similar_items(inter).collect()}
    assert found == {(10, 20, 1.0), (10, 30, 0.5), (20, 30, 0.5)}
    exact = {(r.item_a, r.item_b, r.jaccard) for r in sim.jaccard_exact(inter).collect()}
    assert exact == found | {(10, 40, 0.5), (20, 40, 0.5)}


def test_band_width_must_divide(spark):
    sigs = sim.minhash_signatures(interactions(spark, F1_RATERS))
    with pytest.raises(ValueError):
        sim.lsh_bands(sigs, 5)
    assert sim.lsh_bands(sigs, 3).where("item_id = 10").count() == 4


def test_blocked_pairs_equal_plain_pairs(spark):
    rng = random.Random(7)
    # One hot group holding most members, plus small ones.
    rows = [(0, m) for m in range(60)] + [(g, rng.randrange(200)) for g in range(1, 15) for _ in range(5)]
    df = spark.createDataFrame(list(set(rows)), "g long, m long")
    want = sorted({(g, min(a, b), max(a, b)) for g, a in set(rows) for g2, b in set(rows) if g == g2 and a < b})
    for block in (1, 7, 1000):
        got = sorted(
            (r.g, r.m_a, r.m_b) for r in pairs_within_groups(df, ["g"], "m", block_size=block).collect()
        )
        assert got == want


def test_overlap_of_every_pair(spark):
    rng = random.Random(3)
    raters = {i: sorted(rng.sample(range(40), rng.randrange(1, 30))) for i in range(1, 25)}
    inter = interactions(spark, raters)
    pairs = spark.createDataFrame([(a, b) for a in raters for b in raters if a < b] + [(1, 999)], "item_a long, item_b long")
    scored = sim.score_pairs(pairs, inter).select("item_a", "item_b", "n_common", "jaccard").collect()
    assert len(scored) == pairs.count()
    for a, b, k, j in scored:
        ua, ub = set(raters.get(a, [])), set(raters.get(b, []))
        assert k == len(ua & ub)
        assert j == (len(ua & ub) / len(ua | ub) if ua | ub else None)


def test_lsh_results_are_exact_rows(spark):
    rng = random.Random(11)
    base = list(range(30))
    raters = {}
    for i in range(1, 40):
        src = raters.get(rng.randrange(1, i)) if i > 1 and rng.random() < 0.6 else None
        s = set(src or rng.sample(base, 6))
        if rng.random() < 0.5:
            s.add(rng.randrange(30, 60))
        raters[i] = sorted(s)
    inter = interactions(spark, raters)
    exact = {tuple(r) for r in sim.jaccard_exact(inter).collect()}
    for fam in (CLASSIC, SEEDED, HashFamily("test", 101, tuple((k + 2, k) for k in range(12)))):
        found = {tuple(r) for r in sim.similar_items(inter, fam).collect()}
        assert found <= exact
    # Identical rater sets always share every band.
    same = interactions(spark, {1: [5, 6, 7], 2: [5, 6, 7]})
    assert sim.similar_items(same, SEEDED).count() == 1


def test_jaccard_threshold_is_inclusive(spark):
    inter = interactions(spark, {1: [1, 2], 2: [1], 3: [1, 2, 3]})
    got = {(r.item_a, r.item_b): r.jaccard for r in sim.jaccard_exact(inter).collect()}
    assert got[(1, 2)] == 0.5 and (1, 3) in got and (2, 3) not in got


def test_bucket_sizes(spark):
    bands = sim.lsh_bands(sim.minhash_signatures(interactions(spark, F1_RATERS)), 2)
    rows = sim.lsh_bucket_sizes(bands).collect()
    assert {r.n_items for r in rows} == {4}
    assert all(r.n_pairs == 6 for r in rows) and len(rows) == 6


def test_plan_has_no_cartesian_or_python(spark):
    inter = interactions(spark, F1_RATERS)
    plan = sim.similar_items(inter)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython"):
        assert bad not in plan


def test_size_bound_keeps_every_qualifying_pair(spark):
    rng = random.Random(4)
    raters = {i: sorted(rng.sample(range(30), rng.randrange(1, 20))) for i in range(1, 30)}
    inter = interactions(spark, raters)
    pairs = spark.createDataFrame([(a, b) for a in raters for b in raters if a < b], "item_a long, item_b long")
    for t in (0.3, 0.5, 0.8):
        full = {(r.item_a, r.item_b) for r in sim.score_pairs(pairs, inter).where(F.col("jaccard") >= t).collect()}
        bounded = {(r.item_a, r.item_b) for r in sim.score_pairs(pairs, inter, min_jaccard=t).where(F.col("jaccard") >= t).collect()}
        assert full == bounded


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_rare_raters_miss_no_pair(spark, threshold):
    rng = random.Random(6)
    rows = {(1, item) for item in range(120)}  # a bulk account
    for family in range(30):
        fans = rng.sample(range(2, 400), rng.choice([1, 2, 3, 8, 40]))
        for item in range(4 * family, 4 * family + 4):
            rows |= {(user, item) for user in fans if rng.random() < 0.85}
    interactions = spark.createDataFrame(sorted(rows), "user_id long, item_id long")
    exact = {tuple(r) for r in sim.jaccard_exact(interactions, threshold).collect()}
    assert exact and {tuple(r) for r in sim.jaccard_by_rare_raters(interactions, threshold).collect()} == exact
    # Two titles with enough raters of their own do not meet through the bulk account.
    assert sim.rare_raters(interactions, threshold).where("user_id = 1 and n_users > 10").count() <= (0 if threshold > 0.3 else 40)


def test_exact_pairs_shuffle_no_pairs_of_titles(spark):
    rng = random.Random(9)
    raters = {item: set(rng.sample(range(60), rng.randrange(1, 9))) | ({99} if item % 2 else set()) for item in range(90)}
    found = sim.jaccard_exact(interactions(spark, raters), 0.4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and ("item_id_a" in line or "item_a" in line)]
    jaccard = {(a, b): len(raters[a] & raters[b]) / len(raters[a] | raters[b]) for a in raters for b in raters if a < b}
    assert {(r.item_a, r.item_b): r.jaccard for r in found.collect()} == {pair: j for pair, j in jaccard.items() if j >= 0.4}
