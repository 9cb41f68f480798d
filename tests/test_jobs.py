"""End-to-end runs: read the tables, write the text outputs, report the metrics."""

from __future__ import annotations

import os

import pytest

from ratewise.plans import factorization, neighborhood, similarity

from .conftest import data_root


def _lines(path):
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return [ln.rstrip("\n") for f in files for ln in open(os.path.join(path, f))]


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_similar_items_job(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "similar")
    pairs = similarity.similar_items_job(spark, f"{small}/rating_log.parquet", out)
    want = {tuple(r) for r in similarity.similar_items(spark, small).collect()}
    assert {tuple(r) for r in pairs.collect()} == want
    keys = [tuple(int(x) for x in ln.split(", ")[:2]) for ln in _lines(out)]
    assert keys == sorted(keys) and len(keys) == len(want)
    metrics = similarity.similar_items_eval_job(
        spark, f"{small}/rating_log.parquet", f"{small}/editor_pairs.parquet", out
    ).first()
    assert metrics.tp + metrics.fp == len(want)


def test_user_based_job(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "ubcf")
    res = neighborhood.user_based_cf_job(
        spark, f"{small}/rating_log.parquet", f"{small}/rating_requests.parquet", out
    )
    preds = res["predictions"].orderBy("request_id").collect()
    lines = _lines(out)
    assert len(lines) == len(preds)
    for ln, p in zip(lines, preds):
        u, i, v = ln.split(", ")
        assert (int(u), int(i)) == (p.user_id, p.item_id)
        assert float(v) == pytest.approx(p.prediction, rel=1e-9)
    n = res["evaluation"].first().n
    assert sum(r.n for r in res["error_histogram"].collect()) <= n


def test_model_based_job(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "als")
    res = factorization.model_based_cf_job(
        spark, f"{small}/rating_log.parquet", f"{small}/rating_requests.parquet", out, os.path.join(scratch_dir, "model")
    )
    keys = [tuple(int(x) for x in ln.split(", ")[:2]) for ln in _lines(out)]
    assert keys == sorted(keys) and len(keys) == res["predictions"].count()
    n = res["evaluation"].first().n
    assert sum(r.n for r in res["error_histogram"].collect()) == n


def test_command_line(spark, small, scratch_dir, capsys):
    from ratewise.__main__ import main

    out = os.path.join(scratch_dir, "cli")
    main(["similar-items", f"{small}/rating_log.parquet", out, "--family", "seeded"], stop=False)
    main(["ingest-exports", f"{small}/rating_files.parquet", os.path.join(scratch_dir, "ingest")], stop=False)
    printed = capsys.readouterr().out.strip().splitlines()
    assert '"report": "similar_items"' in printed[0]
    assert '"report": "ingest"' in printed[1]
    assert len(_lines(out)) == similarity.similar_items_seeded(spark, small).count()
