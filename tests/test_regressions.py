"""Cases at the edges: exact thresholds, part-file logs, strict reads, saved models, hot groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.operators import similarity as sim
from ratewise.operators.components import connected_components
from ratewise.operators.pairs import pairs_within_groups
from ratewise.plans import cleaning, factorization, similarity, streaming_jobs
from ratewise.sources.legacy_csv import read_ratings


@pytest.mark.parametrize("common, threshold", [(55, 0.55), (56, 0.56), (68, 0.68)])
def test_pair_exactly_at_the_threshold_is_kept(spark, common, threshold):
    rows = [(u, 1) for u in range(100)] + [(u, 2) for u in range(common)]
    inter = spark.createDataFrame(rows, "user_id long, item_id long")
    pairs = spark.createDataFrame([(1, 2)], "item_a long, item_b long")
    scored = sim.score_pairs(pairs, inter, min_jaccard=threshold)
    assert sim.filter_similar(scored, threshold).count() == 1
    assert sim.jaccard_exact(inter, threshold).count() == 1


def test_log_of_part_files_streams_like_a_single_file(spark, sf_small, scratch_dir):
    log = spark.read.parquet(f"{sf_small}/rating_log.parquet")
    log.repartition(3).write.parquet(f"{scratch_dir}/rating_log.parquet")
    want = cleaning.current_ratings(spark, sf_small)
    got = streaming_jobs.streaming_current_ratings(spark, scratch_dir).select(want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()


def test_strict_read_fails_for_every_selection(spark):
    # Lines made up for this test; the third has no number as user.
    lines = ["userId,movieId,rating", "1,2,3.5", "x,2,3.5"]
    files = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    read = read_ratings(files, "a.csv")
    for result in (read, read.select("item_id", "rating")):
        with pytest.raises(Exception, match="malformed line"):
            result.collect()
    with pytest.raises(Exception, match="malformed line"):
        read.count()


def test_a_later_fit_leaves_earlier_results(spark, sf_small, scratch_dir):
    first = factorization.fit_and_save(spark, sf_small, f"{scratch_dir}/model")
    factorization.fit_and_save(spark, sf_small, f"{scratch_dir}/model", rank=2)
    assert len(first.first().features) == 10
    assert len(factorization.read_model(spark, f"{scratch_dir}/model").first().features) == 2


def test_hot_group_pairs_are_complete(spark):
    rows = spark.range(60).select(F.lit(1).alias("g"), F.col("id").alias("m")).union(spark.createDataFrame([(2, 1), (2, 5)], "g int, m long"))
    pairs = pairs_within_groups(rows, ["g"], "m", block_size=7)
    assert pairs.distinct().count() == pairs.count() == 60 * 59 // 2 + 1


def test_components_follow_chains(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 100), (95, 95)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {(i, 1) for i in range(1, 41)} | {(90, 90), (100, 90), (95, 95)}


def test_title_groups_and_pages(spark, sf_small):
    pairs = spark.createDataFrame([(1, 2, 0.5), (2, 3, 0.6), (7, 9, 1.0)], "item_a long, item_b long, jaccard double")
    assert {tuple(r) for r in similarity.title_groups(pairs).collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (9, 7, 2)}
    every = similarity.similar_titles_for_title(spark, sf_small)
    assert every.count() == 2 * similarity.similar_items(spark, sf_small).count()
    one = every.first().item_id
    assert similarity.similar_titles_for_title(spark, sf_small, one).count() == every.where(F.col("item_id") == one).count()
