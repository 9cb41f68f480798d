"""CSV files read from a path, and jobs that run on them. All lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from ratewise.__main__ import main
from ratewise.operators import neighborhood as nb
from ratewise.operators import ratings as rops
from ratewise.plans import neighborhood
from ratewise.sources import csv_files


def write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as out:
        out.write(text)
    return path


def test_headers_are_dropped_and_ids_read(spark, scratch_dir):
    write(scratch_dir, "a.csv", "7,8\n1,2\n 4294967338 ,-3\r\n1,2\n")
    write(scratch_dir, "b.csv", "\n5,6,4.5,\"x, y\"\n")
    write(scratch_dir, "c.csv", "user_id,item_id\n")
    rows = sorted(tuple(r) for r in csv_files.read_user_items(spark, scratch_dir).collect())
    assert rows == [(1, 2), (1, 2), (5, 6), (4294967338, -3)]


def test_header_of_a_file_in_several_splits(spark, scratch_dir):
    path = write(scratch_dir, "large.csv", "user_id,item_id\n" + "".join(f"{k},{k}\n" for k in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        requests = csv_files.load_requests(spark, path, csv=True)
        assert requests.rdd.getNumPartitions() > 1
        assert [r.user_id for r in requests.orderBy("request_id").collect()] == list(range(5000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line", ["", "1", "x,2", "1,2.0", "1;2"])
def test_malformed_line_fails(spark, scratch_dir, line):
    path = write(scratch_dir, "bad.csv", f"user_id,item_id\n1,2\n{line}\n3,4\n")
    with pytest.raises(Exception, match="malformed line"):
        csv_files.read_user_items(spark, path).count()


def test_command_line_on_csv(spark, scratch_dir, capsys):
    lines = [(u, i, 1 + (u * i) % 9 / 2) for u in range(1, 13) for i in range(1, 9)]
    ratings = write(scratch_dir, "ratings.csv", "userId,movieId,rating\n" + "".join(f"{u},{i},{r}\n" for u, i, r in lines))
    requests = write(scratch_dir, "requests.csv", "userId,movieId\n3,4\n1,2\n")
    main(["user-based-cf", ratings, requests, f"{scratch_dir}/out", "--csv"], stop=False)
    assert '"n": 2' in capsys.readouterr().out
    written = [r.value.split(", ")[:2] for r in spark.read.text(f"{scratch_dir}/out").collect()]
    assert written == [["3", "4"], ["1", "2"]]


def test_predictions_from_saved_weights(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/weights"
    saved = neighborhood.user_similarity_table(spark, sf_small, path)
    want = {r.request_id: r.prediction for r in neighborhood.user_based_cf(spark, sf_small).collect()}
    got = {r.request_id: r.prediction for r in neighborhood.user_based_predict_saved(spark, sf_small, path).collect()}
    assert got == pytest.approx(want)

    train, requests = neighborhood.holdout_training(spark, sf_small), neighborhood.read_requests(spark, sf_small)
    alone = {r.request_id: r.prediction for r in nb.user_based_cf(requests, train, saved.limit(0)).collect()}
    means = {r.request_id: r.prediction for r in rops.user_mean_predictions(requests, rops.user_stats(train)).collect()}
    assert alone == means
