"""Legacy CSV exports: parsing rules, strict read, quarantine, restartable ingest."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from ratewise.plans.legacy import RatingFileIngest
from ratewise.sources import legacy_csv as lc

# Made-up export lines, one per parsing rule.
LINES = [
    ("a.csv", 1, "﻿userId,movieId,rating,timestamp"),
    ("a.csv", 2, "1,10,4.0,1622426662"),
    ("a.csv", 3, " 2 , 11 , 3.50 ,1622426662\r"),
    ("a.csv", 4, "3,12,5,1622426662,\"quoted, tag\""),
    ("a.csv", 5, "+4,13,1e0"),
    ("a.csv", 6, "5,14,4.,,,"),
    ("b.csv", 1, "user_id,item_id,rating,rated_at"),
    ("b.csv", 2, ""),
    ("b.csv", 3, "8.0,1,3.5,1"),
    ("b.csv", 4, "u7,1,3.5,1"),
    ("b.csv", 5, "7,x1,3.5,1"),
    ("b.csv", 6, "7,1,NA,1"),
    ("b.csv", 7, "7,1,nan"),
    ("b.csv", 8, "7,1"),
    ("b.csv", 9, "7;1;3.5"),
    ("b.csv", 10, "7,1,1e999"),
    ("b.csv", 11, "7,1,-0.5"),
]


@pytest.fixture()
def files(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_rejects_and_ingest_partition_lines(files):
    rejects = {(r.file_name, r.line_no): r.reason for r in lc.rating_file_rejects(files).collect()}
    assert rejects == {
        ("b.csv", 2): "too_few_fields",
        ("b.csv", 3): "bad_user_id",
        ("b.csv", 4): "bad_user_id",
        ("b.csv", 5): "bad_item_id",
        ("b.csv", 6): "bad_rating",
        ("b.csv", 7): "bad_rating",
        ("b.csv", 8): "too_few_fields",
        ("b.csv", 9): "too_few_fields",
        ("b.csv", 10): "bad_rating",
    }
    good = {(r.file_name, r.line_no): (r.user_id, r.item_id, r.rating) for r in lc.ingested_ratings(files).collect()}
    assert good == {
        ("a.csv", 2): (1, 10, 4.0),
        ("a.csv", 3): (2, 11, 3.5),
        ("a.csv", 4): (3, 12, 5.0),
        ("a.csv", 5): (4, 13, 1.0),
        ("a.csv", 6): (5, 14, 4.0),
        ("b.csv", 11): (7, 1, -0.5),
    }
    assert len(good) + len(rejects) == len(LINES) - 2


def test_strict_read(files):
    rows = lc.read_ratings(files, "a.csv").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5, 6]
    with pytest.raises(PySparkException):
        lc.read_ratings(files, "b.csv").collect()


def test_ingest_restarts_and_reruns(spark, files, scratch_dir):
    full = sorted(tuple(r) for r in lc.ingested_ratings(files).collect())
    ingest = RatingFileIngest(spark, scratch_dir, files_per_batch=1)
    assert ingest.run(files, max_batches=1) == 1  # stop after one file
    assert ingest.done().count() == 1
    assert ingest.run(files) == 1  # restart finishes the other file
    assert sorted(tuple(r) for r in ingest.ratings().collect()) == full
    assert ingest.run(files) == 0  # a re-run adds nothing
    assert sorted(tuple(r) for r in ingest.ratings().collect()) == full
    assert ingest.rejects().count() == 9
