"""Backtest, ranking, report, taste and deliveries against SQL, and their own laws."""

import duckdb
import pytest

from ratewise.operators.deliveries import ARCHIVE, PAIR, apply_files
from ratewise.parts import PartedTable
from ratewise.plans import ingest
from ratewise.plans.expected_sql import QUERIES as STUDY
from ratewise.sources import tables
from ratewise.store import Store

from .oracle import assert_same


def test_archive_after_all_files_is_the_merged_one(spark, sf001):
    ingest.apply_rating_files(spark, sf001)
    archive = PartedTable(Store(spark, sf001), "archive", ARCHIVE, PAIR)
    assert_same(archive.read(), STUDY["merge_rating_updates"], sf001)


def test_a_delivery_rewrites_only_the_parts_it_touches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    archive = PartedTable(store, "archive", ARCHIVE, PAIR, 32)
    start = spark.range(500).selectExpr("id AS user_id", "id % 7 AS item_id", "3.0D AS rating", "100L AS epoch_s")
    archive.replace(start)
    before = dict(archive.folders)
    rows = [("b", 5, 5, 4.0, 200), ("a", 5, 5, 5.0, 150), ("a", 900, 1, 2.0, 1), ("c", 900, 1, 2.0, 1), ("c", 6, 6, 2.5, 100), ("c", 6, 6, 1.0, 99)]
    ratings = spark.createDataFrame(rows, f"file_name string, {ARCHIVE}")
    files = spark.createDataFrame([("a",), ("b",), ("c",), ("empty",), ("a",)], "file_name string")
    report = lambda: sorted(tuple(r) for r in apply_files(archive, files, ratings, store).collect())
    assert report() == [("a", 2, 1, 1, 0), ("b", 1, 0, 1, 0), ("c", 2, 0, 0, 2), ("empty", 0, 0, 0, 0)]
    again = PartedTable(store, "archive", ARCHIVE, PAIR)
    touched = again.parts_of(ratings.where("user_id <> 6"))
    assert {p for p, folder in again.folders.items() if before.get(p) != folder} == set(touched)
    assert again.n_parts == 32 and again.read().count() == 501
    assert again.read(touched).where("user_id = 5").first().rating == 4.0
    folders = dict(archive.folders)
    assert all(inserted + updated == 0 for _, _, inserted, updated, _ in report())
    assert archive.folders == folders
