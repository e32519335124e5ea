"""Stored tables: earlier versions stay readable, empty ones too, and ingest follows its input."""

import tempfile

from ratewise.plans.ingest import ingest_rating_files
from ratewise.store import Store


def test_versions_and_empty_tables(spark):
    store = Store(spark, "some/input", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = store.write(spark.range(3), "t")
    second = store.write(spark.range(5), "t")
    assert (first.count(), second.count(), store.read("t").count()) == (3, 5, 5)
    empty = spark.createDataFrame([], "a int, b string")
    for _ in range(2):
        again = store.reuse_or_write("e", "digest", lambda: empty, ["b"])
        assert again.columns == ["a", "b"] and again.count() == 0


def test_ingest_follows_its_input(spark):
    """Rating lines made up for the test."""
    store = Store(spark, "some/input", tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    def run(*lines):
        rows = spark.createDataFrame([(f, n, line) for f, n, line in lines], "file_name string, line_no long, line string")
        good, bad = ingest_rating_files(store, rows)
        return good.count(), bad.count()

    good = "1::2::4::1234567890"
    assert run(("a", 1, good), ("a", 2, good), ("b", 1, good)) == (3, 0)
    assert run(("a", 1, good), ("a", 2, "bad")) == (1, 1)
    assert run(("a", 1, "bad")) == (0, 1)
