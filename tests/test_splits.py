"""Laws of the stratified holdout and the nested split."""

import math

from pyspark.sql import functions as F

from ratewise.functions.columns import rating_id
from ratewise.operators.enrich import valid_by_user
from ratewise.operators.splits import rating_strata, stratified_holdout
from ratewise.store import Store

from .oracle import data_dir


def _held(df):
    return {r["rating_id"] for r in df.where("held").select("rating_id").collect()}


def test_all_equal_ratings_form_one_stratum(spark):
    df = spark.range(0, 1000).select(F.col("id").cast("string").alias("rating_id"), F.lit(4.0).alias("rating"))
    marked, strata = stratified_holdout(df, p=0.25, seed=5)
    assert list(strata.counts) == [0]
    assert marked.where("held").count() == 250


def test_full_fraction_holds_everything(spark):
    df = spark.range(0, 100).select(F.col("id").cast("string").alias("rating_id"), (F.col("id") % 10 / 2 + 0.5).alias("rating"))
    marked, _ = stratified_holdout(df, p=1.0, seed=1)
    assert marked.where("held").count() == 100


def test_breaks_interpolate(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 4])], "rating_id string, rating double")
    assert rating_strata(df).breaks == [1.0, 1.75, 2.5, 3.25, 4.0]


def test_users_stay_together_and_a_heavy_one_is_dealt_out(spark):
    # Made-up ratings: user 0 gives half of them, and every row is there twice.
    rows = spark.range(40000).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 2000).cast("bigint").alias("user_id"),
        (F.col("id") % 997).alias("item_id"),
        F.lit(4.0).alias("rating"),
        F.col("id").alias("epoch_s"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = valid_by_user(rows.unionByName(rows)).select("user_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tasks = {}
    for r in placed:
        tasks.setdefault(r.user_id, set()).add(r.task)
    assert len(placed) == 40000
    assert len(tasks[0]) > 1 and all(len(t) == 1 for user, t in tasks.items() if user)


def test_more_ratings_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr("ratewise.operators.enrich.RATINGS_PER_TASK", 1000)
    rows = spark.range(40000).select(
        (F.col("id") % 4000).alias("user_id"), (F.col("id") % 997).alias("item_id"), F.lit(4.0).alias("rating"), F.col("id").alias("epoch_s")
    )
    sizes = valid_by_user(rows).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 40000
    assert max(r["count"] for r in sizes) < 2000


def test_partitions_are_written_without_sorting(spark, tmp_path):
    store = Store(spark, "made_up", str(tmp_path))
    rows = spark.range(0, 1000, 1, 1).select("id", (F.col("id") % 3).alias("part"))
    written = store.write(rows, "parts", ["part"])
    assert written.count() == 1000
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
