"""Distributed 1-based ranks over a whole result.

A `row_number()` window without a partition would put every row in one task.  Here the rows are
range partitioned on the ordering and stored, each range is ranked by itself, and its ranks are
moved up by the row counts of the lower ranges, a table with one row per range.  The ordering
must be total (end with a unique column) for the ranks to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..store import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add an int column `name` = 1-based position of each row in `order`."""
    return with_position(df, order, name).withColumn(name, F.col(name).cast("int"))


def with_position(df: DataFrame, order: list[Column], name: str, counted: Column | None = None) -> DataFrame:
    """Add a bigint column `name` = 1-based position of each row in `order`.

    With `counted`, only rows where it holds count: others get the number of those before them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    one = F.lit(1) if counted is None else counted.cast("int")
    below = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum(one).alias("_rows"))
    offsets = offsets.select("_range", F.coalesce(F.sum("_rows").over(below), F.lit(0)).alias("_below"))
    upto = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_place", F.sum(one).over(upto))
    return ranked.join(offsets, "_range").select(*df.columns, (F.col("_place") + F.col("_below")).alias(name))
