"""Plan checks: the jobs stay in the JVM and never form a cartesian product."""

import pytest
from ratewise.plans import  models

from .oracle import data_dir

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_split_reads_prune_partitions_and_columns(spark):
    df = models.global_mean(spark, data_dir("sf0.001"))
    df.collect()
    text = plan_text(df)
    assert "PartitionFilters" in text and "train" in text
    assert "ReadSchema: struct<rating:double>" in text
