"""Approximate results stay within their stated error against exact counts."""

import pandas as pd

from ratewise.plans import events, explore

from .oracle import data_dir


def test_approx_profile_ranks_within_one_percent(spark):
    folder = data_dir("sf0.01")
    got = events.approx_rating_profile(spark, folder).toPandas()
    dev = explore.nested_split(spark, folder).where("split in ('train', 'test')").selectExpr(
        "rating", "cast(unix_micros(cast(rated_at as timestamp)) / 1000000 as double) as epoch_s"
    )
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    values = dev.toPandas()
    for row in got.itertuples():
        col = values[row.column_name]
        n = len(col)
        assert row.n == n
        assert (col == row.value).any()
        rank = (col <= row.value).sum()
        below = (col < row.value).sum()
        target = row.p * n
        assert below - 0.01 * n <= target <= rank + 0.01 * n
