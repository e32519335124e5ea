"""Intervals on differences between models, profiles of periods, and ratings of a past moment."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from ratewise.operators.history import rating_periods, ratings_at
from ratewise.operators.merge import apply_events
from ratewise.operators.month_profiles import month_profiles, period_profiles
from ratewise.plans import explore, ingest, models
from ratewise.sources.tables import read_rating_events

from .oracle import duck_rows


PERIODS_SQL = """WITH valid AS (
  SELECT DISTINCT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
    AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)),
dated AS (SELECT *, year(make_timestamp(epoch_s * 1000000)) AS y FROM valid), years AS (SELECT DISTINCT y FROM dated)
SELECT a.y, b.y, count(*), avg(rating), median(rating), count(DISTINCT user_id), count(DISTINCT item_id), list(epoch_s)
FROM years a JOIN years b ON a.y <= b.y JOIN dated d ON d.y BETWEEN a.y AND b.y GROUP BY a.y, b.y"""


def test_periods_match_the_ratings(spark, sf001):
    _, want = duck_rows(PERIODS_SQL, sf001)
    got = {(r.from_year, r.to_year): r for r in explore.period_rating_profile(spark, sf001).collect()}
    assert len(got) == len(want)
    near = 0
    for first, last, n, mean, median, users, items, times in want:
        r = got[first, last]
        assert (r.n, r.median_rating) == (n, median) and r.avg_rating == pytest.approx(mean)
        near += abs(r.users_approx - users) <= 0.05 * users and abs(r.items_approx - items) <= 0.05 * items
        times = np.array(times)
        assert min((times <= r.median_epoch_s).sum(), (times >= r.median_epoch_s).sum()) >= 0.49 * n
    assert near >= 0.95 * len(want)


@pytest.mark.parametrize("n", [1, 2, 3, 25, 399, 400, 401, 1000])
def test_middle_of_one_month(spark, n):
    ratings = spark.range(n).selectExpr("id AS user_id", "1L AS item_id", "3.0D AS rating", "id AS epoch_s")
    month = 1970 * 12
    periods = spark.createDataFrame([(month - 5, month + 3), (month + 1, month + 2)], "first int, last int")
    (r,) = period_profiles(month_profiles(ratings), periods).collect()
    at = r.median_epoch_s
    assert min(at + 1, n - at) >= 0.49 * n and r.n == n


def test_ratings_of_a_past_moment(spark):
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, 4.0, 10), (1, 1, 5.0, 30), (2, 1, 2.0, 20)], "user_id long, item_id long, rating double, epoch_s long"
    )
    events = spark.sql(
        """SELECT * FROM VALUES (7L, 1L, 1L, 'unrate', NULL, timestamp_seconds(20), timestamp_seconds(25)),
        (7L, 1L, 1L, 'unrate', NULL, timestamp_seconds(20), timestamp_seconds(99)),
        (8L, 2L, 1L, 'rate', 1.0D, timestamp_seconds(20.5), timestamp_seconds(25))
        AS t(event_id, user_id, item_id, action, rating, event_at, received_at)"""
    )
    periods = rating_periods(ratings, events)
    assert sorted(map(tuple, periods.collect()), key=str) == [(1, 1, 4.0, 10, 20), (1, 1, 5.0, 30, None), (2, 1, 1.0, 20, None)]
    assert [tuple(r) for r in ratings_at(periods, 19).collect()] == [(1, 1, 4.0, 10)]
    assert [tuple(r) for r in ratings_at(periods, 20).collect()] == [(2, 1, 1.0, 20)]


def test_open_periods_are_the_merged_ratings(spark, sf001):
    """After archive, deliveries and feed, what still holds is what the merges keep."""
    history = ingest.rating_history(spark, sf001)
    assert history.groupBy("user_id", "item_id", "valid_from").count().where("count > 1").isEmpty()
    assert history.where("valid_to <= valid_from").isEmpty()
    merged = apply_events(ingest.merge_rating_updates(spark, sf001), read_rating_events(spark, sf001))
    held = history.where(F.col("valid_to").isNull()).select("user_id", "item_id", "rating", F.col("valid_from").alias("epoch_s"))
    assert held.exceptAll(merged).isEmpty() and merged.exceptAll(held).isEmpty()
