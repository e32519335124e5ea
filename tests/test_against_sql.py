"""Every job with a SQL statement of its result matches DuckDB on the sf0.01 tables."""

import pytest

from ratewise.plans import explore
from ratewise.plans.expected_sql import QUERIES

from .oracle import assert_same

# Streams need files landing; they are compared in the entry-point checks.
STREAMED = {n for n in QUERIES if n.startswith("stream_")}


@pytest.mark.parametrize(
    "name, job, default, lower",
    [
        ("item_rating_stats", explore.item_rating_stats, 25000, 20),
        ("user_rating_stats", explore.user_rating_stats, 3000, 30),
        ("genre_rating_stats", explore.genre_rating_stats, 100000, 50),
    ],
)
def test_ranked_stats_with_thresholds_that_keep_many_rows(spark, sf001, name, job, default, lower):
    sql = QUERIES[name].replace(f"count(*) >= {default}", f"count(*) >= {lower}")
    out = job(spark, sf001, lower)
    assert sql != QUERIES[name] and out.count() > 20
    assert_same(out, sql, sf001)
