"""Profiles of any period, answered from one small stored profile per month.

A month's profile holds exact counts per star value, sketches of its users and items, and times at even
steps through its ratings.  Counts add up and sketches unite.  Months follow each other, so the middle of
a period lies in the month that the counts point to, at a place that the steps bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import STAR_GRID, ntz_from_epoch

#: A middle time is off by at most 1 / STEPS of its month's ratings.
STEPS = 400
#: Sketches of 2**14 cells estimate distinct values with a standard error below 1%.
SKETCH_LOG = 14

_STARS = {f"n_{int(2 * star)}_halves": star for star in STAR_GRID}


def month_of(epoch: str) -> Column:
    """Months since year 0, in UTC."""
    at = ntz_from_epoch(epoch)
    return (F.year(at) * 12 + F.month(at) - 1).cast("int")


def month_profiles(ratings: DataFrame) -> DataFrame:
    """One row per calendar month with ratings."""
    return ratings.groupBy(month_of("epoch_s").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("rating") == star).alias(name) for name, star in _STARS.items()],
        F.hll_sketch_agg("user_id", SKETCH_LOG).alias("users"),
        F.hll_sketch_agg("item_id", SKETCH_LOG).alias("items"),
        F.percentile_approx("epoch_s", [j / STEPS for j in range(STEPS + 1)], 10_000).alias("times"),
    )


def _star_at(place: Column) -> Column:
    """The star value at a place in order, from the summed counts per star value."""
    below, upto = F.lit(0), F.lit(0)
    for name in _STARS:
        upto = upto + F.col(name)
        below = below + (upto < place).cast("int")
    return (below + 1) * 0.5


def period_profiles(months: DataFrame, periods: DataFrame) -> DataFrame:
    """The profile of each row of `periods`: all months from `first` to `last`, both included.

    Adds `n`, `avg_rating`, `median_rating`, `users_approx`, `items_approx` and `median_epoch_s`.  Periods
    without ratings are left out.  Work grows with the length of the calendar, not with the ratings.
    """
    period = Window.partitionBy("first", "last")
    each = periods.distinct().withColumn("month", F.explode(F.sequence("first", "last"))).join(months, "month")
    each = each.withColumn("before", F.sum("n").over(period.orderBy("month")) - F.col("n"))
    each = each.withColumn("place", F.floor((F.sum("n").over(period) + 1) / 2) - F.col("before"))
    # Just below the place, so that months with fewer ratings than steps give the exact one.
    step = F.floor((F.col("place") * STEPS - 1) / F.col("n")).cast("int")
    middle = F.when(F.col("place").between(F.lit(1), F.col("n")), F.get("times", step))
    summed = each.groupBy(*periods.columns).agg(
        *[F.sum(c).alias(c) for c in ["n", *_STARS]],
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_approx"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("items_approx"),
        F.max(middle).alias("median_epoch_s"),
    )
    stars = sum(F.col(name) * star for name, star in _STARS.items())
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    return summed.select(
        *periods.columns,
        "n",
        (stars / F.col("n")).alias("avg_rating"),
        ((_star_at(lower) + _star_at(upper)) / 2).alias("median_rating"),
        "users_approx",
        "items_approx",
        "median_epoch_s",
    )


def runs_of_years(months: DataFrame) -> DataFrame:
    """All periods from one year with ratings to the same or a later one."""
    years = months.select(F.floor(F.col("month") / 12).cast("int").alias("year")).agg(F.sort_array(F.collect_set("year")).alias("years"))
    starts = years.select("years", F.explode("years").alias("from_year"))
    runs = starts.select("from_year", F.explode("years").alias("to_year")).where("from_year <= to_year")
    return runs.withColumns({"first": F.col("from_year") * 12, "last": F.col("to_year") * 12 + 11})
