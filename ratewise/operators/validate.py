"""Validation of archived rating rows.

Every archived row gets exactly one outcome, the first that applies:

* ``null_field``  - user, item, rating or time is NULL;
* ``off_grid``    - the rating is not on the star grid;
* ``duplicate``   - an extra copy of a row that is stored more than once (one copy escapes);
* ``unknown_item``- the item is not in the catalog (still a usable rating);
* ``ok``.

Repeated rows are found with one aggregation over the four columns, so identical copies meet
in one group after a map-side partial count; no window over the archive is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import on_star_grid

RATING_COLS = ["user_id", "item_id", "rating", "epoch_s"]


def _row_class(ratings: DataFrame) -> DataFrame:
    null_field = (
        F.col("user_id").isNull()
        | F.col("item_id").isNull()
        | F.col("rating").isNull()
        | F.col("epoch_s").isNull()
    )
    return ratings.withColumn(
        "outcome",
        F.when(null_field, F.lit("null_field")).when(~on_star_grid("rating"), F.lit("off_grid")),
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Usable ratings: no NULL field, rating on the grid, each distinct row once."""
    usable = ratings.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("epoch_s").isNotNull()
        & on_star_grid("rating")
    )
    return usable.select(*RATING_COLS).dropDuplicates(RATING_COLS)


def usable_rows(ratings: DataFrame) -> DataFrame:
    """Rows without NULL fields and with a rating on the star grid."""
    return ratings.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("epoch_s").isNotNull()
        & on_star_grid("rating")
    )


def usable_copies(ratings: DataFrame) -> DataFrame:
    """Distinct usable rows with their number of stored copies k."""
    return usable_rows(ratings).groupBy(*RATING_COLS).agg(F.count(F.lit(1)).alias("k"))


def outcome_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Number of archived rows per validation outcome (outcome, n)."""
    classed = _row_class(ratings)
    bad = classed.where(F.col("outcome").isNotNull()).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("n")
    )
    copies = usable_copies(ratings)
    catalog = movies.select("item_id").distinct().withColumn("known", F.lit(True))
    firsts = (
        copies.join(catalog, "item_id", "left")
        .groupBy(F.when(F.col("known"), F.lit("ok")).otherwise(F.lit("unknown_item")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("k") - 1).alias("extra"))
    )
    dup = firsts.agg(F.sum("extra").alias("n")).select(F.lit("duplicate").alias("outcome"), "n")
    counts = bad.unionByName(firsts.select("outcome", "n")).unionByName(dup)
    return counts.where(F.col("n") > 0).select("outcome", F.col("n").cast("bigint").alias("n"))


def quarantine_rows(ratings: DataFrame) -> DataFrame:
    """Rows that cannot be used: NULL fields, off-grid ratings and extra copies of repeated rows.

    A distinct usable row stored k times yields k - 1 'duplicate' rows; the other rows appear
    as often as they are stored.
    """
    classed = _row_class(ratings)
    bad = classed.where(F.col("outcome").isNotNull()).select(*RATING_COLS, "outcome")
    copies = usable_copies(ratings).where(F.col("k") > 1)
    extra = copies.select(
        *RATING_COLS, F.explode(F.sequence(F.lit(2), F.col("k").cast("int"))).alias("copy")
    ).select(*RATING_COLS, F.lit("duplicate").alias("outcome"))
    return bad.unionByName(extra)
