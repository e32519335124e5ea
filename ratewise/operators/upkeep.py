"""Rating summaries that follow the changes instead of being counted again.

A summary holds the number, sum and sum of squares of the ratings of every star value, item, user, genre
combination and year.  All three add up, so a changed rating takes its old value out and puts its new
one in.  When the genres of an item are corrected, the item's own summary moves from one genre
combination to the other.  Stars are multiples of a half, so the sums stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_year

SUMS = ["n", "total", "squares"]


def summarise(rows: DataFrame, sign: int = 1) -> DataFrame:
    """`section`, `key` and the sums of `rows` (user_id, item_id, rating, epoch_s, genres), times `sign`."""
    keys = {"rating": "rating", "item": "item_id", "user": "user_id", "genre": "genres", "year": utc_year("epoch_s")}
    groups = [F.struct(F.lit(name).alias("section"), (F.col(k) if isinstance(k, str) else k).cast("string").alias("key")) for name, k in keys.items()]
    return (
        rows.where("rating IS NOT NULL")
        .select("rating", F.inline(F.array(*groups)))
        .groupBy("section", "key")
        .agg(
            (F.count(F.lit(1)) * sign).alias("n"),
            (F.sum("rating") * sign).alias("total"),
            (F.sum(F.col("rating") * F.col("rating")) * sign).alias("squares"),
        )
    )


def moved_genres(summaries: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What items with other genres in catalog `after` than in `before` take from and bring to genre summaries."""
    items = summaries.where("section = 'item'").withColumn("item_id", F.col("key").cast("bigint"))
    old, new = (c.select("item_id", F.col("genres").alias(name)) for c, name in ((before, "old"), (after, "new")))
    changed = items.join(old, "item_id", "left").join(new, "item_id", "left").where("NOT old <=> new")
    sides = [F.struct(F.col(name).alias("key"), *[(F.col(c) * sign).alias(c) for c in SUMS]) for name, sign in (("old", -1), ("new", 1))]
    return changed.select(F.inline(F.array(*sides))).select(F.lit("genre").alias("section"), "key", *SUMS)


def refresh(summaries: DataFrame, changes: list[DataFrame]) -> DataFrame:
    """`summaries` with all `changes` added: the sums before (`n_before`, ...) and after, per group with ratings."""
    rows = summaries.select("section", "key", *SUMS, *[F.col(c).alias(f"{c}_before") for c in SUMS])
    for change in changes:
        rows = rows.unionByName(change, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*SUMS, *[f"{c}_before" for c in SUMS]]]
    return rows.groupBy("section", "key").agg(*sums).where("n > 0 OR n_before > 0")


def means(refreshed: DataFrame) -> DataFrame:
    """Count and mean of every group before and after, and the standard error of the mean after."""
    n, total, squares = (F.col(c) for c in SUMS)
    size = n.cast("double")
    variance = F.greatest(size * squares - total * total, F.lit(0.0)) / (size * (size - 1))
    return refreshed.select(
        "section",
        "key",
        F.col("n_before").cast("bigint").alias("n_before"),
        F.when(F.col("n_before") > 0, F.col("total_before") / F.col("n_before")).alias("avg_before"),
        n.cast("bigint").alias("n"),
        F.when(n > 0, total / n).alias("avg_rating"),
        F.when(n > 1, F.sqrt(variance / n)).alias("se"),
    )
