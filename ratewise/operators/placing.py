"""How high a ranking of the catalog places the items that users turned out to like.

All users share one ranking, since their own effects move all their predictions alike.  So an item's
rank among those that a user has not rated is its place in the whole ranking, less the rated
items above it.  That takes one pass over a user's ratings, not a list of all unrated items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import with_position


def liked_ranks(items: DataFrame, rated: DataFrame, liked: DataFrame, k: int = 10) -> DataFrame:
    """Per user with a liked candidate: candidates, liked ones, those among the best k, and the best rank.

    `items` has item_id and `score`, higher is better and ties go to the smaller id.  Candidates are all
    items that the user has no row for in `rated`.
    """
    placed = with_position(items.select("item_id", "score").distinct(), [F.desc("score"), F.asc("item_id")], "place")
    places = placed.select("item_id", "place")
    pairs = liked.select("user_id", "item_id").distinct().join(rated.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    wanted = pairs.join(places, "item_id").select("user_id", "place", F.lit(1).alias("is_liked"))
    seen = rated.select("user_id", "item_id").join(wanted.select("user_id").distinct(), "user_id", "left_semi").distinct()
    both = wanted.unionByName(seen.join(places, "item_id").select("user_id", "place", F.lit(0).alias("is_liked")))
    above = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = both.withColumn("rank", F.when(F.col("is_liked") == 1, F.col("place") - F.sum(1 - F.col("is_liked")).over(above)))
    return ranked.groupBy("user_id").agg(
        (F.lit(placed.count()) - F.sum(1 - F.col("is_liked"))).cast("bigint").alias("n_candidates"),
        F.sum("is_liked").cast("bigint").alias("n_liked"),
        F.count_if(F.col("rank") <= k).cast("bigint").alias("n_hits"),
        F.min("rank").cast("bigint").alias("first_rank"),
    )
