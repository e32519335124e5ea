"""The life of every rating: from when to when each one was the user's opinion of the item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_floor_seconds
from .merge import distinct_events


def rating_periods(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Periods (user_id, item_id, rating, valid_from, valid_to) of all ratings ever given.

    `ratings` set a rating at `epoch_s`; `events` set or withdraw it at `event_at`.  One change per pair and
    second counts: the latest event, else the largest rating.  A rating lasts until the pair's next change,
    and `valid_to` is NULL while there is none.  The order in which changes arrive does not matter.
    """
    given = ratings.select(
        "user_id",
        "item_id",
        F.col("epoch_s").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("event_at"),
        F.lit(None).cast("bigint").alias("event_id"),
        "rating",
        F.lit(True).alias("sets"),
    )
    streamed = distinct_events(events).select(
        "user_id",
        "item_id",
        epoch_floor_seconds("event_at").alias("valid_from"),
        "event_at",
        "event_id",
        "rating",
        (F.col("action") == "rate").alias("sets"),
    )
    # NULL comes first in order, so any event wins over other changes of its second.
    change = F.max(F.struct("event_at", "event_id", "rating", "sets")).alias("change")
    changes = given.unionByName(streamed).groupBy("user_id", "item_id", "valid_from").agg(change)
    following = F.lead("valid_from").over(Window.partitionBy("user_id", "item_id").orderBy("valid_from"))
    dated = changes.withColumn("valid_to", following).where("change.sets")
    return dated.select("user_id", "item_id", F.col("change.rating").alias("rating"), "valid_from", "valid_to")


def ratings_at(periods: DataFrame, epoch_s: int) -> DataFrame:
    """The ratings that held at a moment: user_id, item_id, rating and since when."""
    held = (F.col("valid_from") <= epoch_s) & (F.col("valid_to").isNull() | (F.col("valid_to") > epoch_s))
    return periods.where(held).select("user_id", "item_id", "rating", F.col("valid_from").alias("epoch_s"))
