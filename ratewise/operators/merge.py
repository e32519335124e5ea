"""Upserts into the archive and the catalog.

Each merge is a union of the current table and the changes followed by one aggregation per
key that keeps the winning row (`max_by` over an ordering struct).  The aggregation is
partial per task, so a key with many changes never gathers all of them in one place, and
applying the same changes twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import epoch_floor_seconds


def latest_per_pair(rows: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the largest epoch_s, ties to the larger rating."""
    best = F.max(F.struct("epoch_s", "rating")).alias("_b")
    return rows.groupBy("user_id", "item_id").agg(best).select(
        "user_id", "item_id", F.col("_b.rating").alias("rating"), F.col("_b.epoch_s").alias("epoch_s")
    )


def merge_rating_updates(valid: DataFrame, new_rows: DataFrame) -> DataFrame:
    cols = ["user_id", "item_id", "rating", "epoch_s"]
    return latest_per_pair(valid.select(*cols).unionByName(new_rows.select(*cols)))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_at."""
    cols = [c for c in events.columns if c != "event_id"]
    first = F.min_by(F.struct(*cols), F.col("received_at")).alias("_e")
    return events.groupBy("event_id").agg(first).select("event_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


def latest_event_per_pair(events: DataFrame) -> DataFrame:
    """Latest event per (user_id, item_id) by event_at, ties to the larger event_id.

    A redelivered event counts as its copy with the earliest received_at.
    """
    events = distinct_events(events)
    latest = F.max(F.struct("event_at", "event_id", "action", "rating")).alias("_l")
    return events.groupBy("user_id", "item_id").agg(latest).select(
        "user_id",
        "item_id",
        F.col("_l.event_id").alias("event_id"),
        F.col("_l.action").alias("action"),
        F.col("_l.rating").alias("rating"),
        F.col("_l.event_at").alias("event_at"),
    )


def apply_events(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Apply the latest event of each pair to one-row-per-pair ratings.

    A 'rate' event at least as new as the archived rating (or for a new pair) sets the rating
    and time; a newer 'unrate' removes the pair; older events leave the row as it is.
    """
    ev = latest_event_per_pair(events).select(
        "user_id",
        "item_id",
        F.col("action").alias("_action"),
        F.col("rating").alias("_ev_rating"),
        epoch_floor_seconds("event_at").alias("_t"),
    )
    joined = pairs.select("user_id", "item_id", "rating", "epoch_s").join(ev, ["user_id", "item_id"], "full")
    newer = F.col("_t").isNotNull() & (F.col("epoch_s").isNull() | (F.col("_t") >= F.col("epoch_s")))
    applied = joined.where(~(newer & (F.col("_action") == "unrate")))
    applied = applied.where(F.col("rating").isNotNull() | (newer & (F.col("_action") == "rate")))
    take = newer & (F.col("_action") == "rate")
    return applied.select(
        "user_id",
        "item_id",
        F.when(take, F.col("_ev_rating")).otherwise(F.col("rating")).alias("rating"),
        F.when(take, F.col("_t")).otherwise(F.col("epoch_s")).alias("epoch_s"),
    )


def merge_item_catalog(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest change per item (by file_name, then line_no) wins; other items stay unchanged."""
    kept = changes.where(F.col("item_id").isNotNull())
    newest = kept.groupBy("item_id").agg(
        F.max(F.struct("file_name", "line_no", "title", "genres")).alias("_c")
    ).select("item_id", F.col("_c.title").alias("_t"), F.col("_c.genres").alias("_g"))
    merged = movies.select("item_id", "title", "genres").join(newest, "item_id", "full")
    changed = F.col("_t").isNotNull() | F.col("_g").isNotNull()
    return merged.select(
        "item_id",
        F.when(changed, F.col("_t")).otherwise(F.col("title")).alias("title"),
        F.when(changed, F.col("_g")).otherwise(F.col("genres")).alias("genres"),
    )
