"""Enriched ratings: the input of every analysis and model.

Each distinct usable rating gets a stable `rating_id`, its UTC time as a zone-less
timestamp, the UTC year it was given and the item's title and genres (NULL when the item is
not in the catalog).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ntz_from_epoch, rating_id
from .validate import RATING_COLS as RAW_COLS
from .validate import usable_rows, valid_ratings

#: Columns of a rating itself; title and genres come from the catalog.
RATING_COLS = ["rating_id", "user_id", "item_id", "rating", "rated_at", "rating_year"]
ENRICHED_COLS = [*RATING_COLS, "title", "genres"]
#: A table with up to this many items is sent to every executor, so that ratings stay where they are.
ITEMS_SENT = 2_000_000
#: The same for tables with a row per user, which may have many columns: up to this many values, about 128 MB.
USER_VALUES_SENT = 16_000_000
#: A user with more than this share of all ratings is dealt to several tasks.
HEAVY_SHARE = 0.002
HEAVY_TASKS = 64
#: About so many ratings are told apart and sorted by one task.
RATINGS_PER_TASK = 500_000


def per_item(table: DataFrame, rows: int | None = None) -> DataFrame:
    """A stored table with a row per item, to be joined with ratings; `rows` is their number, if known.

    A session that turns broadcast joins off gets none.
    """
    return _sent(table, ITEMS_SENT, rows)


def per_user(table: DataFrame, rows: int | None = None) -> DataFrame:
    """The same for a table with a row per user.

    Otherwise all ratings are shuffled to meet it once it has some 10 MB, and those of a very active user
    land in one task.
    """
    return _sent(table, USER_VALUES_SENT // len(table.columns), rows)


def _sent(table: DataFrame, most: int, rows: int | None = None) -> DataFrame:
    """The table, sent to every executor or, if it has more rows, looked up in parts.

    Each part is hashed and ratings stream past it.  Sorting them instead would take memory for all
    ratings of a task, and a very active user may have a tenth of them.
    """
    off = str(table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")).startswith("-")
    many = off or (table.count() if rows is None else rows) > most
    return table.hint("shuffle_hash") if many else F.broadcast(table)


def add_catalog(ratings: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Add columns of the catalog, NULL for items that are not in it."""
    return ratings.join(per_item(movies.select("item_id", *columns)), "item_id", "left")


def valid_by_user(ratings: DataFrame) -> DataFrame:
    """Distinct usable ratings, those of a user side by side.

    Sums per user then shrink the table before it is shuffled.  Ratings of very active accounts are
    dealt to several tasks, where each row still meets its copies.  The number of tasks follows from that of
    the ratings, as Spark, which goes by their compressed size, makes tasks that take much memory.
    """
    heavy = ratings.select("user_id").freqItems(["user_id"], HEAVY_SHARE).first()[0]
    spread = F.when(F.col("user_id").isin(list(heavy or [])), F.pmod(F.xxhash64("item_id", "epoch_s"), F.lit(HEAVY_TASKS)))
    tasks = math.ceil(ratings.count() / RATINGS_PER_TASK)
    many = [tasks] if tasks > ratings.sparkSession.sparkContext.defaultParallelism else []
    dealt = ratings.withColumn("deal", F.coalesce(spread, F.lit(0))).repartition(*many, "user_id", "deal")
    return usable_rows(dealt).dropDuplicates([*RAW_COLS, "deal"]).select(*RAW_COLS).sortWithinPartitions("user_id", "epoch_s")


def with_id_and_time(valid: DataFrame) -> DataFrame:
    """Derive id, time and year of distinct usable ratings; other columns stay."""
    rated_at = ntz_from_epoch("epoch_s")
    others = [c for c in valid.columns if c not in RAW_COLS]
    return valid.select(
        rating_id().alias("rating_id"),
        "user_id",
        "item_id",
        "rating",
        rated_at.alias("rated_at"),
        F.year(rated_at).cast("int").alias("rating_year"),
        *others,
    )


def enrich(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Derive id, time and year of distinct usable ratings and join them to the catalog."""
    return add_catalog(with_id_and_time(valid), movies, "title", "genres").select(*ENRICHED_COLS)


def enrich_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Validate raw ratings and enrich them."""
    return enrich(valid_ratings(ratings), movies)
