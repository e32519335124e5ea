"""Ingest and merge jobs: delivered text lines, catalog changes, feed events.

The stored tables follow the deliveries that are there: each run writes a new version of them
from all delivered lines, so replaced and removed files leave nothing behind, and files that
were delivered twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as parse
from ..operators import upkeep
from ..operators.deliveries import ARCHIVE, PAIR, apply_files
from ..operators.history import rating_periods
from ..operators.merge import apply_events, latest_per_pair, merge_item_catalog as merge_catalog
from ..operators.merge import merge_rating_updates as merge_updates
from ..parts import PartedTable
from ..sources import tables
from ..store import Store
from .study import Study


def ingest_rating_files(store: Store, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse rating lines, and store the good ones and the quarantine."""
    parsed = store.write(parse.parse_rating_lines(lines), "rating_lines_parsed")
    bad = store.write(parse.bad_rating_lines(parsed), "rating_lines_quarantine")
    good = store.write(parse.good_rating_lines(parsed), "delivered_ratings")
    return good.select(*parse.RATING_LINE_COLS), bad


def ingest_rating_lines_into(store: Store, lines: DataFrame) -> DataFrame:
    return ingest_rating_files(store, lines)[0]


def ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings parsed from the delivered rating lines."""
    store = Store(spark, data_dir)
    return ingest_rating_lines_into(store, tables.read_rating_lines(spark, data_dir))


def rating_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rating lines that fail parsing, with a reason."""
    store = Store(spark, data_dir)
    _, bad = ingest_rating_files(store, tables.read_rating_lines(spark, data_dir))
    return bad.select("file_name", "line_no", "line", "reason")


def replace_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating lines with every '::' rewritten to a tab."""
    return parse.replace_delimiter(tables.read_rating_lines(spark, data_dir))


def delivery_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered rating file: copies, lines, good and bad lines, time range."""
    return parse.delivery_file_report(tables.read_rating_lines(spark, data_dir))


def ingest_movie_lines_into(store: Store, lines: DataFrame) -> DataFrame:
    parsed = store.write(parse.parse_movie_lines(lines), "movie_lines_parsed")
    store.write(parsed.where(F.col("item_id").isNull()), "movie_lines_quarantine")
    store.write(parsed.where(F.col("item_id").isNotNull()), "catalog_changes")
    return parsed.select("file_name", "line_no", "item_id", "title", "genres")


def ingest_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog changes parsed from the delivered catalog lines."""
    return ingest_movie_lines_into(Store(spark, data_dir), tables.read_movie_lines(spark, data_dir))


def updated_catalog(store: Store, movies: DataFrame, movie_lines: DataFrame) -> DataFrame:
    changes = ingest_movie_lines_into(store, movie_lines)
    return store.write(merge_catalog(movies, changes), "catalog")


def merge_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with the newest delivered change of each item applied."""
    return updated_catalog(
        Store(spark, data_dir), tables.read_movies(spark, data_dir), tables.read_movie_lines(spark, data_dir)
    )


def merged_ratings(study: Study) -> DataFrame:
    good = ingest_rating_lines_into(study.store, study.table("rating_lines"))
    return study.store.write(merge_updates(study.valid, good), "ratings_merged")


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive plus delivered ratings, the latest rating of each user-item pair."""
    return merged_ratings(Study(spark, data_dir))


def merge_events_into_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive with the live feed applied: newer rates replace, newer withdrawals delete."""
    study = Study(spark, data_dir)
    pairs = latest_per_pair(study.valid)
    merged = apply_events(pairs, study.table("rating_events"))
    return study.store.write(merged, "ratings_with_events")


def apply_rating_files(spark: SparkSession, data_dir: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Per delivered rating file, the pairs that it adds to the archive, updates, and leaves alone.

    The archive is stored in parts by pair, and only parts with changed pairs are written again.
    """
    study = Study(spark, data_dir)
    lines = study.table("rating_lines")
    good = ingest_rating_lines_into(study.store, lines)
    ratings = study.store.write(latest_per_pair(study.valid), "archive_start")
    n_parts = min(4096, max(16, ratings.count() // rows_per_part))
    archive = PartedTable(study.store, "archive", ARCHIVE, PAIR, n_parts)
    archive.replace(ratings)
    return apply_files(archive, lines, good, study.store)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of archive, deliveries and feed, with the period in which it held."""
    study = Study(spark, data_dir)
    good = ingest_rating_lines_into(study.store, study.table("rating_lines"))
    cols = ["user_id", "item_id", "rating", "epoch_s"]
    given = study.valid.select(*cols).unionByName(good.select(*cols))
    return study.store.write(rating_periods(given, study.table("rating_events")), "rating_history")


def refresh_rating_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and means per star value, item, user, genre combination and year, before and after all deliveries.

    The archive is summarised once, while its files stay the same.  Deliveries, feed events and corrected
    genres then change the stored summaries; only the pairs that they name are looked up in the archive.
    """
    study = Study(spark, data_dir)
    store, pair = study.store, ["user_id", "item_id"]
    before = study.movies.select("item_id", "genres")
    archive = store.reuse_or_write("latest_ratings", study.derived_digest("latest_ratings"), lambda: latest_per_pair(study.valid))
    summaries = store.reuse_or_write(
        "archive_summaries",
        study.derived_digest("archive_summaries"),
        lambda: upkeep.summarise(archive.join(before, "item_id", "left")),
    )

    good = ingest_rating_lines_into(store, study.table("rating_lines"))
    events = study.table("rating_events")
    after = updated_catalog(store, study.movies, study.table("movie_lines")).select("item_id", "genres")
    named = good.select(*pair).unionByName(events.select(*pair)).distinct()
    old = store.write(archive.join(named, pair, "left_semi"), "changed_ratings_before")
    new = apply_events(merge_updates(old, good), events)
    changes = [
        upkeep.moved_genres(summaries, before, after),
        upkeep.summarise(old.join(after, "item_id", "left"), -1),
        upkeep.summarise(new.join(after, "item_id", "left")),
    ]
    return upkeep.means(store.write(upkeep.refresh(summaries, changes), "rating_summaries"))
