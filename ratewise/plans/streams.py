"""Streaming jobs: each consumes a landing folder to completion and returns its sink table.

`out` is the job's own folder; it holds the checkpoint and the sink, so running the job again
with the same `out` resumes where it stopped and processes only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming import feed
from .study import Study


def stream_dedupe_rating_events(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Feed events with redeliveries dropped, the earliest received copy kept."""
    return feed.run_dedupe_events(spark, landing, f"{out}/events", f"{out}/checkpoint")


def stream_latest_rating_state(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Current rating of every user-item pair, withdrawals and late events applied."""
    return feed.run_latest_rating_state(spark, landing, f"{out}/state", f"{out}/checkpoint")


def stream_item_running_stats(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Running rate and unrate counts and mean streamed rating per item."""
    return feed.run_item_running_stats(spark, landing, f"{out}/stats", f"{out}/checkpoint")


def stream_event_time_windows(spark: SparkSession, landing: str, out: str, lateness: str = "6 hours") -> DataFrame:
    """Hourly event-time rate counts per item; events later than `lateness` are dropped."""
    return feed.run_event_time_windows(spark, landing, f"{out}/windows", f"{out}/checkpoint", lateness)


def stream_score_events(spark: SparkSession, data_dir: str, landing: str, out: str) -> DataFrame:
    """Each streamed rate event scored with the final model fitted on dev."""
    study = Study(spark, data_dir)
    model = study.final_model
    year = study.dev.agg(F.max("rating_year")).first()[0]
    genres = study.movies.select("item_id", "genres")
    return feed.run_score_events(spark, landing, f"{out}/scored", f"{out}/checkpoint", model, genres, year)


def stream_ingest_rating_lines(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Delivered rating files parsed as they land; bad lines quarantined."""
    return feed.run_ingest_rating_files(spark, landing, f"{out}/ingest", f"{out}/checkpoint")
