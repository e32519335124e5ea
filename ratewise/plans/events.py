"""Batch jobs over the live rating feed and approximate profiles for very large data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_from_ntz, utc_date
from ..operators.merge import distinct_events
from .study import Study

PROFILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)
APPROX_ACCURACY = 10_000
DISTINCT_RSD = 0.02


def late_event_report(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """How late feed events arrive, per UTC day of event time."""
    events = Study(spark, data_dir).table("rating_events")
    first = F.min_by(F.struct("event_at", "received_at"), F.col("received_at")).alias("_first")
    firsts = events.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("_copies")).select("_first.*", "_copies")
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_at")
    return firsts.groupBy(utc_date("event_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(delay_us > F.lit(late_after_s * 1_000_000)).cast("bigint").alias("n_late"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        F.count_if(F.col("_copies") > 1).cast("bigint").alias("n_redelivered"),
    )


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact events and approximate distinct users and items per UTC day of the feed."""
    events = Study(spark, data_dir).table("rating_events")
    firsts = distinct_events(events)
    g = firsts.groupBy(utc_date("event_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("_u"),
        F.approx_count_distinct("item_id", DISTINCT_RSD).alias("_i"),
    )
    def bound(c: str):
        return F.least(F.greatest(F.col(c), F.lit(1)), F.col("n_events")).cast("bigint")

    return g.select("day", "n_events", bound("_u").alias("users_approx"), bound("_i").alias("items_approx"))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ratings and approximate distinct raters per item."""
    valid = Study(spark, data_dir).valid
    g = valid.groupBy("item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("_u"),
    )
    return g.select(
        "item_id", "n", F.least(F.greatest(F.col("_u"), F.lit(1)), F.col("n")).cast("bigint").alias("n_users_approx")
    )


def approx_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of rating and rating time on dev, one sketch pass."""
    dev = Study(spark, data_dir).dev.select(
        F.col("rating").cast("double").alias("rating"),
        epoch_from_ntz("rated_at").cast("double").alias("epoch_s"),
    )
    probs = F.array(*[F.lit(p) for p in PROFILE_PROBS])
    row = dev.agg(
        F.percentile_approx("rating", probs, APPROX_ACCURACY).alias("r"),
        F.percentile_approx("epoch_s", probs, APPROX_ACCURACY).alias("e"),
        F.count("rating").alias("nr"),
        F.count("epoch_s").alias("ne"),
    ).first()
    out = []
    for name, vals, n in (("rating", row["r"], row["nr"]), ("epoch_s", row["e"], row["ne"])):
        for p, v in zip(PROFILE_PROBS, vals or [None] * len(PROFILE_PROBS)):
            out.append((name, p, v, int(n)))
    return spark.createDataFrame(out, "column_name string, p double, value double, n bigint")


def client_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed client: distinct events, rate events, mean streamed rating, withdrawal share.

    A client whose mean rating or withdrawal share stands apart points at a client-side
    problem (a broken star widget, an app that double-submits).  Unknown clients form one
    group (NULL client).
    """
    firsts = distinct_events(Study(spark, data_dir).table("rating_events"))
    g = firsts.groupBy("client").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
        F.count_if(F.col("action") == "rate").cast("bigint").alias("n_rate"),
        F.count_if(F.col("action") == "unrate").cast("bigint").alias("n_unrate"),
        F.avg(F.when(F.col("action") == "rate", F.col("rating"))).alias("avg_rating"),
    )
    return g.withColumn("unrate_share", F.col("n_unrate") / F.col("n_events"))
