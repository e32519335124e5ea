"""Structured Streaming jobs over the live rating feed and delivered rating files.

Every job reads a landing folder of Parquet files with a declared schema, keeps its progress
in a checkpoint folder and writes to a sink folder.  Jobs run with an `availableNow` trigger:
they consume everything that has landed, then stop, so they can be scheduled like batch
jobs; running one again resumes from its checkpoint and processes only new files.

Sinks are logs of changed rows, one `batch_id=<n>` partition per micro-batch, and `current_rows`
reads the newest row of every key.  So results are exactly-once: a micro-batch replayed after a
failure adds rows that equal its first ones, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import clamp
from ..operators import ingest as parse
from ..operators.effects import EffectModel, attach, attach_same
from ..sources.tables import DELIVERY_LINES, RATING_EVENTS


def read_landing(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the landed files; no result depends on how they fall into micro-batches."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing).select(*schema.fieldNames())


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_log_writer(sink: str, change=lambda batch: batch):
    def write(batch: DataFrame, batch_id: int) -> None:
        change(batch).write.mode("append").parquet(f"{sink}/batch_id={batch_id}")

    return write


def current_rows(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Newest row of every key of an upsert log written by `_batch_log_writer`."""
    log = spark.read.parquet(sink)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*cols), F.col("batch_id")).alias("_n")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_n.{c}").alias(c) for c in cols])


# ------------------------------------------------------------------------ event dedupe
EVENT_COLS = [f.name for f in RATING_EVENTS.fields]


def dedupe_events(events: DataFrame) -> DataFrame:
    """Streaming deduplication by event_id keeping the earliest received copy.

    A streaming aggregation keeps, per event id in the state store, the copy with the
    smallest received_at (`min_by`).  Spark's built-in `dropDuplicates` would keep an
    arbitrary copy when two copies meet in one micro-batch; the aggregation keeps the
    earliest wherever the copies fall.
    """
    others = [c for c in EVENT_COLS if c != "event_id"]
    first = F.min_by(F.struct(*others), F.col("received_at")).alias("_e")
    return events.groupBy("event_id").agg(first).select("event_id", *[F.col(f"_e.{c}").alias(c) for c in others])


def run_dedupe_events(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Upsert the earliest copy of every event into the sink; read back one row per event."""
    stream = dedupe_events(read_landing(spark, landing, RATING_EVENTS))
    _run(stream.writeStream.outputMode("update").foreachBatch(_batch_log_writer(sink)), checkpoint)
    return current_rows(spark, sink, ["event_id"]).select(*EVENT_COLS)


# ------------------------------------------------------------------------ latest pair state
def latest_pair_updates(events: DataFrame) -> DataFrame:
    latest = F.max(F.struct("event_at", "event_id", "action", "rating")).alias("_l")
    return events.groupBy("user_id", "item_id").agg(latest).select(
        "user_id",
        "item_id",
        F.col("_l.event_at").alias("event_at"),
        F.col("_l.event_id").alias("event_id"),
        F.col("_l.action").alias("action"),
        F.col("_l.rating").alias("rating"),
    )


def run_latest_rating_state(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Per pair, the distinct event with the largest (event_at, event_id); withdrawn pairs are dropped."""
    state = latest_pair_updates(run_dedupe_events(spark, landing, sink, checkpoint))
    return state.where(F.col("action") == "rate").select("user_id", "item_id", "rating", "event_at")


# ------------------------------------------------------------------------ running item stats
def item_running_stats(events: DataFrame) -> DataFrame:
    """Counts and mean rating per item over distinct events."""
    return events.groupBy("item_id").agg(
        F.count_if(F.col("action") == "rate").cast("bigint").alias("n_rate"),
        F.count_if(F.col("action") == "unrate").cast("bigint").alias("n_unrate"),
        F.avg(F.when(F.col("action") == "rate", F.col("rating"))).alias("avg_rating"),
    )


def run_item_running_stats(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    return item_running_stats(run_dedupe_events(spark, landing, sink, checkpoint))


# ------------------------------------------------------------------------ event-time windows
def hourly_rate_windows(events: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Rate events per item and hour of event time; events later than `lateness` are dropped.

    An event's own delay decides, not the events that came with it.  As no event is received
    before it happens, the watermark follows the received times and drops nothing else.
    """
    in_time = F.col("received_at") <= F.col("event_at") + F.expr(f"interval {lateness}")
    rated = (
        events.where(in_time)
        .withWatermark("event_at", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .where(F.col("action") == "rate")
    )
    return rated.groupBy(F.window("event_at", "1 hour"), "item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rate")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "item_id",
        "n_rate",
    )


def run_event_time_windows(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, lateness: str = "6 hours"
) -> DataFrame:
    stream = hourly_rate_windows(read_landing(spark, landing, RATING_EVENTS), lateness)
    _run(stream.writeStream.outputMode("update").foreachBatch(_batch_log_writer(sink)), checkpoint)
    return current_rows(spark, sink, ["window_start", "window_end", "item_id"])


# ------------------------------------------------------------------------ scoring
def score_events(events: DataFrame, model: EffectModel, genres: DataFrame, year: int | None) -> DataFrame:
    """Predict the rating of distinct events with a fitted model; withdrawals have no error."""
    rows = events.join(genres, "item_id", "left").withColumn(
        "rating_year", F.lit(year).cast("int")
    )
    for name in model.effects:
        table = model.tables[name]
        rows = attach_same(rows, table, year) if name == "year" else attach(rows, table)
    pred = F.lit(model.mu)
    for name in model.effects:
        pred = pred + F.col(f"b_{name}")
    return rows.select(
        "event_id",
        "user_id",
        "item_id",
        "action",
        "rating",
        clamp(pred).alias("prediction"),
        (clamp(pred) - F.col("rating")).alias("error"),
    )


def run_score_events(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    model: EffectModel,
    genres: DataFrame,
    year: int | None,
) -> DataFrame:
    """Score events as they arrive; an earlier copy that arrives later replaces its event's row."""
    stream = dedupe_events(read_landing(spark, landing, RATING_EVENTS))
    scored = _batch_log_writer(sink, lambda batch: score_events(batch, model, genres, year))
    _run(stream.writeStream.outputMode("update").foreachBatch(scored), checkpoint)
    return current_rows(spark, sink, ["event_id"]).where(F.col("action") == "rate").drop("action")


# ------------------------------------------------------------------------ delivered files
def run_ingest_rating_files(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse rating files as they land; a line that is delivered again replaces itself.

    The files of one delivery may fall into any number of micro-batches.
    """
    stream = read_landing(spark, landing, DELIVERY_LINES, files_per_batch)
    _run(stream.writeStream.foreachBatch(_batch_log_writer(sink, parse.parse_rating_lines)), checkpoint)
    return parse.good_rating_lines(current_rows(spark, sink, ["file_name", "line_no"])).select(*parse.RATING_LINE_COLS)


def quarantined_lines(spark: SparkSession, sink: str) -> DataFrame:
    """Lines that failed parsing in their newest delivery, with the reason."""
    return parse.bad_rating_lines(current_rows(spark, sink, ["file_name", "line_no"]))
