"""Streams give the batch result once everything has landed, also across a restart."""

import datetime
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from ratewise.functions.columns import utc_date
from ratewise.operators import ingest
from ratewise.operators.merge import distinct_events, latest_event_per_pair
from ratewise.plans import streams
from ratewise.sources import tables
from ratewise.streaming import feed

from .oracle import data_dir


def land_days(spark, events, landing, days):
    """Write one folder per received day, oldest first, so files arrive in feed order."""
    for day in days:
        part = events.where(utc_date("received_at") == F.lit(day))
        part.coalesce(1).write.parquet(f"{landing}/{day.isoformat()}")
        time.sleep(0.05)


def feed_in_two_landings(spark, run, job):
    events = tables.read_rating_events(spark, data_dir("sf0.001"))
    days = sorted(r[0] for r in events.select(utc_date("received_at")).distinct().collect())
    half = len(days) // 2
    land_days(spark, events, f"{run}/landing", days[:half])
    job(f"{run}/landing/*", f"{run}/out").collect()
    land_days(spark, events, f"{run}/landing", days[half:])
    return events, job(f"{run}/landing/*", f"{run}/out")


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_dedupe_keeps_earliest_copy_across_restart(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events, out = feed_in_two_landings(
        spark, run, lambda landing, o: streams.stream_dedupe_rating_events(spark, landing, o)
    )
    cols = events.columns
    assert out.count() == out.select("event_id").distinct().count()
    assert rows(out, cols) == rows(distinct_events(events), cols)


def test_latest_state_matches_batch(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events, out = feed_in_two_landings(
        spark, run, lambda landing, o: streams.stream_latest_rating_state(spark, landing, o)
    )
    want = latest_event_per_pair(events).where("action = 'rate'")
    cols = ["user_id", "item_id", "rating", "event_at"]
    assert rows(out, cols) == rows(want, cols)


def test_item_running_stats_match_batch(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events, out = feed_in_two_landings(
        spark, run, lambda landing, o: streams.stream_item_running_stats(spark, landing, o)
    )
    d = distinct_events(events)
    want = d.groupBy("item_id").agg(
        F.count_if(F.col("action") == "rate").alias("n_rate"),
        F.count_if(F.col("action") == "unrate").alias("n_unrate"),
        F.avg(F.when(F.col("action") == "rate", F.col("rating"))).alias("avg_rating"),
    )
    got = {r["item_id"]: (r["n_rate"], r["n_unrate"], r["avg_rating"]) for r in out.collect()}
    exp = {r["item_id"]: (r["n_rate"], r["n_unrate"], r["avg_rating"]) for r in want.collect()}
    assert got.keys() == exp.keys()
    for k, (a, b, c) in exp.items():
        assert got[k][:2] == (a, b)
        assert (c is None and got[k][2] is None) or abs(got[k][2] - c) < 1e-9


def test_event_time_windows_count_rate_events(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events, out = feed_in_two_landings(
        spark, run, lambda landing, o: streams.stream_event_time_windows(spark, landing, o, "100 days")
    )
    rated = distinct_events(events).where("action = 'rate'")
    assert out.agg(F.sum("n_rate")).first()[0] == rated.count()


def test_ingest_stream_matches_batch_and_ignores_redelivery(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = tables.read_rating_lines(spark, data_dir("sf0.001"))
    numbered = lines.withColumn("copy", F.row_number().over(Window.partitionBy("file_name", "line_no").orderBy("line")))
    numbered.where("copy = 1").drop("copy").write.parquet(f"{run}/landing/1")
    first = streams.stream_ingest_rating_lines(spark, f"{run}/landing/*", f"{run}/out").count()
    lines.write.parquet(f"{run}/landing/2")
    out = streams.stream_ingest_rating_lines(spark, f"{run}/landing/*", f"{run}/out")
    want = ingest.good_rating_lines(ingest.parse_rating_lines(lines))
    cols = ["file_name", "line_no", "user_id", "item_id", "rating", "epoch_s", "rated_at"]
    assert out.count() == first
    assert rows(out, cols) == rows(want, cols)


def test_event_time_windows_drop_events_later_than_the_limit(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events, out = feed_in_two_landings(
        spark, run, lambda landing, o: streams.stream_event_time_windows(spark, landing, o, "1 hour")
    )
    rated = distinct_events(events).where("action = 'rate'").count()
    kept = out.agg(F.sum("n_rate")).first()[0]
    assert 0 < kept < rated


def test_ingest_stream_keeps_all_part_files_of_a_delivery(spark):
    """Rating lines made up for the test, with one delivery in six files and one file per batch."""
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(folder, rows):
        spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(6, "line_no").write.parquet(folder)

    def ingest_all():
        args = (spark, f"{run}/landing/*", f"{run}/sink", f"{run}/checkpoint", 1)
        return feed.run_ingest_rating_files(*args).count(), feed.quarantined_lines(spark, f"{run}/sink").count()

    first = [("day1", i, f"{i}::7::4.5::1234567890") for i in range(600)] + [("day1", 600 + i, "bad") for i in range(5)]
    land(f"{run}/landing/1", first)
    assert ingest_all() == (600, 5)
    assert ingest_all() == (600, 5)
    land(f"{run}/landing/2", [("day1", 0, "bad now"), ("day2", 0, "1::7::4::1234567890")] + first[1:50])
    assert ingest_all() == (600, 6)


def test_copies_that_differ_count_as_the_earliest_received(spark):
    """Two copies of one event made up for the test, in either order of arrival."""
    t = datetime.datetime
    copies = [
        (1, 5, 7, "rate", 4.0, t(2009, 1, 5), t(2009, 1, 5, 1), "web"),
        (1, 5, 8, "rate", 2.0, t(2009, 1, 6), t(2009, 1, 5, 2), "web"),
    ]
    for order in (copies, copies[::-1]):
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for i, row in enumerate(order):
            spark.createDataFrame([row], tables.RATING_EVENTS).write.parquet(f"{run}/landing/{i}")
            stats = streams.stream_item_running_stats(spark, f"{run}/landing/*", f"{run}/out")
        assert [tuple(r) for r in stats.collect()] == [(7, 1, 0, 4.0)]
        state = streams.stream_latest_rating_state(spark, f"{run}/landing/*", f"{run}/state")
        assert [(r.item_id, r.rating) for r in state.collect()] == [(7, 4.0)]
