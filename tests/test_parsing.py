"""Parsing of delivered lines, validation outcomes and column helpers on odd inputs."""

import datetime as dt

from pyspark.sql import functions as F

from ratewise.functions.columns import magnitude_bucket, ntz_from_epoch, utc_year
from ratewise.operators import ingest
from ratewise.operators.merge import apply_events, merge_item_catalog, merge_rating_updates
from ratewise.operators.quantiles import exact_quantiles
from ratewise.operators.validate import outcome_counts, quarantine_rows, valid_ratings

LINES = "file_name string, line_no long, line string"


def test_rating_lines_good_and_bad(spark):
    # Made-up delivery lines covering the malformed shapes a delivery can contain.
    data = [
        ("f1", 1, "1::10::4::1231114196"),
        ("f1", 2, " 2::11::4.50::1231114197\r"),
        ("f1", 3, "3::12::4.0::1231114198"),
        ("f1", 4, ""),
        ("f1", 5, "userId::movieId::rating::timestamp"),
        ("f1", 6, "1::2::3"),
        ("f1", 7, "1::2::3::4::5"),
        ("f1", 8, "NA::2::3::4"),
        ("f1", 9, "1::2::four::4"),
        ("f1", 10, "1::2::3,5::4"),
        ("f1", 11, "1::2::3.25::4"),
        ("f1", 12, "u123::2::3::4"),
        ("f1", 13, "99999999999999999999::2::3::4"),
        ("f1", 1, "1::10::4::1231114196"),
    ]
    parsed = ingest.parse_rating_lines(spark.createDataFrame(data, LINES))
    good = {r["line_no"]: r for r in ingest.good_rating_lines(parsed).collect()}
    bad = {r["line_no"] for r in ingest.bad_rating_lines(parsed).collect()}
    assert set(good) == {1, 2, 3}
    assert good[2]["rating"] == 4.5 and good[2]["user_id"] == 2
    assert good[1]["rated_at"] == dt.datetime(2009, 1, 5, 0, 9, 56)
    assert bad == set(range(4, 14))


def test_replace_delimiter_left_to_right(spark):
    df = spark.createDataFrame([("f", 1, "1:::2::3\r")], LINES)
    assert ingest.replace_delimiter(df).first()["line"] == "1\t:2\t3\r"


def test_movie_lines_fields(spark):
    data = [
        ("w1", 1, "5::A::B::C"),
        ("w1", 2, "6::Only title"),
        ("w1", 3, "x12::T::G"),
        ("w1", 4, "   "),
        ("w1", 5, " 7 ::Title, The (1999)::Drama\r"),
    ]
    out = {r["line_no"]: r for r in ingest.parse_movie_lines(spark.createDataFrame(data, LINES)).collect()}
    assert (out[1]["item_id"], out[1]["title"], out[1]["genres"]) == (5, "A", "B::C")
    assert out[2]["genres"] == ""
    assert out[3]["item_id"] is None
    assert 4 not in out
    assert (out[5]["item_id"], out[5]["title"], out[5]["genres"]) == (7, "Title, The (1999)", "Drama")


def test_newest_catalog_change_wins(spark):
    movies = spark.createDataFrame([(1, "Old", "Drama"), (2, "Keep", "Horror")], "item_id long, title string, genres string")
    changes = spark.createDataFrame(
        [("week1", 1, 1, "First", "A"), ("week2", 1, 1, "Second", "B"), ("week1", 2, 3, "New", "C")],
        "file_name string, line_no long, item_id long, title string, genres string",
    )
    out = {r["item_id"]: (r["title"], r["genres"]) for r in merge_item_catalog(movies, changes).collect()}
    assert out == {1: ("Second", "B"), 2: ("Keep", "Horror"), 3: ("New", "C")}


def test_latest_rating_per_pair(spark):
    cols = "user_id long, item_id long, rating double, epoch_s long"
    old = spark.createDataFrame([(1, 1, 3.0, 100), (1, 2, 4.0, 100)], cols)
    new = spark.createDataFrame([(1, 1, 5.0, 50), (1, 2, 2.0, 200), (2, 2, 1.0, 10)], cols)
    out = {(r["user_id"], r["item_id"]): r["rating"] for r in merge_rating_updates(old, new).collect()}
    assert out == {(1, 1): 3.0, (1, 2): 2.0, (2, 2): 1.0}


def test_events_replace_and_delete(spark):
    pairs = spark.createDataFrame(
        [(1, 1, 3.0, 100), (1, 2, 4.0, 100), (1, 3, 2.0, 1_000_000_000_000)],
        "user_id long, item_id long, rating double, epoch_s long",
    )
    t = dt.datetime(2009, 1, 5, tzinfo=dt.timezone.utc)
    events = spark.createDataFrame(
        [
            (1, 1, 1, "rate", 5.0, t, t, "web"),
            (2, 1, 2, "unrate", None, t, t, None),
            (3, 1, 3, "unrate", None, t, t, None),
            (4, 2, 9, "rate", 4.5, t, t, "tv"),
            (5, 2, 8, "rate", 1.0, t, t, "ios"),
            (6, 2, 8, "unrate", None, t + dt.timedelta(seconds=1), t, "ios"),
        ],
        "event_id long, user_id long, item_id long, action string, rating double, event_at timestamp, "
        "received_at timestamp, client string",
    )
    out = {(r["user_id"], r["item_id"]): r["rating"] for r in apply_events(pairs, events).collect()}
    assert out == {(1, 1): 5.0, (1, 3): 2.0, (2, 9): 4.5}


def test_validation_outcomes_cover_every_row(spark):
    cols = "user_id long, item_id long, rating double, epoch_s long"
    data = [
        (1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 4.0, 10),
        (None, 1, 4.0, 10), (1, 1, None, 10), (1, 1, 3.25, 10), (1, 1, 10.0, 10),
        (1, 9, 4.0, 10), (2, 1, 0.5, 11),
    ]
    ratings = spark.createDataFrame(data, cols)
    movies = spark.createDataFrame([(1, "A", "Drama")], "item_id long, title string, genres string")
    counts = {r["outcome"]: r["n"] for r in outcome_counts(ratings, movies).collect()}
    assert counts == {"duplicate": 2, "null_field": 2, "off_grid": 2, "unknown_item": 1, "ok": 2}
    assert quarantine_rows(ratings).count() == 6
    assert valid_ratings(ratings).count() == 3


def test_utc_year_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(946684800,), (946684799,)], "epoch_s long")
        years = [r[0] for r in df.select(utc_year("epoch_s")).collect()]
        assert years == [2000, 1999]
        assert df.select(ntz_from_epoch("epoch_s")).first()[0] == dt.datetime(2000, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_magnitude_bucket_is_exact(spark):
    df = spark.createDataFrame([(c,) for c in (1, 9, 10, 99, 100, 999, 1000)], "c long")
    assert [r[0] for r in df.select(magnitude_bucket("c")).collect()] == [0, 0, 1, 1, 2, 2, 3]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (4, 1, 3, 2)], "v double")
    assert exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"] == [1.75, 2.5, 3.25]


def test_exact_quantiles_on_large_column(spark):
    df = spark.range(0, 200_003).select(((F.col("id") * 7919) % 200_003).cast("double").alias("v"))
    got = exact_quantiles(df, ["v"], [0.01, 0.5, 0.999], accuracy=100)["v"]
    n = 200_003
    want = [(n - 1) * p for p in (0.01, 0.5, 0.999)]
    assert all(abs(a - b) < 1e-9 for a, b in zip(got, want))
