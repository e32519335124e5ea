"""Declared schemas and readers of the raw input tables.

Each raw table is one Parquet dataset `<data_dir>/<name>.parquet`.  Readers always pass the
declared schema, so a file with a drifted schema fails at read time instead of deep inside a
job, and Spark never has to infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

DELIVERY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RATING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("event_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
    ]
)

REC_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("n_items", T.IntegerType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": DELIVERY_LINES,
    "movie_lines": DELIVERY_LINES,
    "rating_events": RATING_EVENTS,
    "rec_requests": REC_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table `name` from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_lines")


def read_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_events")


def read_rec_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")
