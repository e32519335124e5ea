"""Parsing of delivered text lines.

Rating lines are `user::item::rating::epoch_s`; catalog lines are `item::title::genres`.  Both
arrive as (file_name, line_no, line) rows, possibly twice when a file is delivered again, so
each distinct (file_name, line_no) is parsed once.  Parsing never raises: a line either yields
a typed row or a quarantine row with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    ntz_from_epoch,
    on_star_grid,
    parse_long,
    parse_plain_decimal,
    split_fields,
    strip_chars,
)

RATING_LINE_COLS = ["file_name", "line_no", "user_id", "item_id", "rating", "epoch_s", "rated_at"]
BLANKS = " \t\r"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); a re-delivered file adds nothing."""
    return lines.dropDuplicates(["file_name", "line_no"])


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse every distinct line; adds typed fields, `good` and `reason`."""
    body = strip_chars("line", BLANKS)
    parts = F.split(body, "::", -1)
    field = [strip_chars(F.get(parts, i), BLANKS) for i in range(4)]
    user, item, rating, epoch = (
        parse_long(field[0]),
        parse_long(field[1]),
        parse_plain_decimal(field[2]),
        parse_long(field[3]),
    )
    n_fields = F.size(parts)
    reason: Column = (
        F.when(body == "", F.lit("blank"))
        .when(n_fields != 4, F.lit("field_count"))
        .when(user.isNull(), F.lit("bad_user"))
        .when(item.isNull(), F.lit("bad_item"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when(~on_star_grid(rating), F.lit("off_grid"))
        .when(epoch.isNull(), F.lit("bad_time"))
    )
    return distinct_lines(lines).select(
        "file_name",
        "line_no",
        "line",
        user.alias("user_id"),
        item.alias("item_id"),
        rating.alias("rating"),
        epoch.alias("epoch_s"),
        reason.alias("reason"),
    )


def good_rating_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "item_id", "rating", "epoch_s", ntz_from_epoch("epoch_s").alias("rated_at")
    )


def bad_rating_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def replace_delimiter(lines: DataFrame, sep: str = "::", by: str = "\t") -> DataFrame:
    """Every separator rewritten left to right without overlap; all rows kept."""
    return lines.select("file_name", "line_no", F.replace(F.col("line"), F.lit(sep), F.lit(by)).alias("line"))


def delivery_file_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: copies, distinct lines, good and bad lines, time range."""
    copies = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("line_no").alias("n_lines")
    )
    parsed = parse_rating_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("n_good"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("n_bad"),
        F.min(F.when(F.col("reason").isNull(), F.col("epoch_s"))).alias("_lo"),
        F.max(F.when(F.col("reason").isNull(), F.col("epoch_s"))).alias("_hi"),
    )
    return copies.join(per_file, "file_name", "left").select(
        "file_name",
        (F.col("_rows") / F.col("n_lines")).cast("bigint").alias("n_copies"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        "n_good",
        "n_bad",
        ntz_from_epoch("_lo").alias("first_rated_at"),
        ntz_from_epoch("_hi").alias("last_rated_at"),
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse catalog lines; malformed ids become NULL, blank lines are skipped."""
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    kept = distinct_lines(lines).withColumn("_body", body).where(strip_chars("_body", " \t") != "")
    id_text, title, genres = split_fields("_body", "::", 3)
    return kept.select(
        "file_name",
        "line_no",
        parse_long(strip_chars(id_text, " \t")).alias("item_id"),
        title.alias("title"),
        genres.alias("genres"),
    )
