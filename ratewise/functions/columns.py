"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.  Times are always derived without the session time zone:
ratings carry epoch seconds, which become `TIMESTAMP_NTZ` values holding UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star grid of a usable rating: 0.5 to 5 in steps of 0.5.
STAR_GRID = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
RATING_MIN = 0.5
RATING_MAX = 5.0

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def on_star_grid(rating: str | Column = "rating") -> Column:
    """True when the rating is one of the grid values (NULL stays NULL)."""
    return col(rating).isin(STAR_GRID)


def rating_id(
    user: str = "user_id", item: str = "item_id", epoch: str = "epoch_s", rating: str = "rating"
) -> Column:
    """Stable key of a distinct rating: user, item, epoch and twice the stars, joined by '-'."""
    return F.concat_ws(
        "-",
        col(user).cast("string"),
        col(item).cast("string"),
        col(epoch).cast("string"),
        (col(rating) * 2).cast("bigint").cast("string"),
    )


def ntz_from_epoch(epoch: str | Column = "epoch_s") -> Column:
    """Epoch seconds as a zone-less timestamp holding UTC wall time."""
    c = col(epoch)
    return F.timestamp_add("SECOND", c, F.expr(_EPOCH_NTZ))


def epoch_from_ntz(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), col(ts))


def utc_year(epoch: str | Column = "epoch_s") -> Column:
    """Calendar year, in UTC, of epoch seconds."""
    return F.year(ntz_from_epoch(epoch)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a zone-aware timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def epoch_floor_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC of a zone-aware timestamp, rounded down."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000)).cast("bigint")


def clamp(value: str | Column, lo: float = RATING_MIN, hi: float = RATING_MAX) -> Column:
    """Limit a value to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    v = col(value)
    return F.when(v > hi, F.lit(hi)).when(v < lo, F.lit(lo)).otherwise(v)


def std_error(sd: str | Column, n: str | Column) -> Column:
    """Standard error of a mean: sample standard deviation over the square root of n."""
    return col(sd) / F.sqrt(col(n).cast("double"))


def magnitude_bucket(count: str | Column) -> Column:
    """floor(log10(count)) for a positive count, computed exactly from its digits."""
    return (F.length(col(count).cast("string")) - 1).cast("int")


def split_fields(line: str | Column, sep: str, n: int) -> list[Column]:
    """Split into exactly n fields; the last keeps the rest, missing ones are ''."""
    parts = F.split(col(line), sep, n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove the given characters from both ends of a string."""
    return F.btrim(col(c), F.lit(chars))


def parse_long(text: str | Column) -> Column:
    """Base-10 integer (optional sign, digits only) fitting 64 bits, else NULL."""
    t = col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def parse_plain_decimal(text: str | Column) -> Column:
    """A plain decimal number such as '4', '4.0' or '4.50', else NULL."""
    t = col(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), t.try_cast("double"))
