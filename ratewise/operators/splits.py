"""Exact, seeded, rating-stratified train/holdout splits with cold-start repair.

Strata
    The breaks are the distinct exact 0/25/50/75/100% quantiles of the rating (linear
    interpolation between order statistics).  A row's stratum is the number of interior breaks
    strictly below its rating.  Ratings are a discrete label: Spark counts them per value.

Holdout
    Within a stratum of n rows, rows are ordered by md5(seed ':' rating_id), and the first
    ceil(n * p) are held out.  A global sort per stratum would send a quarter of the data to one
    task.  Instead the end of the quota is found digit by digit: rows are counted by the first
    hex digits of their hash, which gives the one bucket where the quota ends, and then only that
    bucket is counted by its next digits.  A row is held when its hash sorts below the end, a
    plain column expression with no shuffle.  Hashing a row costs more than reading it, so the first
    digits of the hash are compared as a number, which can be stored with rows that are read often.  The result is exact and independent of
    partitioning and row order.

Repair
    A held row whose user or item occurs in no training row moves back to training, in one pass
    against the training rows as they were before the move.  Only the few users and items whose
    rows are all held are looked up, so a small table meets the ratings, not the set of all keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Stores a table under a name and reads it back.
Materialize = Callable[[DataFrame, str], DataFrame]
QUANTILE_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
HASH_DIGITS = 32
#: Hex digits of the hash that one counting step adds.
DIGITS = 3
#: Leading hex digits of the hash that fit into an int.
START_DIGITS = 7


@dataclass
class Strata:
    """Breaks and sizes of the rating strata of one table."""

    breaks: list[float]
    counts: dict[int, int] = field(default_factory=dict)
    min_label: dict[int, float] = field(default_factory=dict)
    max_label: dict[int, float] = field(default_factory=dict)

    @property
    def interior(self) -> list[float]:
        return self.breaks[1:-1]

    def upper(self, stratum: int) -> float:
        """Right-closed upper bound of a stratum."""
        return self.breaks[min(stratum + 1, len(self.breaks) - 1)]

    def quota(self, stratum: int, p: float) -> int:
        return math.ceil(self.counts[stratum] * p)

    @property
    def total(self) -> int:
        return sum(self.counts.values())


def stratum_column(label: str, interior: list[float]) -> Column:
    """Number of interior breaks strictly below the label."""
    expr: Column = F.lit(0)
    for b in interior:
        expr = expr + F.when(F.col(label) > F.lit(b), 1).otherwise(0)
    return expr.cast("int")


def rating_strata(df: DataFrame, label: str = "rating", materialize: Materialize | None = None) -> Strata:
    """Breaks of the label, and size and range of every stratum.

    `materialize` keeps the number of rows per value, so that rows are read once.
    """
    values = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    if materialize:
        values = materialize(values, "values")
    quantiles = values.agg(F.percentile(label, F.array(*map(F.lit, QUANTILE_PROBS)), F.col("n"))).first()[0]
    strata = Strata(breaks=sorted(set(quantiles or [])))
    sizes = values.groupBy(stratum_column(label, strata.interior).alias("stratum")).agg(
        F.sum("n").alias("n"), F.min(label).alias("low"), F.max(label).alias("high")
    )
    for r in sizes.collect():
        strata.counts[r.stratum], strata.min_label[r.stratum], strata.max_label[r.stratum] = r.n, r.low, r.high
    return strata


def row_hash(seed: int, key: str = "rating_id") -> Column:
    """The hash that orders the rows of a stratum."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def hash_start(seed: int, key: str = "rating_id") -> Column:
    """The first digits of `row_hash` as a number."""
    return F.conv(F.substring(row_hash(seed, key), 1, START_DIGITS), 16, 10).cast("int")


def _case(stratum: Column, values: dict[int, str] | dict[int, int]) -> Column:
    """The value of the row's stratum, NULL if it has none."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[stratum]


def _quota_ends(hashed: DataFrame, quota: dict[int, int], materialize: Materialize | None = None) -> dict[int, str]:
    """For each stratum, the hash prefix up to which rows fill its quota.

    `hashed` has `stratum`, the hash `_h` and its `_start`.  Each step counts at most 16**DIGITS buckets
    per stratum, and the next one reads only rows of the bucket where the quota ends, the only ones
    whose whole hash is needed.  `materialize` keeps these few rows for later steps.
    """
    ends: dict[int, str] = {}
    within, need = {s: "" for s in quota}, dict(quota)
    first = F.shiftright("_start", 4 * (START_DIGITS - DIGITS))
    for known in range(0, HASH_DIGITS, DIGITS):
        open_ = {s: prefix for s, prefix in within.items() if s not in ends}
        if not open_:
            break
        if not known:
            counts = hashed.groupBy("stratum", first.alias("first")).agg(F.count(F.lit(1)).alias("n"))
            buckets = counts.select("stratum", F.lower(F.lpad(F.hex("first"), DIGITS, "0")).alias("prefix"), "n")
        else:
            if known == DIGITS:
                hashed = hashed.where(first == _case(F.col("stratum"), {s: int(x, 16) for s, x in open_.items()})).select("stratum", "_h")
                hashed = materialize(hashed, "quota_end") if materialize else hashed
            rows = hashed.where(F.substring("_h", 1, known) == _case(F.col("stratum"), open_))
            buckets = rows.groupBy("stratum", F.substring("_h", 1, known + DIGITS).alias("prefix")).agg(F.count(F.lit(1)).alias("n"))
        for r in sorted(buckets.collect()):
            if r.stratum in ends or within[r.stratum] != open_[r.stratum]:
                continue
            if r.n < need[r.stratum]:
                need[r.stratum] -= r.n
            elif r.n == need[r.stratum] or known + DIGITS >= HASH_DIGITS:
                ends[r.stratum] = r.prefix
            else:
                within[r.stratum] = r.prefix
    return ends


def stratified_holdout(
    df: DataFrame,
    p: float = 0.1,
    seed: int = 1,
    key: str = "rating_id",
    label: str = "rating",
    strata: Strata | None = None,
    materialize: Materialize | None = None,
    start: str | None = None,
) -> tuple[DataFrame, Strata]:
    """Add `stratum` and `held`: the first ceil(n*p) rows per stratum in seeded hash order.

    `key` is unique; rows that share one are held together.  `start` names a column with the
    `hash_start` of the rows, which are then not hashed again.
    """
    if not 0 < p <= 1:
        raise ValueError("p must be in (0, 1]")
    strata = strata or rating_strata(df, label)
    stratum = stratum_column(label, strata.interior)
    if not strata.counts:
        return df.withColumn("stratum", stratum).withColumn("held", F.lit(False)), strata
    digest = row_hash(seed, key)
    hashed = df.withColumn("stratum", stratum).withColumn("_start", F.col(start) if start else hash_start(seed, key))
    quota = {s: strata.quota(s, p) for s in strata.counts}
    ends = _quota_ends(hashed.select("stratum", "_start", digest.alias("_h")), quota, materialize)
    # The whole hash decides only where the first digits are those of the end.  "~" sorts after every
    # digit, so all hashes that begin with the last prefix are held.
    last = _case(F.col("stratum"), {s: int(prefix.ljust(START_DIGITS, "f")[:START_DIGITS], 16) for s, prefix in ends.items()})
    below_end = digest < _case(F.col("stratum"), {s: prefix + "~" for s, prefix in ends.items()})
    held = (F.col("_start") < last) | ((F.col("_start") == last) & below_end)
    return hashed.withColumn("held", held).drop("_start"), strata


def cold_start_repair(
    df: DataFrame,
    held: str = "held",
    user: str = "user_id",
    item: str = "item_id",
    materialize: Materialize | None = None,
) -> DataFrame:
    """Add `moved`: held rows whose user or item occurs in no non-held row.

    `materialize` stores a table and reads it back.  With it, Spark knows how small the tables of
    users and items without training rows are, and rows are not shuffled to meet them.
    """
    keys = df.select(held, user, item).groupingSets([[F.col(user)], [F.col(item)]], user, item)
    sets = keys.agg(F.grouping(user).alias("_of_item"), F.bool_and(held).alias("_all")).where("_all")
    if materialize:
        sets = materialize(sets, "unseen_keys")
    out, unseen = df, F.lit(False)
    for key, of_item in ((user, 0), (item, 1)):
        found = sets.where(F.col("_of_item") == of_item).select(F.col(key).alias(f"_k_{key}"))
        out = out.join(found, F.col(key) == F.col(f"_k_{key}"), "left")
        unseen = unseen | F.col(f"_k_{key}").isNotNull() | F.col(key).isNull()
    return out.select(*df.columns, (F.col(held) & unseen).alias("moved"))


def split_level(
    df: DataFrame,
    p: float,
    seed: int,
    holdout_name: str,
    keep_name: str,
    strata: Strata | None = None,
    materialize: Materialize | None = None,
    start: str | None = None,
) -> tuple[DataFrame, Strata]:
    """One level of the split: stratified holdout, then repair; adds `split`, `held`, `moved`.

    Whether a row is held follows from the row itself, so nothing but the keys without training
    rows is kept between the passes.
    """
    marked, strata = stratified_holdout(df, p=p, seed=seed, strata=strata, materialize=materialize, start=start)
    repaired = cold_start_repair(marked, materialize=materialize)
    labeled = repaired.withColumn(
        "split",
        F.when(F.col("held") & ~F.col("moved"), F.lit(holdout_name)).otherwise(F.lit(keep_name)),
    )
    return labeled, strata


OUTER_P, OUTER_SEED = 0.1, 1
INNER_P, INNER_SEED = 0.2, 2
