"""Exact quantiles of large numeric columns without sorting a column in one task.

Spark's exact `percentile` keeps a map of every distinct value, which does not scale to a
column of timestamps.  Here exact order statistics are found in four aggregations:

1. count, min, max and mean per column;
2. `percentile_approx` brackets around each wanted rank (rank error at most n / accuracy);
3. the number of values below each bracket;
4. counts per distinct value inside the brackets (at most about 2 * n / accuracy + 1 values per
   bracket), ranked with a window per bracket.

Quantiles interpolate linearly between the order statistics at floor and ceil of
(n - 1) * p, so values 1, 2, 3, 4 give quartiles 1.75, 2.5 and 3.25.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
            F.avg(v).alias(f"mean{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: {
            "n": int(row[f"n{i}"]),
            "min": row[f"min{i}"],
            "max": row[f"max{i}"],
            "mean": row[f"mean{i}"],
        }
        for i, c in enumerate(columns)
    }


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    stats: dict[str, dict] | None = None,
    accuracy: int = ACCURACY,
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of every column at every probability."""
    stats = stats or column_stats(df, columns)
    targets: list[tuple[str, int]] = []
    for c in columns:
        n = stats[c]["n"]
        if n == 0:
            continue
        for p in probs:
            pos = (n - 1) * p
            for r in {math.floor(pos), math.ceil(pos)}:
                if (c, r) not in targets:
                    targets.append((c, r))
    values: dict[tuple[str, int], float] = {}
    if targets:
        values = _order_statistics(df, targets, stats, accuracy)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = stats[c]["n"]
        res = []
        for p in probs:
            if n == 0:
                res.append(None)
                continue
            pos = (n - 1) * p
            lo, hi = math.floor(pos), math.ceil(pos)
            x_lo, x_hi = values[(c, lo)], values[(c, hi)]
            res.append(x_lo + (pos - lo) * (x_hi - x_lo))
        out[c] = res
    return out


def _order_statistics(df, targets, stats, accuracy) -> dict[tuple[str, int], float]:
    slack = {c: 3 * (stats[c]["n"] // accuracy) + 3 for c, _ in targets}
    # Pass 2: approximate brackets [lo, hi] that surely contain the wanted order statistic.
    probe = []
    for j, (c, r) in enumerate(targets):
        n = stats[c]["n"]
        lo_rank, hi_rank = r - slack[c], r + slack[c]
        lo_p = None if lo_rank <= 0 else lo_rank / n
        hi_p = None if hi_rank >= n - 1 else min(1.0, (hi_rank + 1) / n)
        probe.append((j, c, lo_p, hi_p))
    # One sketch per column answers every bracket probability of that column.
    per_column: dict[str, list[float]] = {}
    for _, c, lo_p, hi_p in probe:
        for q in (lo_p, hi_p):
            if q is not None and q not in per_column.setdefault(c, []):
                per_column[c].append(q)
    names = {c: f"q{i}" for i, c in enumerate(per_column)}
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), F.array(*[F.lit(q) for q in qs]), accuracy).alias(names[c])
        for c, qs in per_column.items()
        if qs
    ]
    approx = df.agg(*aggs).first() if aggs else None

    def approx_at(c: str, q: float) -> float:
        return approx[names[c]][per_column[c].index(q)]

    bounds = {}
    for j, c, lo_p, hi_p in probe:
        lo = stats[c]["min"] if lo_p is None else approx_at(c, lo_p)
        hi = stats[c]["max"] if hi_p is None else approx_at(c, hi_p)
        bounds[j] = (float(lo), float(hi))
    # Pass 3: values strictly below each bracket.
    below_aggs = [
        F.count_if(F.col(c).cast("double") < F.lit(bounds[j][0])).alias(f"b{j}")
        for j, (c, _) in enumerate(targets)
    ]
    below_row = df.agg(*below_aggs).first()
    below = {j: int(below_row[f"b{j}"]) for j in range(len(targets))}
    # Pass 4: counts per distinct value inside each bracket, ranked per bracket.
    tags = []
    for j, (c, _) in enumerate(targets):
        v = F.col(c).cast("double")
        inside = v.isNotNull() & (v >= F.lit(bounds[j][0])) & (v <= F.lit(bounds[j][1]))
        tags.append(F.when(inside, F.struct(F.lit(j).alias("j"), v.alias("v"))))
    hist = (
        df.select(F.explode(F.array_compact(F.array(*tags))).alias("t"))
        .groupBy(F.col("t.j").alias("j"), F.col("t.v").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("j").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = F.lit(0)
    base = F.lit(0)
    for j, (_, r) in enumerate(targets):
        wanted = F.when(F.col("j") == j, F.lit(r)).otherwise(wanted)
        base = F.when(F.col("j") == j, F.lit(below[j])).otherwise(base)
    hits = (
        hist.withColumn("_cum", F.sum("c").over(w) + base)
        .where((F.col("_cum") - F.col("c") <= wanted) & (wanted < F.col("_cum")))
        .select("j", "v")
        .collect()
    )
    found = {int(h["j"]): float(h["v"]) for h in hits}
    missing = [targets[j] for j in range(len(targets)) if j not in found]
    if missing:
        raise RuntimeError(f"order statistic bracket missed for {missing}")
    return {targets[j]: found[j] for j in range(len(targets))}
