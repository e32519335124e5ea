"""The additive model judged year by year, each time fitted on all earlier ratings.

A separate fit for every year would read the early years again and again.  Instead all fits share their
passes, as the points of a lam sweep do: sums and effects have one column per judged year, and a
rating counts in the columns of later years only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import clamp
from .effects import ALL_EFFECTS, EFFECT_KEYS, EffectTable, Materialize, Residuals, attach, checkpoint_materialize, _fit_in_order

RESULT = "rating_year int, n_train bigint, n_test bigint, n_missing bigint, rmse double, rmse_mean double"


@dataclass
class ResidualsBefore(Residuals):
    """Residuals with a column for each judged year, to which only earlier ratings belong.

    Until they are summed, rows carry the rating itself as `s`, and each year's mean is taken off on use, so
    rows stay narrow where they are shuffled.
    """

    years: dict[str, int] = field(default_factory=dict)  # column suffix -> judged year
    means: dict[str, float] = field(default_factory=dict)  # column suffix -> mean of all earlier ratings

    def left(self, suffix: str) -> Column:
        value = super().left(suffix)
        return value - F.lit(self.means[suffix]) if "s" in self.df.columns else value

    def fit(self, name: str) -> EffectTable:
        def total(value: Column, year: int) -> Column:
            return F.sum(F.when(F.col("rating_year") < year, value))

        sums = self.joined().groupBy(F.col(EFFECT_KEYS[name]).alias(f"k_{name}")).agg(
            F.sum("n").cast("bigint").alias(f"n_{name}"),
            *[(total(self.left(x), year) / (total(F.col("n"), year) + F.lit(self.lams[x]))).alias(f"b_{name}{x}") for x, year in self.years.items()],
        )
        return EffectTable(name, sums)


def yearly_backtest(
    rows: DataFrame, lam: float = 4.5, effects: Sequence[str] = ALL_EFFECTS, materialize: Materialize = checkpoint_materialize
) -> DataFrame:
    """For every year but the first: the errors of a model fitted on all earlier `rows`.

    The last effect must be that of the year; it is the one of the latest year before the judged one.
    A prediction is missing if its item, user or genre has no earlier rating.
    """
    found = {r.rating_year: r for r in rows.groupBy("rating_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).collect()}
    every = sorted(found)
    if len(every) < 2:
        return rows.sparkSession.createDataFrame([], RESULT)
    years = {f"_{y}": y for y in every[1:]}
    n_train = {y: sum(found[x].n for x in every if x < y) for y in every[1:]}
    mu = {y: sum(found[x].s for x in every if x < y) / n_train[y] for y in every[1:]}

    ratings = rows.select(*[EFFECT_KEYS[e] for e in effects], F.lit(1).alias("n"), F.col("rating").alias("s"))
    means = {x: mu[y] for x, y in years.items()}
    residuals = ResidualsBefore(ratings, list(effects), dict.fromkeys(years, float(lam)), years=years, means=means)
    tables = _fit_in_order(residuals, effects, materialize, "backtest_", {}, {})
    latest = {r["k_year"]: r for r in tables["year"].df.collect()}  # one row per year

    def of_year(value) -> Column:
        """The value for a row's own year."""
        return F.coalesce(*[F.when(F.col("rating_year") == y, value(x, y)) for x, y in years.items()])

    judged = rows.where(F.col("rating_year") > every[0]).select("rating", *[EFFECT_KEYS[e] for e in effects])
    prediction = of_year(lambda x, y: F.lit(mu[y] + latest[every[every.index(y) - 1]][f"b_year{x}"]))
    for name in effects[:-1]:
        own = of_year(lambda x, y: F.col(f"b_{name}{x}")).alias(f"own_{name}")
        judged = attach(judged, tables[name]).select(*judged.columns, own)
        prediction = prediction + F.col(f"own_{name}")
    scored = judged.withColumn("prediction", clamp(prediction)).withColumn("mean", of_year(lambda x, y: F.lit(mu[y])))
    error, plain = F.col("prediction") - F.col("rating"), F.when(F.col("prediction").isNotNull(), F.col("mean") - F.col("rating"))
    return scored.groupBy("rating_year").agg(
        F.first(of_year(lambda x, y: F.lit(n_train[y]))).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction").isNull()).alias("n_missing"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(plain * plain)).alias("rmse_mean"),
    )
