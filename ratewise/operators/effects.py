"""Regularised additive bias models.

The model with every effect, lam >= 0:

    mu         = mean rating of the fitting rows
    b_item(i)  = sum(rating - mu)                               / (n_i + lam)
    b_user(u)  = sum(rating - mu - b_item)                      / (n_u + lam)
    b_genre(g) = sum(rating - mu - b_item - b_user)             / (n_g + lam)
    b_year(y)  = sum(rating - mu - b_item - b_user - b_genre)   / (n_y + lam)
    prediction = mu + b_item + b_user + b_genre + b_year, optionally clamped to [0.5, 5]

Every model of the study is this one with fewer effects, lam = 0 or no clamp.  An effect
table has one row per key.  An effect needs only sums over its key, so ratings are read as they
are, joined with the effects fitted before and summed up inside tasks; nothing is stored per
rating.  Once items and users are fitted, the residuals are summed per combination of the few keys
still to come, and later effects need the ratings no more.  Effect tables are sent to every executor
unless they are large, so ratings stay where they are.  The genre key is the whole
genres string, and a NULL genres string is a key of its own that matches itself.

A prediction is NULL when any of its effects is missing (a key never seen while fitting); the
RMSE of a set of predictions is NULL when any prediction is NULL, and `n_missing` says how
many there were.

`sweep` fits the model for a whole grid of lam values in the same passes: effect tables carry one
column per lam.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import RATING_MAX, RATING_MIN, clamp
from .enrich import per_item, per_user

# Effect name -> key column of the fitting rows.
EFFECT_KEYS = {"item": "item_id", "user": "user_id", "genre": "genres", "year": "rating_year"}
ALL_EFFECTS = ("item", "user", "genre", "year")
NULL_SAFE = {"genre"}
#: Effects with so many keys that residuals per combination with them are hardly fewer than ratings.
MANY_KEYS = {"item", "user"}

Materialize = Callable[[DataFrame, str], DataFrame]


def checkpoint_materialize(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's checkpoint folder."""
    return df.checkpoint(eager=True)


def _check_lam(lam: float) -> None:
    if lam is None or lam < 0:
        raise ValueError("lam must be >= 0")


@dataclass
class EffectTable:
    name: str
    df: DataFrame  # columns: k_<name>, n_<name>, b_<name> (or b_<name>_<j> in a sweep)
    #: Set if `df` has the sum of residuals, s_<name>, which is the same for each lam, instead of b_<name>_<j>.
    lams: dict[str, float] | None = None

    @cached_property
    def looked_up(self) -> DataFrame:
        """The table as ratings should meet it."""
        return per_user(self.df) if self.name == "user" else per_item(self.df)

    @property
    def keys_only(self) -> list[str]:
        """Columns that joined ratings do not need."""
        return [f"k_{self.name}"] if self.lams else [f"k_{self.name}", f"n_{self.name}"]

    def value(self, suffix: str) -> Column:
        """The effect for one lam, on ratings joined with the table."""
        if self.lams is None:
            return F.col(f"b_{self.name}{suffix}")
        return F.col(f"s_{self.name}") / (F.col(f"n_{self.name}") + F.lit(self.lams[suffix]))


@dataclass
class EffectModel:
    mu: float
    lam: float
    n: int
    effects: list[str]
    tables: dict[str, EffectTable] = field(default_factory=dict)

    def long_form(self) -> DataFrame:
        """All effects as (effect, key, n, value) rows, the mean first."""
        spark = next(iter(self.tables.values())).df.sparkSession if self.tables else None
        parts = []
        for name in self.effects:
            t = self.tables[name].df
            parts.append(
                t.select(
                    F.lit(name).alias("effect"),
                    F.col(f"k_{name}").cast("string").alias("key"),
                    F.col(f"n_{name}").cast("bigint").alias("n"),
                    F.col(f"b_{name}").cast("double").alias("value"),
                )
            )
        mean = spark.createDataFrame(
            [("mean", None, self.n, self.mu)], "effect string, key string, n bigint, value double"
        )
        out = mean
        for p in parts:
            out = out.unionByName(p)
        return out


def _same_key(table: EffectTable) -> Column:
    key, looked_up = F.col(EFFECT_KEYS[table.name]), F.col(f"k_{table.name}")
    return key.eqNullSafe(looked_up) if table.name in NULL_SAFE else key == looked_up


def attach(rows: DataFrame, table: EffectTable) -> DataFrame:
    """Left-join one effect table to rows by its key (NULL-safe for genres)."""
    return rows.join(table.looked_up, _same_key(table), "left").drop(*table.keys_only)


def attach_same(rows: DataFrame, table: EffectTable, key: object) -> DataFrame:
    """Attach the effect of one key to all rows: it is looked up once, without a join."""
    found = table.df.where(F.col(f"k_{table.name}") == F.lit(key)).select(f"b_{table.name}").first()
    return rows.withColumn(f"b_{table.name}", F.lit(found[0] if found else None).cast("double"))


@dataclass
class Residuals:
    """What the effects fitted so far leave of the ratings.

    `df` has the key columns of the effects in `keys`, the number of ratings `n` and sums of
    residuals: one per lam, `s` plus its suffix, or a single `s` while they are all the same.
    `tables` are effects that still have to be taken off.
    """

    df: DataFrame
    keys: list[str]
    lams: dict[str, float]  # column suffix -> lam
    tables: list[EffectTable] = field(default_factory=list)

    @staticmethod
    def of_ratings(rows: DataFrame, mu: float, keys: Sequence[str], lams: dict[str, float]) -> Residuals:
        left = (F.col("rating") - F.lit(mu)).alias("s")
        return Residuals(rows.select(*[EFFECT_KEYS[k] for k in keys], F.lit(1).alias("n"), left), list(keys), lams)

    def joined(self) -> DataFrame:
        """`df` with the effects in `tables`; users come first, while rows are still narrow."""
        rows = self.df
        for table in sorted(self.tables, key=lambda t: t.name != "user"):
            rows = rows.join(table.looked_up, _same_key(table)).drop(*table.keys_only)
        return rows

    def left(self, suffix: str) -> Column:
        """The residual of a row of `joined` for one lam."""
        value = F.col("s" if "s" in self.df.columns else f"s{suffix}")
        for table in self.tables:
            value = value - F.col("n") * table.value(suffix)
        return value

    def fit(self, name: str) -> EffectTable:
        """The effect table of `name`."""
        if len(self.lams) > 1 and "s" in self.df.columns and not self.tables:
            sums = self.df.groupBy(F.col(EFFECT_KEYS[name]).alias(f"k_{name}"))
            return EffectTable(name, sums.agg(F.sum("n").cast("bigint").alias(f"n_{name}"), F.sum("s").alias(f"s_{name}")), self.lams)
        sums = self.joined().groupBy(F.col(EFFECT_KEYS[name]).alias(f"k_{name}")).agg(
            F.sum("n").cast("bigint").alias(f"n_{name}"), *[F.sum(self.left(x)).alias(f"s{x}") for x in self.lams]
        )
        values = [(F.col(f"s{x}") / (F.col(f"n_{name}") + F.lit(lam))).alias(f"b_{name}{x}") for x, lam in self.lams.items()]
        return EffectTable(name, sums.select(f"k_{name}", f"n_{name}", *values))

    def without(self, table: EffectTable) -> Residuals:
        """The residuals that `table` leaves; ratings that it has no effect for are not counted."""
        return replace(self, keys=[k for k in self.keys if k != table.name], tables=[*self.tables, table])

    def summed(self) -> Residuals:
        """The same residuals, summed per combination of `keys`."""
        sums = [F.sum(self.left(x)).alias(f"s{x}") for x in self.lams]
        df = self.joined().groupBy(*[EFFECT_KEYS[k] for k in self.keys]).agg(F.sum("n").alias("n"), *sums)
        return replace(self, df=df, tables=[])


def _fit_in_order(
    residuals: Residuals, effects: Sequence[str], materialize: Materialize, tag: str, known: dict, others: dict[str, Residuals]
) -> dict[str, EffectTable]:
    """Fit each effect on what the ones before leave, and store its table.

    `others` holds residuals of other rows for single effects.  `known` keeps tables and
    residuals by the effects up to them, for later fits on the same rows.
    """
    tables: dict[str, EffectTable] = {}
    for i, name in enumerate(effects):
        done = tuple(effects[: i + 1])
        if done not in known:
            fitted = others.get(name, residuals).fit(name)
            known[done] = [replace(fitted, df=materialize(fitted.df, f"{tag}effect_{name}")), None]
        tables[name] = known[done][0]
        if i + 1 < len(effects):
            if known[done][1] is None:
                left = residuals.without(tables[name])
                if left.keys and not MANY_KEYS & set(left.keys):
                    left = left.summed()
                    left = replace(left, df=materialize(left.df, f"{tag}residuals_{name}"))
                known[done][1] = left
            residuals = known[done][1]
            others = {k: r.without(tables[name]) for k, r in others.items() if k in effects[i + 1 :]}
    return tables


def fit_effects(
    rows: DataFrame,
    effects: Sequence[str] = ALL_EFFECTS,
    lam: float = 4.5,
    materialize: Materialize = checkpoint_materialize,
    fit_rows: dict[str, DataFrame] | None = None,
    tag: str = "",
    shared: dict | None = None,
) -> EffectModel:
    """Fit mu and the effects in order on `rows` (rating plus key columns).

    `fit_rows` replaces the fitting rows of single effects, e.g. {"genre": train_rows} fits the
    genre effect on a subset while every other effect uses `rows`.  Ratings without an earlier
    effect are skipped and not counted.

    `shared` is a dict kept by the caller for fits on the same rows: an effect table depends
    only on the effects before it and lam, so models that share a prefix of effects (item,
    then item+user, ...) fit each table once.
    """
    _check_lam(lam)
    fit_rows = fit_rows or {}
    keys = effects if shared is None or fit_rows else ALL_EFFECTS
    shared = {} if shared is None or fit_rows else shared
    if "mu" not in shared:
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mu")).first()
        if stats["mu"] is None:
            raise ValueError("no rows to fit")
        shared["mu"] = (float(stats["mu"]), int(stats["n"]))
    mu, n = shared["mu"]
    lams = {"": float(lam)}
    others = {name: Residuals.of_ratings(other, mu, effects, lams) for name, other in fit_rows.items()}
    known = shared.setdefault(float(lam), {})
    tables = _fit_in_order(Residuals.of_ratings(rows, mu, keys, lams), effects, materialize, tag, known, others)
    return EffectModel(mu=mu, lam=float(lam), n=n, effects=list(effects), tables=tables)


def score(rows: DataFrame, model: EffectModel, clamped: bool = True) -> DataFrame:
    """Add `prediction`: mu plus the row's effects in model order, optionally clamped."""
    out = rows
    for name in model.effects:
        out = attach(out, model.tables[name])
    pred: Column = F.lit(model.mu)
    for name in model.effects:
        pred = pred + F.col(f"b_{name}")
    if clamped:
        pred = clamp(pred, RATING_MIN, RATING_MAX)
    return out.withColumn("prediction", pred).drop(*[f"b_{n}" for n in model.effects])


def rmse_summary(scored: DataFrame) -> DataFrame:
    """One row: n, n_missing (NULL predictions) and rmse (NULL when any prediction is NULL)."""
    err = F.col("prediction") - F.col("rating")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_if(F.col("prediction").isNull()).cast("bigint").alias("n_missing"),
        F.sqrt(F.avg(err * err)).alias("_rmse"),
    ).select(
        "n",
        "n_missing",
        F.when(F.col("n_missing") > 0, F.lit(None).cast("double"))
        .otherwise(F.col("_rmse"))
        .alias("rmse"),
    )


# ---------------------------------------------------------------------------------- sweep
def default_grid() -> list[float]:
    """lam = 0, 0.5, 1, ..., 10."""
    return [i * 0.5 for i in range(21)]


def sweep(
    train: DataFrame,
    test: DataFrame,
    effects: Sequence[str],
    lams: Sequence[float] | None = None,
    clamped: bool = True,
    materialize: Materialize = checkpoint_materialize,
    tag: str = "sweep_",
    shared: dict | None = None,
) -> DataFrame:
    """Test RMSE for every lam of the grid, fitted on `train`: (lam, rmse, n_missing).

    `shared` is a dict kept by the caller for sweeps of the same grid on the same rows, which then fit
    common effects once.
    """
    lams = list(default_grid() if lams is None else lams)
    for lam in lams:
        _check_lam(lam)
    keys, shared = (effects, {}) if shared is None else (ALL_EFFECTS, shared)
    if "mu" not in shared:
        shared["mu"] = train.agg(F.avg("rating")).first()[0]
    mu = shared["mu"]
    if mu is None:
        raise ValueError("no rows to fit")
    columns = {f"_{j}": float(lam) for j, lam in enumerate(lams)}
    tables = _fit_in_order(Residuals.of_ratings(train, mu, keys, columns), effects, materialize, tag, shared, {})

    found = errors_per_lam(test, tables, columns, F.lit(mu), clamped)
    return found.select("lam", F.when(F.col("n_missing") == 0, F.col("rmse")).alias("rmse"), "n_missing")


def errors_per_lam(
    rows: DataFrame, tables: dict[str, EffectTable], columns: dict[str, float], mu: Column, clamped: bool
) -> DataFrame:
    """`lam`, `n`, `n_missing` and `rmse` of the predictions of `rows`, for tables with a column per lam.

    `columns` maps column suffixes to lam.  The RMSE is that of rows with all effects.
    """
    scored = rows
    missing = F.lit(False)
    for table in sorted(tables.values(), key=lambda t: t.name != "user"):
        scored = attach(scored, table)
        missing = missing | table.value(next(iter(columns))).isNull()
    predictions = []
    for x, lam in columns.items():
        p = mu
        for table in tables.values():
            p = p + table.value(x)
        predictions.append((lam, clamp(p) if clamped else p))
    return rmse_per_lam(scored, missing, predictions)


def rmse_per_lam(rows: DataFrame, missing: Column, predictions: Sequence[tuple[float, Column]]) -> DataFrame:
    """`lam`, `n`, `n_missing` and `rmse` for pairs of lam and its prediction, which is NULL where `missing` holds."""
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(missing).cast("bigint").alias("n_missing")]
    for j, (_, p) in enumerate(predictions):
        e = p - F.col("rating")
        aggs.append(F.sqrt(F.avg(e * e)).alias(f"_r{j}"))
    stack = ", ".join(f"CAST({lam!r} AS DOUBLE), _r{j}" for j, (lam, _) in enumerate(predictions))
    return rows.agg(*aggs).selectExpr("n", "n_missing", f"stack({len(predictions)}, {stack}) AS (lam, rmse)").select(
        "lam", "n", "n_missing", "rmse"
    )
