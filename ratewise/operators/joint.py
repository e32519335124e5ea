"""All effects of the additive model fitted together.

`fit_effects` fits one effect after another.  Here all of them are chosen at once, so that

    sum of (rating - mu - item - user - genre - year effect)^2 + lam * sum of squared effects

is smallest.  That is a linear system with one unknown per key, solved by preconditioned conjugate
gradients.  A step needs the sum of the search direction over each rating's keys, and the totals of
these sums per key: joins with the four small direction tables and one aggregation over grouping
sets.  Ratings are read as they are, and hot keys are summed up inside tasks.

An item has one genres string and a user rates in few years, so these effects can nearly stand in for
each other, which makes plain gradients slow.  Each search direction therefore solves items with genres, and users
with years, exactly: it needs only the number of ratings that two such keys share.  A few passes
over the ratings are then enough.

The loss curves at least like lam * (sum of squares), so the gradient proves how far it can be
above its minimum.  The solver stops once that is within the asked share of the loss.  It starts from the
effects fitted in order and never moves up, so it is never worse than they are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..store import Store
from .effects import ALL_EFFECTS, EFFECT_KEYS, EffectModel, EffectTable, Materialize, fit_effects
from .enrich import per_item, per_user

KEYS = [EFFECT_KEYS[e] for e in ALL_EFFECTS]
#: What `grouping_id` gives for each effect: a bit for every key that is summed over.
GROUPS = {name: (1 << len(KEYS)) - 1 - (1 << (len(KEYS) - 1 - i)) for i, name in enumerate(ALL_EFFECTS)}
#: Effects that can nearly stand in for each other; the second has few keys.
TIED = (("item", "genre"), ("user", "year"))


def _totals_per_key(ratings: DataFrame, **sums) -> DataFrame:
    """Sums over `ratings` for every key of every effect: `effect`, the key in its column, and the sums."""
    grouped = ratings.groupingSets([[F.col(k)] for k in KEYS], *KEYS)
    name = F.element_at(F.create_map(*[F.lit(x) for e, g in GROUPS.items() for x in (g, e)]), F.grouping_id().cast("int"))
    return grouped.agg(name.alias("effect"), *[F.sum(value).alias(c) for c, value in sums.items()])


def _of(vector: DataFrame, name: str, *values: str) -> DataFrame:
    """Values of one effect, with its key as `k_<name>`."""
    return vector.where(F.col("effect") == name).select(F.col(EFFECT_KEYS[name]).alias(f"k_{name}"), *values)


def _meet(rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
    return rows.join(table, F.col(EFFECT_KEYS[name]).eqNullSafe(F.col(f"k_{name}"))).drop(f"k_{name}")


def _with_values(ratings: DataFrame, vector: DataFrame, value: str, sizes: dict[str, int]) -> DataFrame:
    """`ratings` with `total`, the sum of a vector's values over the keys of each rating.

    `sizes` has the number of keys of each effect.
    """
    total = F.lit(0.0)
    for name in ALL_EFFECTS:
        part = _of(vector, name, value).withColumnRenamed(value, f"v_{name}")
        sent = per_user if name == "user" else per_item
        ratings = _meet(ratings, sent(part, sizes[name]), name)
        total = total + F.col(f"v_{name}")
    return ratings.withColumn("total", total)


def _same_keys(left: DataFrame, right: DataFrame):
    same = left["effect"] == right["effect"]
    for key in KEYS:
        same = same & left[key].eqNullSafe(right[key])
    return same


def _as_vector(table: DataFrame, name: str, like: DataFrame, *values: str) -> DataFrame:
    """A table with the key `k_<name>` as rows of a vector: `effect`, the key in its column, and the values."""
    keys = [(F.col(f"k_{name}") if EFFECT_KEYS[name] == k else F.lit(None)).cast(like.schema[k].dataType).alias(k) for k in KEYS]
    return table.select(F.lit(name).alias("effect"), *keys, *values)


class _Ties:
    """Solves each pair of tied effects as if the other pair were right already.

    With a user's effect expressed by those of the years, a system with one unknown per year is left.
    The same for items leaves one per genres string, and these don't depend on each other, as no item has two.
    (If one has, the solution is not exact, and the solver takes more steps.)
    """

    def __init__(self, ratings: DataFrame, lam: float, materialize: Materialize):
        self.lam = float(lam)
        self.shared = {
            few: materialize(
                ratings.groupBy(EFFECT_KEYS[many], EFFECT_KEYS[few]).agg(F.count(F.lit(1)).alias("shared")), f"joint_{many}_{few}"
            )
            for many, few in TIED
        }
        by_user = self.shared["year"]
        n = by_user.groupBy(F.col("user_id").alias("k_user")).agg(F.sum("shared").alias("n"))
        other = by_user.select(F.col("user_id").alias("k_user"), F.col("rating_year").alias("other"), F.col("shared").alias("also"))
        both = _meet(_meet(by_user, n, "user"), other, "user").groupBy("rating_year", "other")
        overlap = both.agg(F.sum(F.col("shared") * F.col("also") / (F.col("n") + F.lit(self.lam))).alias("overlap")).collect()
        sizes = by_user.groupBy("rating_year").agg(F.sum("shared").alias("n")).collect()
        self.place = {r.rating_year: i for i, r in enumerate(sizes)}
        self.years = np.diag([r.n + self.lam for r in sizes])
        for r in overlap:
            self.years[self.place[r.rating_year], self.place[r.other]] -= r.overlap

    def _solved_years(self, rest: DataFrame) -> DataFrame:
        left = np.zeros(len(self.place))
        for year, value in rest.select("k_year", "rest").collect():
            left[self.place[year]] = value
        steps = np.linalg.solve(self.years, left)
        rows = [(year, float(steps[i])) for year, i in self.place.items()]
        return rest.sparkSession.createDataFrame(rows, "k_year int, step double")

    def steps(self, state: DataFrame) -> DataFrame:
        """The vector `step` that would take off the residuals of `state`."""
        scale, out = F.col("n") + F.lit(self.lam), None
        for many, few in TIED:
            shared, large = self.shared[few], _of(state, many, "n", "residual")
            taken = _meet(shared, large, many).groupBy(EFFECT_KEYS[few]).agg(
                F.sum(F.col("shared") * F.col("residual") / scale).alias("taken"),
                F.sum(F.col("shared") * F.col("shared") / scale).alias("overlap"),
            )
            rest = _meet(taken, _of(state, few, "n", "residual"), few).select(
                F.col(EFFECT_KEYS[few]).alias(f"k_{few}"),
                (F.col("residual") - F.col("taken")).alias("rest"),
                (scale - F.col("overlap")).alias("scale"),
            )
            small = self._solved_years(rest) if few == "year" else rest.select(f"k_{few}", (F.col("rest") / F.col("scale")).alias("step"))
            back = _meet(shared, small, few).groupBy(EFFECT_KEYS[many]).agg(F.sum(F.col("shared") * F.col("step")).alias("back"))
            step = ((F.col("residual") - F.col("back")) / scale).alias("step")
            large = _meet(back, large, many).select(F.col(EFFECT_KEYS[many]).alias(f"k_{many}"), step)
            for name, table in ((many, large), (few, small)):
                part = _as_vector(table, name, state, "step")
                out = part if out is None else out.unionByName(part)
        return out


def fit_joint_effects(
    rows: DataFrame,
    lam: float = 4.5,
    tolerance: float = 5e-5,
    max_steps: int = 200,
    materialize: Materialize | None = None,
    start: EffectModel | None = None,
) -> EffectModel:
    """Fit mu and all four effects of `rows` (rating plus key columns) together.

    The loss is at most `tolerance` of itself above the smallest possible one.  `start` is a model
    fitted in order on the same rows with the same lam.  A NULL genres string is a key of its own.
    `materialize` stores a table and reads it back.  Checkpoints won't do: they carry what Spark has
    inferred about their columns from step to step, and planning gets slower and slower.
    """
    if lam is None or lam <= 0:
        raise ValueError("lam must be above 0")
    materialize = materialize or Store(rows.sparkSession, "joint-effects").write
    start = start or fit_effects(rows, lam=lam, materialize=materialize)
    ratings = rows.select(*KEYS, (F.col("rating") - F.lit(start.mu)).alias("y"))
    squares = ratings.agg(F.sum(F.col("y") * F.col("y"))).first()[0]
    ties = _Ties(ratings, lam, materialize)

    # Columns: n and s per key, value, residual (half the downhill gradient), step and direction.
    first = None
    for name in ALL_EFFECTS:
        part = _as_vector(start.tables[name].df.withColumnRenamed(f"b_{name}", "value"), name, ratings, "value")
        first = part if first is None else first.unionByName(part)
    first = materialize(first, "joint_start")
    sizes = {r["effect"]: r["count"] for r in first.groupBy("effect").count().collect()}
    totals = _totals_per_key(_with_values(ratings, first, "value", sizes), n=F.lit(1), s=F.col("y"), fitted=F.col("total"))
    residual = F.col("s") - F.col("fitted") - lam * F.col("value")
    state = materialize(
        first.join(totals, _same_keys(first, totals)).select(
            first["effect"], *[first[k] for k in KEYS], "n", "s", "value", residual.alias("residual"), F.lit(0.0).alias("direction")
        ),
        "joint_state_0",
    )

    energy = None
    for step in range(1, max_steps + 1):
        now = state.agg(
            F.sum(F.col("residual") * F.col("residual")).alias("gradient"),
            F.sum(F.col("value") * (F.col("s") + F.col("residual"))).alias("explained"),
        ).first()
        loss, above = squares - now.explained, now.gradient / lam
        if above <= tolerance * (loss - above) or now.gradient == 0:
            break
        steps = ties.steps(state)
        ahead = materialize(
            state.join(steps, _same_keys(state, steps)).select(*[state[c] for c in state.columns], "step"), f"joint_step_{step}"
        )
        before, energy = energy, ahead.agg(F.sum(F.col("residual") * F.col("step"))).first()[0]
        direction = F.col("step") + F.lit(energy / before if before else 0.0) * F.col("direction")
        ahead = ahead.withColumn("direction", direction).drop("step")
        moved = _totals_per_key(_with_values(ratings, ahead, "direction", sizes), moved=F.col("total"))
        image = F.col("moved") + lam * F.col("direction")
        pulled = materialize(
            ahead.join(moved, _same_keys(ahead, moved)).select(*[ahead[c] for c in ahead.columns], image.alias("image")),
            f"joint_image_{step}",
        )
        length = energy / pulled.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = pulled.select(
            "effect",
            *KEYS,
            "n",
            "s",
            (F.col("value") + length * F.col("direction")).alias("value"),
            (F.col("residual") - length * F.col("image")).alias("residual"),
            "direction",
        )
    else:
        raise RuntimeError(f"not within {tolerance} of the smallest loss after {max_steps} steps")

    model = EffectModel(mu=start.mu, lam=float(lam), n=start.n, effects=list(ALL_EFFECTS))
    for name, key in EFFECT_KEYS.items():
        fitted = state.where(F.col("effect") == name)
        columns = [F.col(key).alias(f"k_{name}"), F.col("n").alias(f"n_{name}"), F.col("value").alias(f"b_{name}")]
        model.tables[name] = EffectTable(name, materialize(fitted.select(*columns), f"joint_effect_{name}"))
    return model
