"""Hand-checkable model values on a tiny rating set with exact fractions.

946684799 is the last second of 1999 in UTC and 946684800 the first of 2000, so the year
effect has two keys; predictions hit both clamp bounds.
"""

import math

import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import ntz_from_epoch
from ratewise.operators.effects import EffectTable, attach, fit_effects, rmse_summary, score, sweep
from ratewise.operators.splits import cold_start_repair

ITEMS = [
    (1, "Alpha (1995)", "Comedy|Drama"),
    (2, "Beta: Part II (1998)", "Drama"),
    (3, '"Gamma" Ray, The (1997)', "Comedy|Drama"),
    (4, "Delta (1990)", "Horror"),
]
TRAIN = [
    (1, 1, 5.0, 946684799),
    (1, 2, 4.0, 946684800),
    (2, 1, 4.5, 946684799),
    (2, 3, 0.5, 946684800),
    (3, 1, 3.5, 946684800),
    (3, 2, 0.5, 946684799),
    (4, 2, 4.5, 946684800),
    (4, 3, 1.5, 946684799),
]
TEST = [
    (4, 1, 5.0, 946684800),
    (3, 3, 0.5, 946684799),
    (1, 3, 3.0, 946684800),
    (2, 2, 2.0, 946684799),
]


def rows(spark, data):
    ratings = spark.createDataFrame(data, "user_id long, item_id long, rating double, epoch_s long")
    items = spark.createDataFrame(ITEMS, "item_id long, title string, genres string")
    ts = ntz_from_epoch("epoch_s")
    return (
        ratings.join(items, "item_id", "left")
        .withColumn("rating_id", F.concat_ws("-", "user_id", "item_id", "epoch_s"))
        .withColumn("rated_at", ts)
        .withColumn("rating_year", F.year(ts).cast("int"))
    )


def keep(df, name):
    return df.checkpoint(eager=True)


def effect_values(model, name):
    t = model.tables[name].df.collect()
    return {r[f"k_{name}"]: r[f"b_{name}"] for r in t}


@pytest.fixture(scope="module")
def train(spark):
    return rows(spark, TRAIN)


@pytest.fixture(scope="module")
def test(spark):
    return rows(spark, TEST)


def rmse(spark_df):
    return spark_df.first()["rmse"]


def test_mean_only(train, test):
    model = fit_effects(train, effects=(), lam=0.0, materialize=keep)
    assert model.mu == 3.0
    scored = test.withColumn("prediction", F.lit(model.mu))
    assert math.isclose(rmse(rmse_summary(scored)), 1.677051, abs_tol=1e-6)


LAM0 = [
    ("item", {1: 4 / 3, 2: 0.0, 3: -2.0}, 1.193152, 1.193152),
    ("user", {1: 5 / 6, 2: -1 / 6, 3: -5 / 3, 4: 1.0}, 0.939119, 0.716860),
    ("genre", {"Comedy|Drama": 1 / 30, "Drama": -1 / 18}, 0.909433, 0.687274),
    ("year", {1999: -109 / 360, 2000: 109 / 360}, 0.925475, 0.478395),
]
LAM1 = [
    ("item", {1: 1.0, 2: 0.0, 3: -4 / 3}, 1.133456, 1.133456),
    ("user", {1: 2 / 3, 2: -2 / 9, 3: -1.0, 4: 4 / 9}, 0.588601, 0.588601),
    ("genre", {"Comedy|Drama": 0.0, "Drama": -1 / 36}, 0.579518, 0.579518),
    ("year", {1999: -37 / 180, 2000: 1 / 5}, 0.400665, 0.400193),
]


@pytest.mark.parametrize("lam,steps", [(0.0, LAM0), (1.0, LAM1)])
def test_effects_and_rmse(train, test, lam, steps):
    for i, (name, values, plain, clamped) in enumerate(steps):
        effects = [s[0] for s in steps[: i + 1]]
        model = fit_effects(train, effects=effects, lam=lam, materialize=keep)
        got = effect_values(model, name)
        assert set(got) == set(values)
        for k, v in values.items():
            assert math.isclose(got[k], v, abs_tol=1e-12), (name, k)
        assert math.isclose(rmse(rmse_summary(score(test, model, clamped=False))), plain, abs_tol=1e-6)
        assert math.isclose(rmse(rmse_summary(score(test, model, clamped=True))), clamped, abs_tol=1e-6)


def test_item_user_predictions_hit_both_bounds(train, test):
    model = fit_effects(train, effects=("item", "user"), lam=0.0, materialize=keep)
    preds = sorted(r["prediction"] for r in score(test, model, clamped=False).collect())
    for got, want in zip(preds, sorted([16 / 3, -2 / 3, 11 / 6, 17 / 6])):
        assert math.isclose(got, want, abs_tol=1e-12)
    clamped = sorted(r["prediction"] for r in score(test, model, clamped=True).collect())
    assert clamped[0] == 0.5 and clamped[-1] == 5.0


def test_sweep_points_equal_single_fits(train, test):
    grid = {r["lam"]: r["rmse"] for r in sweep(train, test, ["item", "user", "genre", "year"], [0.0, 1.0], materialize=keep).collect()}
    assert math.isclose(grid[0.0], 0.478395, abs_tol=1e-6)
    assert math.isclose(grid[1.0], 0.400193, abs_tol=1e-6)


def test_missing_year_gives_null_rmse(spark, train):
    later = rows(spark, [(1, 1, 4.0, 1_000_000_000)])
    model = fit_effects(train, lam=0.0, materialize=keep)
    summary = rmse_summary(score(later, model)).first()
    assert summary["n_missing"] == 1 and summary["rmse"] is None


def test_negative_lam_is_rejected(train):
    with pytest.raises(ValueError):
        fit_effects(train, lam=-0.5, materialize=keep)


def test_cold_user_and_item_move_back(spark):
    both = rows(spark, TRAIN + TEST + [(5, 1, 4.0, 946684800), (1, 4, 3.0, 946684800)])
    test_ids = {f"{u}-{i}-{t}" for u, i, _, t in TEST + [(5, 1, 4.0, 946684800), (1, 4, 3.0, 946684800)]}
    marked = both.withColumn("held", F.col("rating_id").isin(list(test_ids)))
    repaired = cold_start_repair(marked).collect()
    moved = {r["rating_id"] for r in repaired if r["moved"]}
    assert moved == {"5-1-946684800", "1-4-946684800"}
    kept_test = [r for r in repaired if r["held"] and not r["moved"]]
    assert len(kept_test) == 4 and len(repaired) - len(kept_test) == 10


def test_tables_too_large_to_broadcast_give_same_values(spark, train, test):
    """With broadcasts disabled, effects go through shuffle joins."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for name in names:
        spark.conf.set(name, "-1")
    try:
        model = fit_effects(train, lam=1.0, materialize=keep)
        assert math.isclose(rmse(rmse_summary(score(test, model, clamped=True))), 0.400193, abs_tol=1e-6)
        plan = score(test, model)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
    finally:
        for name in names:
            spark.conf.unset(name)


def test_effect_fitted_on_other_rows(train):
    """The genre effect of two users' ratings only, on what item and user effects leave."""
    some = train.where("user_id <= 2")
    model = fit_effects(train, lam=1.0, materialize=keep, fit_rows={"genre": some})
    item, user, genre = (effect_values(model, n) for n in ("item", "user", "genre"))
    want = {}
    for r in some.collect():
        want.setdefault(r.genres, []).append(r.rating - model.mu - item[r.item_id] - user[r.user_id])
    assert genre.keys() == want.keys()
    for k, left in want.items():
        assert math.isclose(genre[k], sum(left) / (len(left) + 1), abs_tol=1e-12)


def test_ratings_stay_where_they_are_to_meet_user_effects(spark):
    """Even if the table of users is larger than what Spark sends to every executor by itself."""
    rows = spark.range(1000).selectExpr("id % 50 AS user_id", "id AS item_id", "3.0D AS rating")
    table = EffectTable("user", spark.range(50).selectExpr("id AS k_user", "20L AS n_user", "0.5D AS b_user").localCheckpoint())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        met = attach(rows, table)
        assert "Exchange hashpartitioning" not in met._jdf.queryExecution().toString()
        assert met.where("b_user = 0.5").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ratings_are_not_sorted_to_meet_many_users(spark, train, test, monkeypatch):
    """The ratings of a very active user share a task, which must not hold them all to sort them."""
    monkeypatch.setattr("ratewise.operators.enrich.USER_VALUES_SENT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        model = fit_effects(train, effects=("item", "user"), lam=1.0, materialize=keep)
        scored = score(test, model)
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin [user_id" in plan and "SortMergeJoin [user_id" not in plan
        got = rmse(rmse_summary(scored))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert math.isclose(got, LAM1[1][3], abs_tol=1e-6)
