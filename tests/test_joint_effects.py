"""Effects fitted together against a dense solver, over ratings made up for the tests."""

import numpy as np
import pytest

from ratewise.operators.effects import ALL_EFFECTS, EFFECT_KEYS, fit_effects
from ratewise.operators.joint import fit_joint_effects


def ratings(n: int):
    rng = np.random.default_rng(7)
    genres = ["Drama", "Comedy|Drama", None, "Horror"]
    rows = []
    for _ in range(n):
        item, user, year = int(rng.integers(25) ** 2 // 25), int(rng.integers(40)), int(rng.integers(1996, 2001))
        user = 0 if rng.random() < 0.3 else user  # one user rates a third of all
        stars = 3 + item % 3 - 0.5 * (user % 2) + 0.2 * (year - 1998) + rng.normal() * 0.7
        rows.append((item, user, genres[item % 4], year, float(np.clip(np.round(2 * stars) / 2, 0.5, 5))))
    return rows


def dense(rows, lam):
    """The smallest loss and its effects, by normal equations."""
    keys = sorted({(e, r[i]) for r in rows for i, e in enumerate(ALL_EFFECTS)}, key=str)
    place = {k: i for i, k in enumerate(keys)}
    x = np.zeros((len(rows), len(keys)))
    for row, r in enumerate(rows):
        for i, e in enumerate(ALL_EFFECTS):
            x[row, place[e, r[i]]] = 1
    y = np.array([r[4] for r in rows])
    y = y - y.mean()
    best = np.linalg.solve(x.T @ x + lam * np.eye(len(keys)), x.T @ y)
    loss = lambda b: float(((y - x @ b) ** 2).sum() + lam * (b**2).sum())
    return keys, best, loss


@pytest.mark.parametrize("lam", [0.5, 4.5])
def test_loss_is_the_smallest_possible(spark, lam):
    rows = ratings(1500)
    df = spark.createDataFrame(rows, "item_id long, user_id long, genres string, rating_year int, rating double")
    keys, best, loss = dense(rows, lam)
    start = fit_effects(df, lam=lam)

    def found(model):
        values = {(e, r[0]): r[1] for e in ALL_EFFECTS for r in model.tables[e].df.select(f"k_{e}", f"b_{e}").collect()}
        return np.array([values[k] for k in keys])

    model = fit_joint_effects(df, lam, start=start)
    assert loss(best) <= loss(found(model)) <= loss(best) * 1.0001
    assert loss(found(model)) < loss(found(start))
    close = found(fit_joint_effects(df, lam, tolerance=1e-9, start=start))
    assert np.abs(close - best).max() < 1e-3
    n = {r.key: r.n for r in model.long_form().where("effect = 'genre'").collect()}
    assert n[None] == sum(r[2] is None for r in rows) and EFFECT_KEYS["genre"] == "genres"


def test_lam_must_be_positive(spark):
    df = spark.createDataFrame([(1, 1, "a", 2000, 3.0)], "item_id long, user_id long, genres string, rating_year int, rating double")
    for lam in (0, -1, None):
        with pytest.raises(ValueError):
            fit_joint_effects(df, lam)


def test_few_steps_where_effects_can_stand_in_for_each_other(spark):
    """An item has one genres string and each user here rates in one or two years."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(3000):
        item, user = int(rng.integers(60)), int(rng.integers(80))
        stars = 3 + item % 5 * 0.3 - user % 3 * 0.4 + rng.normal() * 0.5
        rows.append((item, user, f"genre {item % 7}", 2000 + user % 9 + int(rng.random() < 0.2), float(np.clip(np.round(2 * stars) / 2, 0.5, 5))))
    df = spark.createDataFrame(rows, "item_id long, user_id long, genres string, rating_year int, rating double")
    keys, best, loss = dense(rows, 4.5)
    model = fit_joint_effects(df, 4.5, max_steps=5)
    values = {(e, r[0]): r[1] for e in ALL_EFFECTS for r in model.tables[e].df.select(f"k_{e}", f"b_{e}").collect()}
    assert loss(best) <= loss(np.array([values[k] for k in keys])) <= loss(best) * 1.0001
