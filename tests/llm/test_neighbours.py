"""Neighbour search against brute force on vectors made up for the tests."""

import numpy as np

import ratewise.llm.neighbours as neighbours
from ratewise.llm.neighbours import nearest_neighbours


def brute(rows, queries, k=10):
    out = {}
    for q, x in queries:
        d = sorted((float(np.sqrt(((np.array(v) - np.array(x)) ** 2).sum())), i) for i, v in rows if i != q and len(v) == len(x))
        out[q] = d[:k]
    return out


def test_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", 500)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 64))
    data = (centres[rng.integers(0, 6, 3000)] + rng.standard_normal((3000, 64))).astype(np.float32)
    data[100:900] = data[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5)
    found = nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    want = brute(rows, [r for r in rows if r[0] % 50 == 0])
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.97 * 10 * len(want)
    assert got[0] == want[0] == [(0.0, i) for i in range(100, 110)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0])]
    rows += [(7, [None, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [1.0, 3.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id int, embedding array<double>, rank int")
    got = [tuple(r) for r in nearest_neighbours(df, df.where("vec_id in (0, 2, 4, 8)")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 9, 3.0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
