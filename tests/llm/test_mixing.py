"""Source mixing: target levels against a plain loop, and laws of the drawn mix."""

import random

from pyspark.sql import functions as F

from ratewise.llm.mixing import draw_mix, mix_sources

WEIGHTS = [3.0, 1.0, 2.0]


def plain_targets(sizes, share=1.5, most=2.0):
    """Share out the budget by weight, fill sources that are over their limit, and repeat."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), list(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "a", "b", "ß", "c", None, "z"]), "w " * rng.randint(0, 40)) for i in range(1500)]
    rows += [(2000, "a", None), (2001, "only empty", ""), (2002, "b", "x" * 10_000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc: r for r in mix_sources(df, WEIGHTS).collect()}
    assert len(got) == len(rows)
    sizes = {}
    for _, s, t in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    for d, s, t in rows:
        assert got[d].size == len((t or "").split()) and got[d].source_size == sizes[s]
        assert abs(got[d].target - want[s]) < 1e-6
        assert got[d].taken <= 2 * got[d].size
        taken[s] += got[d].taken
    assert all(want[s] - 45 < taken[s] <= want[s] for s in sizes)
    again = {r.doc: r.taken for r in mix_sources(df.repartition(7), WEIGHTS).collect()}
    assert again == {d: r.taken for d, r in got.items()}


def test_sources_stay_in_proportion_along_the_mix(spark):
    rows = [(i, "ab"[i % 5 == 0], "w w w") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("Copies", F.lit("old"))
    mix = draw_mix(df, [1.0, 1.0]).collect()
    assert [r.finish_time for r in mix] == sorted(r.finish_time for r in mix)
    half = [r for r in mix if r.finish_time <= 0.25]
    shares = [sum(r.source == s for r in half) for s in "ab"]
    targets = plain_targets({"a": 4800, "b": 1200}) if WEIGHTS == [1.0, 1.0] else {"a": 6600, "b": 2400}
    assert abs(shares[0] / shares[1] - targets["a"] / targets["b"]) < 0.1


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, None, "a b"), (1, None, "a b"), (None, "s", None)], "doc_id long, source string, text string")
    assert sorted((r.doc or 0, r.size, r.source_size) for r in mix_sources(df, WEIGHTS).collect()) == [(0, 0, 0), (1, 2, 4), (1, 2, 4)]
    assert mix_sources(df.limit(0), WEIGHTS).count() == 0
