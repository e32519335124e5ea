"""Benchmark passages against a plain loop over small corpora made up for the tests."""

import random
import re

from ratewise.llm.benchmarks import benchmark_hits, is_contaminated, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(t):
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def plain_hits(docs, items, window=13):
    runs = []
    for i, t in items:
        w = WORD.findall(lower(t))
        n = min(window, len(w))
        runs += [(str(i), tuple(w[j : j + n])) for j in range(len(w) - n + 1) if n]
    out = {}
    for d, t in docs:
        w, hit, found = WORD.findall(lower(t)), set(), set()
        for i, run in runs:
            for j in range(len(w) - len(run) + 1):
                if tuple(w[j : j + len(run)]) == run:
                    hit.update(range(j, j + len(run)))
                    found.add(i)
        out[d] = (len(w), len(hit), sorted(found))
    return out


def test_hits_equal_a_plain_loop(spark):
    rng = random.Random(11)
    words = ["The", "the", "of", "İ", "x9", "é", "日本", "K"] + [f"w{i}" for i in range(12)]
    items = [(i, rng.choice([" ", ", ", "-"]).join(rng.choice(words) for _ in range(n))) for i, n in enumerate([1, 4, 12, 13, 14, 30, 60, 4, 13])]
    items += [(20, None), (21, "..."), (22, items[5][1]), (5, items[3][1])]
    docs = [(100, None), (101, ""), (102, "!!"), (103, items[6][1].upper()), (104, "w1 " * 500)]
    for d in range(60):
        parts = []
        for _ in range(rng.randint(0, 6)):
            text = WORD.findall(rng.choice(items)[1] or "")
            a = rng.randint(0, len(text))
            parts += text[a : a + rng.randint(1, 40)] if rng.random() < 0.5 else [rng.choice(words) for _ in range(5)]
        docs.append((d, " ".join(parts)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc: (r.n_words, r.n_hit, list(r["items"])) for r in benchmark_hits(df, bench).collect()}
    want = plain_hits(docs, items)
    assert got == want
    kept = {r.doc_id for r in remove_contaminated(df, bench).collect()}
    assert kept == {d for d, (n, hit, _) in want.items() if not (hit and 20 * hit >= n)}


def test_empty_tables_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (1, "a b c", 1), (None, "a b c", 2)], "doc_id long, text string, item int")
    bench = spark.createDataFrame([(None, "a b"), (2, None)], "item_id long, text string")
    assert {(r.doc, r.n_words, r.n_hit) for r in benchmark_hits(docs, bench).collect()} == {(1, 3, 2), (None, 3, 2)}
    assert remove_contaminated(docs, bench).count() == 1
    assert remove_contaminated(docs, bench.limit(0)).count() == 3
    assert benchmark_hits(docs.limit(0), bench).where(is_contaminated()).count() == 0
