"""Importance resampling against a plain loop, over texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from ratewise.llm.importance import importance_sample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, buckets):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(x.encode()) % buckets for x in words + pairs]


def by_hand(docs, target, percent, min_words, buckets):
    bags = {doc: features(text, buckets) for doc, text in docs}
    here = Counter(b for _, bag in bags.values() for b in bag)
    there = Counter(b for text in target for b in features(text, buckets)[1])
    n_here, n_there = here.total() + buckets, there.total() + buckets
    out = {}
    for doc, (n_words, bag) in bags.items():
        gains = [math.floor(1000 * math.log((there[b] + 1) * n_here / ((here[b] + 1) * n_there))) for b in bag]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [n_words, len(bag), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((d for d in out if out[d][0] >= min_words), key=lambda d: (-out[d][3], d))
    for i, doc in enumerate(order[: percent * len(order) // 100]):
        out[doc][4] = i + 1
    return {doc: tuple(row) for doc, row in out.items()}


def test_draw_equals_a_plain_loop(spark):
    rng = random.Random(2)
    words = ["River", "the", "été", "日本", "x1", "Q", "plain", "word", "İ", "a-b"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "river " * 50_000)]
    target = ["the river, the RIVER", None, "", "plain word"] * 3
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, min_words, buckets in ((25, 5, 64), (100, 0, 10_000)):
        got = importance_sample(df, wanted, percent, min_words, buckets).collect()
        found = {r.doc: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in got}
        assert found == by_hand(docs, target, percent, min_words, buckets)


def test_repeated_rows_missing_keys_and_empty_tables(spark):
    rows = [(1, "a b c", 1), (1, "a b c", 1), (None, "a b", 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "doc_id int, text string, rank int")
    got = importance_sample(df, df, 100, 1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert importance_sample(df.limit(0), df).count() == 0
    assert {r.weight for r in importance_sample(df, df.limit(0)).collect()} != {None}
