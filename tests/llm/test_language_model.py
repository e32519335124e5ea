"""The language model: exact counts, a proper distribution, and gains on held-out texts.

The texts are made up: two small languages with words of their own.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import ratewise.llm.language_model as lm


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = [[f"{a}{b}{e}" for a in "bdfgk" for b in "aeiou" for e in ends] for ends in (("n", "st", "Ng"), ("é", "ux", "ña"))]
    docs = [(i, " ".join(rng.choice(words[i % 2]) + ("" if rng.random() < 0.9 else str(rng.randint(0, 999))) for _ in range(60))) for i in range(3000)]
    return docs + [(5000, None), (5001, ""), (5002, "never seen words 日本"), (5003, "ban " * 3000)]


@pytest.mark.parametrize("table", [1 << 20, 150])
def test_scores(spark, corpus, monkeypatch, table):
    """Also with a small table of frequent words, so that most words are joined."""
    monkeypatch.setattr(lm, "TABLE", table)
    df = spark.createDataFrame(corpus, "doc_id long, text string").repartition(4)
    held = F.col("doc_id") % 5 == 2
    model = lm.fit_language_model(df.where(~held))
    got = {r.doc: r for r in lm.score_texts(df, model, held).collect()}

    tokens = {d: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for d, t in corpus}
    counts = Counter(w for d, ws in tokens.items() if d % 5 != 2 for w in ws)
    total = sum(counts.values())
    assert (model.vocabulary.total, model.vocabulary.distinct) == (total, len(counts))
    for d, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (got[d].n_tokens, got[d].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
        assert got[d].base == pytest.approx(base) and got[d].held_out == (d % 5 == 2)
        assert got[d].score < 0
    held_out = [r for d, r in got.items() if r.held_out and d < 5000]
    gain = sum(r.score - r.base for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.15  # knowing the language is worth log10(2) = 0.3 per word


def test_probabilities_sum_to_one():
    network = lm.LogBilinear(np.arange(lm.FREQUENT_UNITS + lm.CLASSES))
    last = [network.log_probabilities(np.array([3, 1, 0, u]), np.arange(4))[-1] for u in range(len(network.bias))]
    assert np.exp(last).sum() == pytest.approx(1, abs=1e-4)
    tokens = lm.tokens_of(pa.array(["A b", None, "c"]))
    assert tokens.text.tolist() == [0, 0, 0, 1, 2, 2] and tokens.place.tolist() == [0, 1, 2, 0, 0, 1]


def test_words_of_one_class_depend_on_the_words_before():
    """Two words of the same class, each after a word of its own that is also in a class."""
    counts, units_of = np.full(lm.FREQUENT_UNITS + lm.CLASSES + 4, 500), np.arange(lm.FREQUENT_UNITS + lm.CLASSES)
    units_of = np.concatenate([units_of, [units_of[-1]] * 2, [units_of[-1] + 1] * 2])
    a, b, after_a, after_b = range(len(counts) - 4, len(counts))
    network = lm.LogBilinear(counts, units_of)
    rng = np.random.default_rng(1)
    entries = np.array([[a, after_a], [b, after_b]])[rng.integers(0, 2, 100_000)].ravel()
    place = np.tile([0, 1], 100_000)
    sums = [np.ones(x.shape) for x in network.parameters()]
    for _ in range(5):
        network.train(entries, place, rng, sums, 0.1)
    chance = lambda *pair: np.exp(network.log_probabilities(np.array(pair), np.arange(2))[1])
    assert chance(a, after_a) > 2 * chance(a, after_b) and chance(b, after_b) > 2 * chance(b, after_a)
    every = [network.log_probabilities(np.array([a, u]), np.arange(2))[1] for u in range(len(counts))]
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)


def test_empty_corpus_and_odd_rows(spark):
    df = spark.createDataFrame([(1, "a b", 1), (None, "a", 2), (1, "a b", 1)], "doc_id long, text string, hash int")
    model = lm.fit_language_model(df.limit(0))
    assert sorted((r.doc or 0, r.n_tokens, r.n_known) for r in lm.score_texts(df, model, F.lit(True)).collect()) == [(0, 2, 0), (1, 3, 0)]
    assert lm.score_texts(df.limit(0), lm.fit_language_model(df), F.lit(True)).count() == 0
