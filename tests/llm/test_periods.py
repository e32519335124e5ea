"""Runs of words against a search of all periods and starts, over texts made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ratewise.llm.periods import collapse_runs, find_periods
from ratewise.llm.words import SPACED, find_words


def runs_of(words: list[str], min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """All runs by trying every period, smallest first."""
    found, n = {}, len(words)
    for q in range(1, n // min_repeats + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - start
            smaller = any(s <= start and start + length <= s + l and q % p == 0 for (s, p), l in found.items())
            if length >= 2 * q and not smaller:
                found[start, q] = length
            start = end + 1
    return sorted((s, l, q) for (s, q), l in found.items() if l >= max(min_length, min_repeats * q))


def texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    out = ["", "one", "a " * 100, "a b " * 40 + "a", " ".join("abcabcabc" * 9 + "abcabdabc" * 6)]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            loop = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 12))]
            words += (loop * rng.randint(1, 9))[rng.randint(0, 3) :]
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("min_length, min_repeats", [(24, 3), (5, 2), (10, 4)])
def test_runs_equal_a_search_of_all_periods(min_length, min_repeats):
    every = texts(min_length)
    got = find_periods(find_words(pa.array(every), SPACED), min_length, min_repeats)
    want = [(i, *run) for i, text in enumerate(every) for run in runs_of(text.split(), min_length, min_repeats)]
    assert [tuple(r) for r in got.tolist()] == want
    assert len(want) > 50


def test_a_long_loop_and_a_rearranged_one():
    rng = np.random.default_rng(1)
    loop = [f"w{i}" for i in rng.integers(0, 3000, 5000)]
    parity = [str(bin(i).count("1") % 2) for i in range(8192)]  # has squares but no cubes
    got = find_periods(find_words(pa.array([" ".join(["x", *loop * 4, *loop[:7], "y"]), " ".join(parity)]), SPACED), 24, 3)
    assert got.tolist() == [[0, 1, 20007, 5000]]


def test_text_keeps_one_period(spark):
    names = "doc_id long, text string, runs int, Row string, doc string"
    loop = "Read more é\t" * 12
    rows = [(1, f"start  {loop}end", 5, "x", None), (1, None, None, None, "y"), (None, loop, 1, "", ""), (2, "", 1, "", "")]
    df = spark.createDataFrame(rows + rows[2:3], names)
    got = sorted(collapse_runs(df).collect(), key=str)
    left = "Read more é"
    assert [(r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in got if r.text] == [
        (1, f"start {left} end", [(1, 24, 2)]),
        (None, left, [(0, 24, 2)]),
        (None, left, [(0, 24, 2)]),
    ]
    assert [r.text for r in got].count("") == 2 and len(got) == 5
    assert [r.Row for r in got if r.text.startswith("start")] == ["x"]
    assert collapse_runs(df.limit(0)).count() == 0
