"""Find stretches of words that repeat with a period, and collapse them to their first period.

A run is a stretch of words in which words one period apart are equal, and which no neighbouring
word extends.  Loops of scraped or generated text have this form, whatever the length of the loop.

If a run of length L and smallest period q starts at word i, then the rest of the text from i and
the rest from i + q have L - q words in common.  So the rests of a text are sorted, and neighbours in
this order are united by the number of words that they share, largest first, as Kruskal's algorithm
adds edges.  Every class keeps its positions in order.  Two positions that become neighbours in a
class when it is united at L - q shared words, and that are q apart, are the start of a run.

Only positions that share enough words with another one of their text take part, and a text
without any is left alone.  Texts share batches but never classes.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import pack, schema_of, unpack
from ratewise.llm.words import SPACED, Words, find_words, join_words, mix, pieces, run_hashes

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _shared_words(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of positions that are neighbours in the order of what follows them, and the symbols they share.

    Only pairs with at least `least` common symbols are returned.  Positions are ranked by their
    next 1, 2, 4, ... symbols, until no two are equal; what a pair shares is then read off the ranks.
    """
    levels, length = [np.unique(symbols, return_inverse=True)[1].astype(np.int32) + 1], 1
    while levels[-1].max() < len(symbols):
        far = np.zeros(len(symbols), dtype=np.int64)
        far[: len(symbols) - length] = levels[-1][length:]
        both = levels[-1].astype(np.int64) * (len(symbols) + 1) + far
        levels.append(np.unique(both, return_inverse=True)[1].astype(np.int32) + 1)
        length *= 2
    order = np.argsort(levels[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), dtype=np.int64)
    for level in reversed(levels):
        inside = np.maximum(left, right) < len(symbols)
        same = np.zeros(len(left), dtype=bool)
        same[inside] = level[left[inside]] == level[right[inside]]
        step = same * length
        left, right, shared = left + step, right + step, shared + step
        length //= 2
    kept = np.flatnonzero(shared >= least)
    return order[kept], order[kept + 1], shared[kept]


def _seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours in a class: the first, the distance, and the symbols both share."""
    owner, classes = {}, {}

    def root(x: int) -> int:
        while owner.setdefault(x, x) != x:
            owner[x] = x = owner[owner[x]]
        return x

    by_length = np.argsort(-shared, kind="stable")
    for a, b, common in zip(left[by_length].tolist(), right[by_length].tolist(), shared[by_length].tolist()):
        a, b = root(a), root(b)
        small, large = classes.pop(a, [a]), classes.pop(b, [b])
        if len(small) > len(large):
            a, b, small, large = b, a, large, small
        edges = [-1, *small, float("inf")]
        for before, x, after in zip(edges, small, edges[2:]):
            at = bisect(large, x)
            if at and large[at - 1] > before:
                yield large[at - 1], x - large[at - 1], common
            if at < len(large) and large[at] < after:
                yield x, large[at] - x, common
        if len(small) * 16 < len(large):
            for x in small:
                insort(large, x)
        else:
            large = sorted(large + small)
        owner[a], classes[b] = b, large


def find_periods(words: Words, min_length: int, min_repeats: int) -> np.ndarray:
    """Text, start, length and period of every run, in this order, one row each.

    Runs have at least `min_length` words and `min_repeats` periods.
    """
    least = max(1, -(-min_length * (min_repeats - 1) // min_repeats))  # words that the start shares with one period on
    text = words.text_of()
    apart = mix(text.astype(np.uint64) + np.uint64(1))
    symbols = words.hashes() ^ apart  # texts have no symbol in common
    at = np.flatnonzero(words.left() >= least)
    windows = run_hashes(symbols, least)[at]
    order = np.argsort(windows, kind="stable")
    again = np.flatnonzero(windows[order][1:] == windows[order][:-1])
    looping = np.zeros(len(words.first), dtype=bool)
    looping[text[at[order[again]]]] = True
    chosen = np.flatnonzero(looping[text])
    if not len(chosen):
        return np.zeros((0, 4), dtype=np.int64)
    symbols, text = symbols[chosen], text[chosen]
    found = np.array(
        [
            (start, common + period, period)
            for start, period, common in _seeds(*_shared_words(symbols, least))
            if common >= period * (min_repeats - 1) and common + period >= min_length
        ],
        dtype=np.int64,
    ).reshape(-1, 3)
    start, length, period = found.T
    begins = (start == 0) | (symbols[start - 1] != symbols[start - 1 + period])
    start, length, period = start[begins], length[begins], period[begins]
    first = np.searchsorted(text, text[start])
    rows = np.stack([text[start], start - first, length, period], axis=1)
    return rows[np.lexsort((period, start))]


def _collapse(min_length: int, min_repeats: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), SPACED)
                text, start, length, period = find_periods(words, min_length, min_repeats).T
                edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(edges, words.first[text] + start + period, 1)
                np.add.at(edges, words.first[text] + start + length, -1)
                kept = np.cumsum(edges)[:-1] == 0
                runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
                of = pa.array(np.searchsorted(text, np.arange(piece.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), join_words(words, kept, ord(" ")), pa.ListArray.from_arrays(of, runs)],
                    ["row", "text", "runs"],
                )

    return collapse


def collapse_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with every run of words cut down to its first period.

    Words are runs of characters other than ASCII white space.  A run has at least `min_length`
    words and `min_repeats` (2 or more) times its smallest period.  A word goes if it lies in any run
    after that run's first period.

    `text` becomes the words that are left, joined by one space, and `runs` lists start (from 0),
    length and period of all runs in this order.  Every row is judged by itself, so keys may repeat or be
    null.  A null or empty text has no words and no runs.
    """
    packed = pack(docs, key, text).drop("doc")
    found = packed.mapInArrow(_collapse(min_length, min_repeats), f"{schema_of(packed, 'row')}, text string, runs array<{RUN}>")
    return unpack(found, docs, {text: F.col("text"), "runs": F.col("runs")})
