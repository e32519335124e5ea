"""Toxicity grades of texts by cumulative-link ordinal regression.

Grades are ordered: 0 is harmless, and higher is worse.  One weight per word serves all grades,
and each step up has its own threshold: P(grade >= k) = sigmoid(sum of weights - threshold k).
A text's expected severity is the sum of these probabilities.

The model is fitted on a bounded sample of graded texts.  Words enter it if they occur in toxic
texts far more or less often than chance allows, so the many neutral words of a long text
add nothing to its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import pack, schema_of, unpack
from ratewise.llm.words import ALPHANUMERIC, find_words, pieces

#: Deviations from chance, in standard errors, that a word needs to enter the model.
MIN_DEVIATION = 3.0
_SLOT_BITS = 20


@dataclass
class SeverityModel:
    """Hashes of the model's words in order, their weights, and the thresholds of the grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= k) for every score and every k from 1 on."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_severity(texts: list[np.ndarray], grades: np.ndarray, importance: np.ndarray, steps: int = 60) -> SeverityModel:
    """Fit the model to texts given as arrays of distinct word hashes.

    `importance` says how many texts of the corpus each one stands for.  Without texts of at
    least two grades, every text gets the grades' shares as its probabilities.
    """
    top = int(grades.max(initial=1))
    share = np.array([importance[grades >= k].sum() for k in range(1, top + 1)]) / max(importance.sum(), 1)
    share = np.clip(share, 1e-4, 1 - 1e-4)
    thresholds = np.log((1 - share) / share)
    thresholds = np.maximum.accumulate(thresholds + 1e-3 * np.arange(top))

    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    row = np.repeat(np.arange(len(texts)), sizes)
    words, column = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]), return_inverse=True)
    row, column = row.astype(np.int32), column.astype(np.int32)
    toxic = grades > 0
    seen, in_toxic = np.bincount(column, minlength=len(words)), np.bincount(column[toxic[row]], minlength=len(words))
    rate = toxic.mean() if len(texts) else 0.0
    deviation = (in_toxic - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    chosen = np.abs(deviation) >= MIN_DEVIATION
    place = np.cumsum(chosen) - 1
    kept = chosen[column]
    row, column, words = row[kept], place[column[kept]], words[chosen]

    # Start from what each word says by itself; the fit then corrects words that go together.
    hits, misses = in_toxic[chosen], (seen - in_toxic)[chosen]
    weights = np.log((hits + 0.5) / (toxic.sum() + 1)) - np.log((misses + 0.5) / ((~toxic).sum() + 1))
    squares = np.full(len(words), 1e-8)
    threshold_squares = np.full(top, 1e-8)
    importance = importance / max(importance.sum(), 1e-9)
    for _ in range(steps if len(words) else 0):
        score = np.bincount(row, weights[column], minlength=len(texts))
        above = np.ones((len(texts), top + 2))
        above[:, 1 : top + 1] = _sigmoid(score[:, None] - thresholds)
        above[:, top + 1] = 0
        at = np.arange(len(texts))
        reach, beyond = above[at, grades], above[at, grades + 1]
        slope = importance * (reach + beyond - 1)
        gradient = np.bincount(column, slope[row], minlength=len(words)) + 1e-5 * weights
        squares += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squares)
        chance = np.maximum(reach - beyond, 1e-9)
        pull = np.zeros(top + 2)
        np.add.at(pull, grades, importance * reach * (1 - reach) / chance)
        np.add.at(pull, grades + 1, -importance * beyond * (1 - beyond) / chance)
        threshold_squares += pull[1 : top + 1] ** 2
        thresholds = np.maximum.accumulate(thresholds - 0.1 * pull[1 : top + 1] / np.sqrt(threshold_squares))
    return SeverityModel(words, weights, thresholds)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = find_words(piece.column("text"), ALPHANUMERIC)
            hashes = words.hashes(lower=True)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("grade"), pa.array(sets, pa.binary())], ["grade", "words"])


def train_severity(docs: DataFrame, grades: DataFrame, per_grade: int = 5000, key: str = "doc_id", text: str = "text") -> SeverityModel:
    """Fit the model on about `per_grade` documents of each grade, chosen by a hash of their key.

    `grades` has the key and `grade`, an integer from 0 on; rows without either are passed over.
    Documents count in proportion to how many of their grade there are.
    """
    rows = grades.select(grades[key].alias("graded"), F.col("grade").cast("int").alias("grade")).where("grade >= 0 and graded is not null")
    totals = {r.grade: r.n for r in rows.groupBy("grade").agg(F.count("*").alias("n")).collect()}  # one row per grade
    chance = F.coalesce(*[F.when(F.col("grade") == g, F.lit(min(1.0, per_grade / n))) for g, n in totals.items()], F.lit(0.0))
    chosen = rows.where(F.pmod(F.xxhash64("graded"), F.lit(1 << 30)) / (1 << 30) < chance)
    texts = docs.select(docs[key].alias("doc"), docs[text].alias("text"))
    # The choice has about per_grade rows of each grade, whatever the corpus.
    picked = texts.join(F.broadcast(chosen), F.col("doc") == F.col("graded")).select("grade", "text")
    sample = picked.mapInArrow(_distinct_words, "grade int, words binary").collect()
    found = np.array([r.grade for r in sample], dtype=np.int64)
    drawn = np.bincount(found, minlength=1)
    importance = np.array([totals[g] / drawn[g] for g in found.tolist()])
    return fit_severity([np.frombuffer(r.words, np.uint64) for r in sample], found, importance)


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: SeverityModel = shared.value
        shift = np.uint64(64 - _SLOT_BITS)
        maybe = np.zeros(1 << _SLOT_BITS, dtype=bool)
        maybe[model.words >> shift] = True
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), ALPHANUMERIC)
                hashes = words.hashes(lower=True)
                at = np.flatnonzero(maybe[hashes >> shift])
                spot = np.minimum(np.searchsorted(model.words, hashes[at]), max(0, len(model.words) - 1))
                known = model.words[spot] == hashes[at] if len(at) else np.zeros(0, dtype=bool)
                # A word counts once per text.
                pairs = np.unique(np.stack([words.text_of()[at[known]], spot[known]]), axis=1)
                total = np.bincount(pairs[0], model.weights[pairs[1]], minlength=piece.num_rows)
                chances = model.at_least(total)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), piece.column("text"), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0])],
                    ["row", "text", "severity", "chance"],
                )

    return score


def add_severity(docs: DataFrame, model: SeverityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `severity` (the expected grade), `toxic_chance` (of a grade above 0) and `is_toxic`.

    A text is toxic if the chance is at least a half.  Null and empty texts have the score of a
    text without any of the model's words.
    """
    packed = pack(docs, key, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = packed.mapInArrow(_score(shared), f"{schema_of(packed, 'row')}, text string, severity double, chance double")
    results = {"severity": F.col("severity"), "toxic_chance": F.col("chance"), "is_toxic": F.col("chance") >= 0.5}
    return unpack(scored, docs, {text: F.col("text")} | results)


def grades_of(labels: DataFrame) -> DataFrame:
    """`doc_id` and `grade` of labelled documents.

    Grade 0 is not toxic, 1 is toxic in a text of good quality, and 2 is toxic in a text that
    has little else to offer.  Of labels that share a key, the worst counts.
    """
    grade = F.when(labels.toxic == 0, 0).when(F.coalesce(labels.quality, F.lit(1)) == 0, 2).when(labels.toxic == 1, 1)
    return labels.select("doc_id", grade.alias("grade")).groupBy("doc_id").agg(F.max("grade").alias("grade"))
