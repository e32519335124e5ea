"""Find and cut passages that an earlier document already has.

A document is a sequence of units: words or lines.  A window is a run of `window` consecutive
units.  A window is repeated if the same run also starts at an earlier place, and every unit
that a repeated window covers is cut.

Sending each window of a corpus through a shuffle would cost more than the corpus itself, so
windows are judged on shorter runs first.  At each length below `window`, a window is stood
for by the run inside it with the smallest hash.  Equal windows choose equal runs, so a
window whose run nobody else has cannot be repeated.  Neighbouring windows mostly share their
run, so few runs are sent.  Only windows that survive one length are looked at in the next,
and the last length is the window itself.

A passage may sit in a third of all documents.  No step gathers the places of one run in one
task: places are first compared inside salted groups, and only the earliest place of each
group goes on to the comparison across groups.

Whole texts that an earlier document also has are found by one hash each, so large groups of
copies send no windows.  A long line says enough to be a repeat by itself, whatever stands
around it, so it is compared on its own as well.  Hashes have 64 bits; equal hashes count as equal runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import pack, schema_of, unpack
from ratewise.llm.words import LINE, SPACED, Words, find_words, join_words, pieces, run_hashes, text_hashes, window_minima

SALTS = 32
#: Rows about a whole text have this start.
WHOLE = -1
#: Starts of lines that are compared on their own count from here, in the same order.
ALONE = -(1 << 31)


def compare_places(rows: DataFrame, place: Column) -> DataFrame:
    """Rows (hash, doc, row_id, ...) with two flags about other rows of the same hash.

    `shared`: the hash has another place as well.  `later`: it has a smaller place.
    """
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc", "row_id"), F.lit(SALTS)).cast("int"))
    group = Window.partitionBy("hash", "salt")
    near = salted.withColumns({"low": F.min(place).over(group), "high": F.max(place).over(group)})
    # The earliest place of every group meets those of the other groups; the rest are decided.
    near = near.withColumn("salt", F.when(place == F.col("low"), -1).otherwise(F.col("salt")))
    low, high = F.min("low").over(group), F.max("high").over(group)
    return near.withColumns({"least": low, "most": high}).select(
        *rows.columns,
        (F.col("least") < F.col("most")).alias("shared"),
        (F.col("least") < place).alias("later"),
    )


def _word_counts(lines: Words) -> np.ndarray:
    """Number of words of each line; Chinese characters and kana, written without spaces, are words."""
    inside = SPACED[lines.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[lines.starts] = inside[lines.starts]
    begins |= (lines.data >= 0xE3) & (lines.data <= 0xE9)
    sums = np.zeros(len(begins) + 1, dtype=np.int64)
    np.cumsum(begins, out=sums[1:])
    return sums[lines.ends] - sums[lines.starts]


def _rows(unit: np.ndarray, window: int, before: int | None, length: int, every: bool, alone: int | None = None):
    """Function from batches of texts to the runs of `length` that stand for their windows.

    `before` is the previous length, whose surviving run hashes come in column `runs`.
    With `every`, each window gives a row; else windows in a row that share a run give one.
    At the first length, lines of at least `alone` words give one more row each.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                if before is not None:
                    wanted = pa.compute.and_(piece.column("runs").is_valid(), pa.compute.invert(piece.column("copy")))
                    piece = piece.filter(pa.compute.fill_null(wanted, False))
                words = find_words(piece.column("text"), unit)
                hashes = words.hashes()
                at = np.flatnonzero(words.left() >= window)
                text = words.text_of()
                if before is not None:
                    shared = np.unique(piece.column("runs").flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
                    shared.sort()
                    runs = window_minima(run_hashes(hashes, before), window - before + 1)[at]
                    spot = np.minimum(np.searchsorted(shared, runs), max(0, len(shared) - 1))
                    at = at[shared[spot] == runs] if len(shared) else at[:0]
                runs = window_minima(run_hashes(hashes, length), window - length + 1)[at]
                if not every and len(at):
                    new = np.ones(len(at), dtype=bool)
                    new[1:] = (runs[1:] != runs[:-1]) | (text[at[1:]] != text[at[:-1]])
                    at, runs = at[new], runs[new]
                start = at - words.first[text[at]]
                of = text[at]
                if before is None:  # one more row for each text that has a window: its hash as a whole
                    long = np.flatnonzero(words.counts >= window)
                    of = np.concatenate([of, long])
                    runs = np.concatenate([runs, text_hashes(words, hashes)[long]])
                    start = np.concatenate([start, np.full(len(long), WHOLE)])
                    if alone is not None:
                        long = np.flatnonzero(_word_counts(words) >= alone)
                        of = np.concatenate([of, text[long]])
                        runs = np.concatenate([runs, ~hashes[long]])  # not to meet the runs of windows
                        start = np.concatenate([start, long - words.first[text[long]] + ALONE])
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc").take(pa.array(of)),
                        piece.column("row_id").take(pa.array(of)),
                        pa.array(runs.view(np.int64)),
                        pa.array(start, pa.int32()),
                    ],
                    ["doc", "row_id", "hash", "start"],
                )

    return rows


def _cut(unit: np.ndarray, window: int, joiner: int, keep_whole: bool):
    """Function from texts, their repeated windows and lines to the texts without them.

    With `keep_whole`, texts that lose nothing stay as they are.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), unit)
                size = len(words.starts) + 1
                edges = np.zeros(size, dtype=np.int64)
                for starts, length in ((piece.column("starts"), window), (piece.column("alone"), 1)):
                    per_text = pa.compute.fill_null(pa.compute.list_value_length(starts), 0).to_numpy(zero_copy_only=False)
                    at = starts.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], per_text)
                    at = at[at + length <= np.repeat(words.first[1:], per_text)]
                    edges += np.bincount(at, minlength=size) - np.bincount(at + length, minlength=size)
                copy = pa.compute.fill_null(piece.column("copy"), False).to_numpy(zero_copy_only=False)
                removed = (np.cumsum(edges)[: len(words.starts)] > 0) | (copy & (words.counts >= window))[words.text_of()]
                lost = np.zeros(len(removed) + 1, dtype=np.int64)
                np.cumsum(removed, out=lost[1:])
                n_removed = lost[words.first[1:]] - lost[words.first[:-1]]
                text = join_words(words, ~removed, joiner)
                if keep_whole:
                    text = pa.compute.if_else(pa.array(n_removed > 0), text, piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("row"), text, pa.array(words.counts), pa.array(n_removed)],
                    ["row", "text", "n_units", "n_removed"],
                )

    return cut


def cut_repeats(
    docs: DataFrame,
    unit: np.ndarray,
    window: int,
    shorter: list[int],
    lines: bool,
    key: str = "doc_id",
    text: str = "text",
    alone: int | None = None,
) -> DataFrame:
    """`row`, the `text` that is left, `n_units` and `n_removed` of every row of `docs`.

    `shorter` lists the run lengths below `window` that windows are judged on first.  Places
    are ordered by key.  With `lines`, units are lines: places are ordered by position too, so
    that repeats inside one text count, and texts that lose nothing stay as they are.  Lines of
    at least `alone` words are also cut if just they are repeated.  Rows without a key take no
    part.
    """
    packed = pack(docs, key, text).withColumn("row_id", F.hash("text"))  # tells apart rows that share a key
    found_type = f"doc {dict(packed.dtypes)['doc']}, row_id int, hash bigint, start int"
    place = F.struct("doc", "row_id", "start") if lines else F.col("doc")
    found, before = packed.where("doc is not null"), None
    for length in shorter:
        rows = found.mapInArrow(_rows(unit, window, before, length, lines, alone), found_type)
        window_run, line = F.col("start") >= 0, F.col("start") < WHOLE
        runs = (
            compare_places(rows, place)
            .where(F.when(window_run, F.col("shared")).otherwise(F.col("later")))
            .groupBy("doc", "row_id")
            .agg(
                F.collect_set(F.when(window_run, F.col("hash"))).alias("runs"),
                F.max(F.col("start") == WHOLE).alias("copy"),
                F.collect_list(F.when(line, F.col("start") - F.lit(ALONE))).alias("alone"),
            )
        )
        if before is not None:
            runs = runs.drop("copy", "alone").join(decided, ["doc", "row_id"], "full")
        decided = runs.select("doc", "row_id", "copy", "alone")
        found, before = packed.join(runs, ["doc", "row_id"], "left"), length
    rows = found.mapInArrow(_rows(unit, window, before, window, True), found_type)
    repeated = compare_places(rows, place).where("later")
    cuts = repeated.groupBy("doc", "row_id").agg(F.collect_list("start").alias("starts"))
    return found.join(cuts, ["doc", "row_id"], "left").mapInArrow(
        _cut(unit, window, ord("\n" if lines else " "), lines), f"{schema_of(packed, 'row')}, text string, n_units bigint, n_removed bigint"
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the words of passages that a document with a smaller key also has.

    Words are runs of characters other than ASCII white space.  Every word covered by a run
    of `window` words that also starts in a document with a smaller key is removed.  Runs of
    half that length are judged first, and only those that repeat are doubled.

    `text` becomes the words that are left, joined by one space; `n_words` and `n_removed`
    count all words and the removed ones.  A null text has no words.  Rows that share a key do not
    repeat each other.  Rows without a key keep all their words.
    """
    cut = cut_repeats(docs, SPACED, window, [max(1, window // 2)], False, key, text)
    return unpack(cut, docs, {text: F.col("text"), "n_words": F.col("n_units"), "n_removed": F.col("n_removed")})


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, key: str = "doc_id", text: str = "text", min_words: int = 10
) -> DataFrame:
    """`docs` without runs of at least `min_lines` lines that already occur at an earlier place.

    A line of at least `min_words` words is a run by itself.  Shorter lines, such as greetings or
    closing brackets, repeat by chance and need company.

    The smallest line hash of every `min_lines` lines is their fingerprint, so each repeated
    run of that many lines shares one.  Where fingerprints meet, the runs around them are
    compared in both directions, and every line of a repeated run is removed but for its
    first place in order of key and line.  Empty lines are skipped, in runs and in the result.

    `n_lines` and `n_removed` count the non-empty lines and the removed ones.  Texts that
    lose nothing stay as they are; null stays null.  A text may end up empty.  Different texts
    that share a key come in the order of a hash; equal rows do not repeat each other.  Rows without a
    key stay as they are.
    """
    cut = cut_repeats(docs, LINE, min_lines, [1], True, key, text, min_words)
    return unpack(cut, docs, {text: F.col("text"), "n_lines": F.col("n_units"), "n_removed": F.col("n_removed")})
