"""Find benchmark passages in a corpus by winnowed fingerprints.

A window is a run of 13 words.  Its fingerprint is the smallest hash among the 5-word runs
inside it, so wherever a benchmark window occurs in a document, both sides have the same
fingerprint.  Documents meet the benchmark on fingerprints, and a hit is extended to the
whole window around it.  An item with fewer words than a window is a window of its own
length, and its fingerprint is the hash of all its words.

Documents are read once.  Before anything is sent to the join, each task drops windows whose
fingerprint no benchmark item has.  It looks them up in a bitmap of fixed size, which is
exact in one direction: it may let windows through that the join then drops, but it loses
none.  A benchmark of any size gives a bitmap of the same size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import pack
from ratewise.llm.words import ALPHANUMERIC, Words, find_words, pieces, run_hashes, window_minima

#: Bits of the fingerprint bitmap, as a power of two: 2**23 bits are 1 MB.
BITMAP_LOG = 23
GRAM = 5


def _windows(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every run of `window` words."""
    gram = min(GRAM, window)
    at = np.flatnonzero(words.left() >= window)
    prints = window_minima(run_hashes(hashes, gram), window - gram + 1)[at]
    return at, prints, run_hashes(hashes, window)[at]


def _item_windows(window: int):
    """Function from benchmark items to their windows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), ALPHANUMERIC)
                hashes, text = words.hashes(lower=True), words.text_of()
                for size in np.unique(np.minimum(words.counts, window)):
                    if not size:
                        continue
                    at, prints, runs = _windows(words, hashes, int(size))
                    mine = (words.counts[text[at]] == size) | (size == window)
                    at, prints, runs = at[mine], prints[mine], runs[mine]
                    yield pa.RecordBatch.from_arrays(
                        [
                            piece.column("doc").take(pa.array(text[at])),
                            pa.array(prints.view(np.int64)),
                            pa.array(runs.view(np.int64)),
                            pa.array(np.full(len(at), size), pa.int32()),
                        ],
                        ["item", "fingerprint", "run", "size"],
                    )

    return rows


def _document_windows(window: int, short: list[int], bitmap):
    """Function from documents to the windows whose fingerprint the benchmark may have.

    Every document also gives one row without a window, which carries its number of words.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(bitmap.value, dtype=np.uint8)
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), ALPHANUMERIC)
                hashes, text = words.hashes(lower=True), words.text_of()
                # Size 0 matches no window, and different fingerprints keep these rows apart in a shuffle.
                apart = pa.array((words.first[1:] + np.arange(piece.num_rows)) * 0x9E3779B1)
                none = pa.array(np.zeros(piece.num_rows, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc"), pa.array(words.counts), apart, apart, none, none],
                    ["doc", "n_words", "fingerprint", "run", "size", "start"],
                )
                for size in [*short, window]:
                    at, prints, runs = _windows(words, hashes, size)
                    slot = prints >> np.uint64(64 - BITMAP_LOG)
                    maybe = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    at = at[maybe]
                    yield pa.RecordBatch.from_arrays(
                        [
                            piece.column("doc").take(pa.array(text[at])),
                            pa.nulls(len(at), pa.int64()),
                            pa.array(prints[maybe].view(np.int64)),
                            pa.array(runs[maybe].view(np.int64)),
                            pa.array(np.full(len(at), size), pa.int32()),
                            pa.array(at - words.first[text[at]], pa.int32()),
                        ],
                        ["doc", "n_words", "fingerprint", "run", "size", "start"],
                    )

    return rows


def fingerprint_bitmap(windows: DataFrame) -> bytes:
    """Bitmap of the fingerprints of `windows`, by their highest bits."""
    slot = F.shiftrightunsigned("fingerprint", 64 - BITMAP_LOG)
    cells = windows.groupBy(F.shiftright(slot, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - BITMAP_LOG}) & 63 as int))")).alias("bits")
    )
    out = np.zeros(1 << (BITMAP_LOG - 6), dtype=np.int64)
    for cell, bits in cells.collect():  # at most as many rows as the bitmap has cells
        out[cell] = bits
    return out.astype("<i8").tobytes()


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document key: how many of its words lie in benchmark windows, and whose they are.

    Words are runs of ASCII letters, digits and non-ASCII characters, without case of A-Z.
    Returns `doc`, `n_words`, `n_hit` (words inside any occurring window) and `items` (sorted
    distinct keys of the items with an occurring window, as strings).  A null or empty text
    has no words, and an item without words has no window.  Items without a key count for
    `n_hit` but have no name to list.  Rows that share a key count as one
    document with the words of the longest.  Rows without a key are one document without a key.
    """
    items = pack(benchmark, item_key, item_text).select(F.col("doc").cast("string").alias("doc"), "text")
    item_windows = items.mapInArrow(_item_windows(window), "item string, fingerprint bigint, run bigint, size int").distinct()
    spark = docs.sparkSession
    short = [r.size for r in item_windows.where(F.col("size") < window).select("size").distinct().collect()]
    bitmap = spark.sparkContext.broadcast(fingerprint_bitmap(item_windows))

    packed = pack(docs, key, text).select("doc", "text")
    doc_type = dict(packed.dtypes)["doc"]
    rows = packed.mapInArrow(
        _document_windows(window, sorted(short), bitmap),
        f"doc {doc_type}, n_words bigint, fingerprint bigint, run bigint, size int, start int",
    )
    met = rows.join(item_windows.withColumn("met", F.lit(True)), ["fingerprint", "run", "size"], "left")
    span = F.when(F.col("met"), F.struct("start", (F.col("start") + F.col("size")).alias("end")))
    covered = """
        aggregate(spans, named_struct('n', 0L, 'reach', 0),
            (a, x) -> named_struct(
                'n', a.n + greatest(0, x.end - greatest(a.reach, x.start)),
                'reach', greatest(a.reach, x.end)),
            a -> a.n)"""
    return (
        met.groupBy("doc")
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_set(span)).alias("spans"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
        .select("doc", "n_words", F.expr(covered).alias("n_hit"), "items")
    )


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """True where benchmark windows cover at least a twentieth of the words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without documents of which benchmark windows cover a twentieth or more.

    Rows keep all their columns.  Rows without a key stay.
    """
    hits = benchmark_hits(docs.where(F.col(key).isNotNull()), benchmark, window, key, text)
    dropped = hits.where(is_contaminated()).select(F.col("doc").alias(key))
    return docs.join(dropped, key, "left_anti")
