"""Vectorised words and word-run hashes of text columns.

A text column arrives in a Python worker as one Arrow buffer of UTF-8 bytes.  The functions
here find the words of all its texts with byte masks and hash words and runs of words with
prefix sums of a polynomial hash, so the work per word is a few array operations and no
Python object is made per word.  Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; bounds the memory of a Python worker.
PIECE_BYTES = 2_000_000

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F


def _separated(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in separators:
        table[low : high + 1] = False
    return table


#: Bytes of words that white space separates: [^\x20\x09-\x0D]+.
SPACED = _separated([(0x20, 0x20), (0x09, 0x0D)])
#: Bytes of words of ASCII digits, ASCII letters of either case and all non-ASCII characters.
ALPHANUMERIC = _separated([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
#: Bytes of lines.
LINE = _separated([(0x0A, 0x0A)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=8)
def _powers(base: int, log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and its inverse, modulo 2**64, for i below 2**log_size."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(1 << log_size, b, dtype=np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


def _run_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for every pair of starts and ends."""
    powers, inverse = _powers(base, max(12, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


@dataclass
class Words:
    """Words of several texts: byte spans in `data`, and the first word of each text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def left(self) -> np.ndarray:
        """Number of words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """64-bit hash of every word; with `lower`, A-Z count as a-z."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        values = _byte_values(lower)
        done = 0
        while done < len(out):
            origin = self.starts[done]
            upto = max(done + 1, int(np.searchsorted(self.ends, origin + PIECE_BYTES)))
            piece = values[self.data[origin : self.ends[upto - 1]]]
            out[done:upto] = _run_hash(
                piece, self.starts[done:upto] - origin, self.ends[done:upto] - origin, _BYTE_BASE
            )
            done = upto
        return out


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a string column and the offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of every text of a string column: longest runs of `word_bytes`."""
    data, offsets = texts_of(column)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = before
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def join_words(words: Words, kept: np.ndarray, joiner: int) -> pa.Array:
    """Kept units of each text, with the byte `joiner` between them."""
    at = np.flatnonzero(kept)
    text = words.text_of()[at]
    more = np.zeros(len(at), dtype=bool)
    more[:-1] = text[1:] == text[:-1]
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[words.starts[at]] += 1
    edges[words.ends[at]] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8).view(bool)
    gaps = words.ends[at[more]]
    data = words.data.copy()
    data[gaps] = joiner
    chosen[gaps] = True
    sizes = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.cumsum(chosen, out=sizes[1:])
    offsets = sizes[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[chosen]))


def text_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """One hash of all words of each text."""
    return _run_hash(hashes, words.first[:-1], words.first[1:], _WORD_BASE)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each word on; the last length - 1 entries are 0.

    Runs that leave their text are hashed too: mask them with `Words.left() >= length`.
    """
    out = np.zeros(len(hashes), dtype=np.uint64)
    n = len(hashes) - length + 1
    if n > 0:
        starts = np.arange(n)
        out[:n] = _run_hash(hashes, starts, starts + length, _WORD_BASE)
    return out


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the `width` values from each position on (fewer at the end)."""
    low, have = values.copy(), 1
    while have < min(width, len(low)):
        step = min(have, width - have)
        low[: len(low) - step] = np.minimum(low[: len(low) - step], low[step:])
        have += step
    return low


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose texts have about `limit` bytes, at least one row each."""
    _, offsets = texts_of(batch.column(column))
    row = 0
    while row < batch.num_rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield batch.slice(row, upto - row)
        row = upto
