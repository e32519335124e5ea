"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Two documents are linked if their fingerprints differ in at most
`max_bits` bits, and a group is everything that links reach.

Pairs are found with an inverted index over byte positions.  Two fingerprints that differ in
at most 2 bits differ in at most 2 of their 8 bytes, so at least 6 positional bytes agree.
Single bytes would make long posting lists, so the index is keyed by four positional bytes at
a time.  Its 14 choices of four positions are those whose numbers cancel out under exclusive or:
any three positions lie together in exactly one of them.  So a pair that agrees in 6 bytes shares
at least 3 keys, and one that agrees in 5 shares a single key.  The keys that each pair shares are
counted, pairs below the guaranteed minimum are dropped, and the bits of the rest are compared.

Posting lists can still get long where thousands of near copies have fingerprints close to
each other.  Lists above a limit are not paired.  Their fingerprints meet at common
neighbours instead: two fingerprints are at most 2 bits apart exactly if flipping at most one
bit of each can make them equal.  All fingerprints that reach the same neighbour are linked to
the smallest of them, which joins the same groups with a fixed number of rows per fingerprint.
A pair that shares a long list is found there, and any other pair has all its keys in short lists,
so no count falls short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.words import SPACED, find_words, pieces
from ratewise.store import ensure_checkpoint_dir

#: Longest posting list that is compared pair by pair.
LONGEST_LIST = 64
#: Choices of four byte positions that key the index.
POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
#: Keys shared at least by fingerprints that differ in up to 0, 1 and 2 bytes.
LEAST_SHARED = [14, 7, 3]
SEED = 42


def _text_fingerprints(data: bytes, starts: list[int], ends: list[int], shingle: int) -> np.ndarray:
    """XXH64 of every run of `shingle` words joined by one space."""
    words = [data[a:b] for a, b in zip(starts, ends)]
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return np.array([hashed(b" ".join(words), SEED)], dtype=np.uint64)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    return np.fromiter((hashed(s, SEED) for s in shingles), dtype=np.uint64, count=len(words) - shingle + 1)


def _majority(hashes: np.ndarray) -> int:
    """64-bit number with the bits that are set in over half of `hashes`."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = np.arange(256, dtype=np.uint8)
        lower[65:91] += 32
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = find_words(piece.column("text"), SPACED)
                data = lower[words.data].tobytes()
                starts, ends, out = words.starts.tolist(), words.ends.tolist(), []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    out.append(_majority(_text_fingerprints(data, starts[a:b], ends[a:b], shingle)) if b > a else 0)
                signed = pa.array(np.array(out, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([piece.column("doc"), signed], ["doc", "print"])

    return rows


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc` and its 64-bit SimHash `print` (as a signed number) for every row.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.  A text
    of up to `shingle` words has one shingle, and one without words has fingerprint 0.
    """
    doc_type = dict(docs.dtypes)[key]
    texts = docs.select(docs[key].alias("doc"), docs[text].alias("text"))
    return texts.mapInArrow(_fingerprints(shingle), f"doc {doc_type}, print bigint")


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links `a`, `b` that join the same groups as all pairs up to `max_bits` bits apart.

    `prints` holds distinct fingerprints in column `print`; `max_bits` is 0, 1 or 2.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the index finds fingerprints up to 2 bits apart")
    bytes_at = [F.shiftrightunsigned("print", 8 * i).bitwiseAND(F.lit(255)) for i in range(8)]
    keys = [sum((bytes_at[i] * (1 << 8 * n) for n, i in enumerate(p)), F.lit(k << 32)) for k, p in enumerate(POSITIONS)]
    postings = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    lengths = postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    met = postings.join(lengths, "key").checkpoint()

    short = met.where(F.col("length") <= LONGEST_LIST)
    left, right = short.select("key", F.col("print").alias("a")), short.select("key", F.col("print").alias("b"))
    pairs = (
        left.join(right, "key")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
        .where((F.col("shared") >= LEAST_SHARED[max_bits]) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )

    crowded = met.where(F.col("length") > LONGEST_LIST).select("print").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i))
    near = F.concat(F.array("print"), F.transform(flips, lambda bit: F.col("print").bitwiseXOR(bit)))
    reached = crowded.select("print", F.explode(near).alias("neighbour"))  # at most 65 fingerprints reach one
    middle = F.col("print") if max_bits == 2 else F.when(F.col("print") == F.col("neighbour"), F.col("print"))
    hubs = reached.groupBy("neighbour").agg(F.min(middle).alias("a"), F.collect_list("print").alias("all"))
    stars = hubs.where("size(all) > 1 and a is not null").select("a", F.explode("all").alias("b")).where("a != b")
    return pairs.unionByName(stars) if max_bits else pairs


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`doc`, `fingerprint` (16 hex digits) and `component` of every row of `docs`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked, and `component`
    is the smallest key that a document reaches over links, its own included.  Null and empty
    texts have fingerprint 0 and are linked like any other.  Equal rows each give a row.  Rows
    without a key belong to the component of their fingerprint; it is null if no row of it has
    a key.

    Copies share a fingerprint, so the search runs on distinct fingerprints, and a group of
    any number of copies is one entry in it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, key, text).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc").alias("least"))
    roots = connected_components(close_pairs(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.select("print", "root").join(smallest, "root").select("print", "component").checkpoint()
    return prints.join(named, "print").select("doc", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with one document of each group of near duplicates: the one with the smallest key.

    Rows keep all their columns.  Rows without a key stay, and so do equal rows that share one.
    """
    groups = near_duplicates(docs.where(F.col(key).isNotNull()), shingle, max_bits, key, text)
    dropped = groups.where("doc != component").select(F.col("doc").alias(key)).distinct()
    return docs.join(dropped, key, "left_anti")
