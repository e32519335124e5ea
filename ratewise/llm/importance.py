"""Draw documents that resemble a target corpus, by importance resampling on hashed word runs.

Every text is a bag of features: its single words and its pairs of neighbouring words, hashed into
buckets.  A bucket's gain says how much more often the target has it than the corpus, on a
logarithmic scale, and a document's weight is the mean gain of its features.  Weights plus
Gumbel noise, highest first, draw documents without replacement and in proportion to how well they
fit the target.  The noise comes from a hash of the key, so a draw can be repeated.

Texts are read twice: once to count buckets and once to weigh.  Both passes work on Arrow
columns: a batch's words become numbers in a dictionary, neighbouring numbers form pairs, and only
distinct words and pairs are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import write_and_reread
from ratewise.llm.words import pieces
from ratewise.operators.ranking import with_position

#: Everything between words: all ASCII characters but digits and, once lower-cased, letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature, the text that it belongs to, and the number of words of each text."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), pattern=SEPARATORS)
    words, text = pc.list_flatten(split), pc.list_parent_indices(split)
    found = pc.greater(pc.binary_length(words), 0)
    words, text = words.filter(found).dictionary_encode(), text.filter(found).to_numpy()
    distinct = [word.as_buffer().to_pybytes() for word in words.dictionary]
    index = words.indices.to_numpy().astype(np.int64)
    hashes = [crc32(word) for word in distinct]

    near = text[1:] == text[:-1]
    pairs, slot = np.unique((index[:-1] * len(distinct) + index[1:])[near], return_inverse=True)
    first, second = np.divmod(pairs, max(1, len(distinct)))
    spaced = [b" " + word for word in distinct]
    pair_hashes = [crc32(spaced[b], hashes[a]) for a, b in zip(first.tolist(), second.tolist())]

    of_words = np.array(hashes, dtype=np.int64) % buckets
    of_pairs = np.array(pair_hashes, dtype=np.int64) % buckets
    return (
        np.concatenate([of_words[index], of_pairs[slot]]),
        np.concatenate([text, text[1:][near]]),
        np.bincount(text, minlength=len(texts)),
    )


def bucket_counts(texts: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """Number of features of all `texts` in every bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                total += np.bincount(hashed_features(piece.column("text"), buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(texts[text].alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the corpus, in thousandths of a nat."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                bucket, text, n_words = hashed_features(piece.column("text"), len(gains))
                n = np.bincount(text, minlength=piece.num_rows)
                total = np.zeros(piece.num_rows, dtype=np.int64)
                np.add.at(total, text, gains[bucket])
                columns = [piece.column("doc"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "n_words", "n_features", "weight"])

    return weigh


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents of at least `min_words` words, by likeness to `target`.

    Words are runs of digits, letters and all non-ASCII characters, without case of A-Z.  Returns
    one row per row of `docs`: `doc` (its key), `n_words`, `n_features`, `weight` (mean gain, rounded
    down; 0 without features), `score` (weight plus noise) and `rank` (1 for the highest score,
    ties to the smaller key; null if not drawn).  A null text has no words.  Rows that share
    a key share their noise; rows without a key all have the noise of an empty one.  `target` needs
    a column `text` of the same name.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, text), bucket_counts(target, buckets, text))
    doc_type = dict(docs.dtypes)[key]
    weighed = docs.select(docs[key].alias("doc"), docs[text].alias("text")).mapInArrow(
        _weigh(gains), f"doc {doc_type}, n_words bigint, n_features bigint, weight bigint"
    )
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = write_and_reread(weighed.withColumn("score", F.col("weight") + noise), "importance")
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(long_enough).count() // 100
    ranked = with_position(scored, [F.desc("score"), F.asc("doc")], "place", long_enough)
    return ranked.select(*scored.columns, F.when(long_enough & (F.col("place") <= drawn), F.col("place")).alias("rank"))
