"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A block of vectors is centred on its mean and rotated by a random orthogonal matrix, and only
the sign of each coordinate is kept.  The signs, packed to bits, and two numbers per vector give
an estimate of every inner product with a query and a bound on its error.  Only vectors whose
distance may be among the nearest by that bound are measured exactly.

Every query meets every block.  Queries and vectors travel in blocks of fixed size, so a task
holds one block of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK = 4096
QUERY_BLOCK = 256
#: Width of the error bound in standard deviations of the estimate.
DEVIATIONS = 2.5


@lru_cache(maxsize=4)
def _rotation(dims: int) -> np.ndarray:
    """Random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Codes of a block: its `centre`, packed sign `bits`, and per vector `norm` and `fit`.

    `norm` is the distance from the centre, and `fit` the inner product of the direction from
    the centre with the direction that the signs stand for.
    """
    centre = vectors.mean(axis=0)
    turned = (vectors - centre).astype(np.float32) @ _rotation(vectors.shape[1])
    norm = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / (np.sqrt(vectors.shape[1]) * np.where(norm > 0, norm, 1))
    return {
        "centre": centre,
        "bits": np.packbits(turned > 0, axis=1),
        "norm": norm,
        "fit": np.where(norm > 0, fit, 1).astype(np.float32),
    }


def distance_bounds(code: dict[str, np.ndarray], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Likely lower and upper bounds of squared distances, one row per query."""
    dims = queries.shape[1]
    turned = (queries - code["centre"]).astype(np.float32) @ _rotation(dims)
    size = np.linalg.norm(turned, axis=1)[:, None]
    signs = np.unpackbits(code["bits"], axis=1, count=dims).astype(np.float32) * 2 - 1
    products = turned @ signs.T / np.float32(np.sqrt(dims)) / code["fit"]
    slack = DEVIATIONS * size * np.sqrt(np.maximum(0, 1 - code["fit"] ** 2)) / code["fit"] / np.sqrt(max(1, dims - 1))
    middle = code["norm"] ** 2 + size**2 - 2 * code["norm"] * products
    spread = 2 * code["norm"] * slack + 1e-4 * (code["norm"] ** 2 + size**2)
    return middle - spread, middle + spread


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, code: dict[str, np.ndarray], query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and exact distance of the k nearest vectors of a block to each query."""
    low, high = distance_bounds(code, queries)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, own in enumerate(query_ids):
        other = ids != own
        upper = high[i][other]
        reach = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
        at = np.flatnonzero(other & (low[i] <= reach))
        distance = np.sqrt(((vectors[at] - queries[i]) ** 2).sum(axis=1))
        best = np.lexsort((ids[at], distance))[:k]
        found.append((np.full(len(best), own), ids[at][best], distance[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


BLOCK_SCHEMA = "dims int, ids binary, vectors binary, centre binary, bits binary, norm binary, fit binary"
CODE_TYPES = {"centre": np.float64, "bits": np.uint8, "norm": np.float32, "fit": np.float32}


def _blocks(size: int, coded: bool):
    """Function that packs rows (id, vector) into blocks of up to `size` vectors of equal length."""

    def block(dims: int, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        code = encode(vectors) if coded else {}
        code = [np.ascontiguousarray(code[n], CODE_TYPES[n]).tobytes() if coded else None for n in CODE_TYPES]
        row = [ids.tobytes(), vectors.tobytes(), *code]
        return pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), *[pa.array([x], pa.binary()) for x in row]], ["dims", "ids", "vectors", *CODE_TYPES]
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(lengths)
            for dims in np.unique(lengths).tolist():
                mine = np.flatnonzero(lengths == dims)
                vectors = values[(ends[mine] - dims)[:, None] + np.arange(dims)]
                parts = waiting.setdefault(dims, [])
                parts.append((ids[mine], vectors))
                if sum(len(i) for i, _ in parts) >= size:
                    ids_, vectors = (np.concatenate(c) for c in zip(*waiting.pop(dims)))
                    full = len(ids_) - len(ids_) % size
                    for at in range(0, full, size):
                        yield block(dims, ids_[at : at + size], vectors[at : at + size])
                    if full < len(ids_):
                        waiting[dims] = [(ids_[full:], vectors[full:])]
        for dims, parts in waiting.items():
            yield block(dims, *(np.concatenate(c) for c in zip(*parts)))

    return pack


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_buffer() for name in batch.schema.names if name not in ("dims", "shard")}
                dims = batch.column("dims")[at].as_py()
                code = {n: np.frombuffer(row[n], t) for n, t in CODE_TYPES.items()}
                code["bits"] = code["bits"].reshape(-1, (dims + 7) // 8)
                found = nearest_in_block(
                    np.frombuffer(row["ids"], np.int64),
                    np.frombuffer(row["vectors"], np.float64).reshape(-1, dims),
                    code,
                    np.frombuffer(row["query_ids"], np.int64),
                    np.frombuffer(row["queries"], np.float64).reshape(-1, dims),
                    k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return search


def usable(vector: Column) -> Column:
    """True for vectors with finite numbers only, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors nearest to each query: `query_id`, `rank` from 1, `vec_id` and `score`.

    `queries` has the columns of `vectors`, with integer keys.  The score is the Euclidean
    distance in double precision, and ties go to the smaller key.  A query does not find rows
    of its own key.  Vectors that are null or zero, or hold null or non-finite numbers, take no
    part; nor do rows without a key.  Vectors of different lengths do not meet.  Rows that share
    a key count once, at their smallest distance.  The search may miss a neighbour whose estimate is
    off by more than DEVIATIONS standard deviations.
    """
    spark = vectors.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def blocks(df: DataFrame, size: int, coded: bool) -> DataFrame:
        rows = df.select(df[key].cast("bigint").alias("id"), df[vector].alias("vector")).where("id is not null")
        return rows.where(usable(F.col("vector"))).mapInArrow(_blocks(size, coded), BLOCK_SCHEMA)

    coded = blocks(vectors, VECTOR_BLOCK, True).withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(shards)))
    asked = blocks(queries, QUERY_BLOCK, False).select("dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))
    found = coded.join(asked, ["dims", "shard"]).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
