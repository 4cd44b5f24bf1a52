"""Exact nearest neighbours by inner product, as products of query and candidate blocks.

Every task holds one group of candidates as 8-bit codes and sees all queries pass.  A block of
queries times a block of candidates is one product of small whole numbers.  It gives every inner
product up to an error that the rounding of the two vectors bounds.  Only pairs that may still be
among a query's nearest are computed again from the original vectors, in double precision, and
go into the query's heap.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import table_path

# Queries and candidates of one product.
QUERY_ROWS, CANDIDATE_ROWS = 512, 4096
# Sums of so many products of 8-bit codes are exact in single precision.
EXACT_COLUMNS = 1024
# Candidates that one task holds, at most.
GROUP_ROWS = 1 << 18


@dataclass
class Block:
    """Vectors with their codes; ``scale * codes`` differs from a vector by ``error`` in length."""

    keys: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray


def quantise(keys: np.ndarray, vectors: np.ndarray) -> Block:
    """Rounds every vector to whole numbers from -127 to 127 times a scale of its own."""
    exact = vectors.astype(np.float64)
    scale = np.abs(exact).max(axis=1) / 127
    codes = np.rint(exact / np.maximum(scale, np.finfo(np.float64).tiny)[:, None])
    error = np.linalg.norm(exact - codes * scale[:, None], axis=1)
    return Block(keys, vectors, codes.astype(np.int8), scale, np.linalg.norm(exact, axis=1), error)


def first_copies(keys: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors, the ``most`` with the smallest keys; others cannot be among ``most`` nearest."""
    order = np.argsort(keys, kind="stable")
    keys, vectors = keys[order], np.ascontiguousarray(vectors[order])
    whole = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, copy_of = np.unique(whole, return_inverse=True)
    by_copy = np.argsort(copy_of, kind="stable")
    first = np.searchsorted(copy_of[by_copy], copy_of[by_copy])
    kept = np.sort(by_copy[np.arange(len(keys)) - first < most])
    return keys[kept], vectors[kept]


def code_products(a: Block, b: Block) -> np.ndarray:
    """Inner products of all codes of ``a`` with all of ``b``."""
    total = np.zeros((len(a.keys), len(b.keys)))
    for k in range(0, a.codes.shape[1], EXACT_COLUMNS):
        part = slice(k, k + EXACT_COLUMNS)
        total += a.codes[:, part].astype(np.float32) @ b.codes[:, part].astype(np.float32).T
    return total


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``a`` with the same row of ``b``, in double precision."""
    rows = max(1, (1 << 21) // a.shape[1])
    parts = [(a[k : k + rows].astype(np.float64) * b[k : k + rows]).sum(axis=1) for k in range(0, len(a), rows)]
    return np.concatenate(parts) if parts else np.zeros(0)


def search_block(queries: Block, candidates: Block, heaps: list[list[tuple[float, int]]], k: int) -> None:
    """Updates each query's heap of its ``k`` nearest, (score, -key) each, from a block of candidates."""
    near = code_products(queries, candidates) * queries.scale[:, None] * candidates.scale
    # Cauchy-Schwarz for what rounding took from either side, and room for the rounding of this sum.
    most = queries.length[:, None] * (candidates.error + 1e-9 * candidates.length)
    most += queries.error[:, None] * (candidates.length + candidates.error)
    near[queries.keys[:, None] == candidates.keys] = -np.inf
    limit = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.keys) > k and np.isinf(limit).any():
        limit = np.maximum(limit, np.partition(near - most, -k, axis=1)[:, -k])
    row, column = np.nonzero((near + most >= limit[:, None]) & (near > -np.inf))
    for part in range(0, len(row), 1 << 18):
        i, j = row[part : part + (1 << 18)], column[part : part + (1 << 18)]
        score, key = inner_products(queries.vectors[i], candidates.vectors[j]), candidates.keys[j]
        order = np.lexsort((key, -score, i))
        place = np.arange(len(order)) - np.searchsorted(i[order], i[order])
        for n in order[place < k].tolist():
            entry, heap = (float(score[n]), -int(key[n])), heaps[i[n]]
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys and vectors of a batch, apart for each vector length."""
    lengths = np.asarray(batch.column("vector").value_lengths())
    for length in np.unique(lengths).tolist():
        rows = batch.filter(pa.array(lengths == length))
        yield length, np.asarray(rows.column("key")), np.asarray(rows.column("vector").flatten()).reshape(-1, length)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers the queries of a partition from its candidates, which come first."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    blocks: dict[int, list[Block]] = {}
    for batch in batches:
        n_first = len(batch) - int(np.count_nonzero(batch.column("asks")))
        for length, keys, vectors in _matrices(batch.slice(0, n_first)):
            waiting.setdefault(length, []).append((keys, vectors))
        for length, keys, vectors in _matrices(batch.slice(n_first)):
            if length in waiting:
                # One more than k, as a query's own vector may be one of the copies.
                held = first_copies(*map(np.concatenate, zip(*waiting.pop(length))), k + 1)
                cuts = range(0, len(held[0]), CANDIDATE_ROWS)
                blocks[length] = [quantise(*(x[c : c + CANDIDATE_ROWS] for x in held)) for c in cuts]
            for c in range(0, len(keys), QUERY_ROWS):
                queries = quantise(keys[c : c + QUERY_ROWS], vectors[c : c + QUERY_ROWS])
                heaps: list[list[tuple[float, int]]] = [[] for _ in queries.keys]
                for block in blocks.get(length, []):
                    search_block(queries, block, heaps, k)
                found = [(query, -key, score) for query, heap in zip(queries.keys.tolist(), heaps) for score, key in heap]
                columns = zip(*found) if found else ([], [], [])
                kinds = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["query_id", "key", "score"]
                )


def usable(vectors: DataFrame, key: str, value: str) -> DataFrame:
    """Key and vector of rows whose vector is neither null nor zero and has finite components only."""
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & finite & F.exists(value, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("key"), F.col(value).alias("vector")
    )


def nearest_vectors(
    queries: DataFrame, candidates: DataFrame, k: int = 20, key: str = "vec_id", value: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` nearest candidates by inner product: ``query_id``, ``rank``, ``key``, ``score``.

    Exact for any data.  Keys are whole numbers; ties go to the smaller one.  A query is not its own
    candidate, nor is any row with its key.  Rows with a null key and vectors that are null, zero or
    hold null or non-finite components take no part.  Only vectors of equal length are compared.  Of
    query rows that share a key, the one with the smallest vector asks; candidate rows that share a
    key each count.  Other columns are ignored.

    Candidates are dealt to as many tasks as the session has shuffle partitions, more if a task would
    hold over GROUP_ROWS; every task gets all queries, and answers them as they pass.
    """
    spark = candidates.sparkSession
    held = usable(candidates, key, value)
    asked = usable(queries, key, value).groupBy("key").agg(F.min("vector").alias("vector"))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(candidates.count() / GROUP_ROWS))
    rows = held.select(F.pmod(F.hash("key"), F.lit(groups)).alias("group"), F.lit(False).alias("asks"), "key", "vector")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    rows = rows.unionAll(asked.select(everywhere.alias("group"), F.lit(True).alias("asks"), "key", "vector"))
    dealt = rows.repartitionById(groups, "group").sortWithinPartitions("asks").select("asks", "key", "vector")
    found = dealt.mapInArrow(lambda batches: _search(batches, k), "query_id bigint, key bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
