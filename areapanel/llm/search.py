"""Exact top-k search by inner product over norm-sorted, rotated vectors.

Candidates are packed into blocks, sorted by length, longest first.  A
rotation from the singular vectors of a sample moves most of each vector into
its first coordinates, so the product of those plus the lengths of the rest
(Cauchy-Schwarz) bounds the score closely.  Only what can still reach a query's
current top k is scored in full, with whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areapanel.llm.common import stored

# The rotation is fitted on at most this many vectors; it changes speed, never results.
SAMPLE = 4096
LARGEST_BLOCK = 65536
SMALLEST_BLOCK = 2048
QUERY_BLOCK = 1024
TILE = 2048
HEAD = 24


def whole_vectors(vectors: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """Vectors (id, v) as whole numbers floor(scale * x), without null or non-finite ones."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    whole = F.transform(x, lambda v: F.floor(v * F.lit(float(scale))).cast("long"))
    return (vectors.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).where(fine)
            .select(F.col(key).cast("long").alias("id"), whole.alias("v")))


def matrix_of(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix; vectors shorter than ``width`` end in zeros."""
    lists = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def packed(rows: DataFrame, blocks: int, width: int, prefix: str) -> DataFrame:
    """One row per block of vectors: its number, ids and matrix, longest vector first."""

    def pack(table: pa.Table) -> pa.Table:
        matrix = matrix_of(table.column("v"), width)
        order = np.lexsort((table.column("id").to_numpy(), -np.square(matrix.astype(float)).sum(axis=1)))
        return pa.table([table.column("block")[:1], pa.array([table.column("id").to_numpy()[order].tobytes()]),
                         pa.array([matrix[order].tobytes()])],
                        names=[f"{prefix}block", f"{prefix}ids", f"{prefix}matrix"])

    spread = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return spread.groupBy("block").applyInArrow(
        pack, f"{prefix}block int, {prefix}ids binary, {prefix}matrix binary")


def rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of a bounded sample, strongest first."""
    sample = np.zeros((1, width))
    for row in rows.select("v").limit(SAMPLE).collect():
        sample = np.vstack([sample, np.pad(np.array(row["v"], float), (0, width - len(row["v"])))])
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number inner products; through floating point only where that is exact."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if reach < 2.0**53:
        return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def best_of_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, turn: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates of one block, as (query row, candidate id, score)."""
    head = min(HEAD, q.shape[1])
    qr, cr = q @ turn, c @ turn
    q_rest, c_rest = (np.sqrt(np.square(x[:, head:]).sum(axis=1)) for x in (qr, cr))
    q_norm, c_norm = (np.sqrt(np.square(x).sum(axis=1)) for x in (qr, cr))
    least = np.full(len(q), -np.inf)
    found = [np.zeros(0, np.int64)] * 3
    for at in range(0, len(c), TILE):
        slack = 1e-9 * q_norm * c_norm[at] + 1e-6
        rows = np.flatnonzero(q_norm * c_norm[at] + slack >= least)
        if not len(rows):
            break
        tile = slice(at, at + TILE)
        bound = qr[rows, :head] @ cr[tile, :head].T + np.outer(q_rest[rows], c_rest[tile])
        open_ = bound + slack[rows, None] >= least[rows, None]
        rows, keep = rows[open_.any(axis=1)], np.flatnonzero(open_.any(axis=0))
        if not len(rows):
            continue
        scores = exact_scores(q[rows], c[tile][keep])
        own = q_ids[rows, None] == c_ids[tile][keep]
        top = np.where(own, np.iinfo(np.int64).min, scores)
        if top.shape[1] >= k:
            reached = np.partition(top, -k, axis=1)[:, -k].astype(float)
            least[rows] = np.maximum(least[rows], np.where(reached <= -2.0**62, -np.inf, reached))
        r, j = np.nonzero((top >= least[rows, None]) & ~own)
        found = [np.concatenate(x) for x in zip(found, (rows[r], c_ids[tile][keep][j], scores[r, j]), strict=True)]
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [x[order] for x in found]
        first = np.searchsorted(found[0], found[0])
        rank = np.arange(len(first)) - first
        found = [x[rank < k] for x in found]
        kth = found[0][rank[rank < k] == k - 1]
        least[kth] = np.maximum(least[kth], found[2][rank[rank < k] == k - 1])
    return found[0], found[1], found[2]


def top_k_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                   vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The k highest inner products of each query among all other rows.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id.
    ``is_query`` is a condition on ``id``.  Vectors that are null, empty of
    numbers or not finite take no part; shorter ones end in zeros; equal
    vectors are separate candidates.  With fewer than k other rows all are
    returned, and an empty table gives an empty result.
    """
    rows = stored(whole_vectors(vectors, key, vector, scale), "whole-vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    width = max(1, width or 1)
    turn = rotation(rows, width)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(n / LARGEST_BLOCK), min(math.ceil(n / SMALLEST_BLOCK), 2 * cores))
    asked = rows.where(is_query)
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q_ids, q, c_ids, c = (np.frombuffer(batch.column(name)[i].as_buffer(), np.int64)
                                      for name in ("q_ids", "q_matrix", "c_ids", "c_matrix"))
                row, found, score = best_of_block(q_ids, q.reshape(-1, width), c_ids, c.reshape(-1, width), turn, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[row]), pa.array(found), pa.array(score)], names=["query_id", "vec_id", "score"])

    # Every block of queries meets every block of candidates once, as one row of a keyed join.
    queries = packed(asked, query_blocks, width, "q_").withColumn(
        "c_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    candidates = packed(rows, blocks, width, "c_")
    pairs = queries.join(candidates, "c_block").select("q_ids", "q_matrix", "c_ids", "c_matrix")
    near = pairs.repartition(blocks * query_blocks).mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
