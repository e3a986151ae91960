"""Approximate nearest neighbours by random projections and kd-trees.

A Gaussian projection to a few dimensions is stable: the squared projected
distance of two vectors, divided by their true squared distance, follows the
chi-square law.  Each block of vectors is indexed by a kd-tree over the
projections.  A query takes the tree's leaves by growing projected distance,
verifies their vectors exactly, and stops once a nearer one is too unlikely to
lie beyond.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 10
PROJECTED = 8  # dimensions of the projections; even, for the closed form below
MISS_CHANCE = 0.02  # accepted chance that a nearer vector lies beyond the leaves seen
LEAF = 64
BLOCK_ROWS = 8_192
QUERIES_TOGETHER = 20_000
_QUERIES_AT_ONCE = 256


def chi_square_limit(dimensions: int, tail: float) -> float:
    """The value that a chi-square variable of an even number of dimensions exceeds with chance ``tail``."""
    low, high = 0.0, 1_000.0
    for _ in range(100):
        x = (low + high) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if beyond > tail else (low, x)
    return high


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Split points at the median of their widest dimension until at most ``leaf`` stay together."""
    found, open_parts = [], [np.arange(len(points))]
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= leaf:
            found.append(rows)
            continue
        held = points[rows]
        order = np.argpartition(held[:, int(np.argmax(np.ptp(held, axis=0)))], len(rows) // 2)
        open_parts += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return found


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, nearest: int = NEAREST, miss_chance: float = MISS_CHANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the nearest vectors found for each query, nearest first; id -1 where there are fewer.

    A query never finds its own id.  Equal distances go by smaller id.
    """
    projection = np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTED))
    points = vectors @ projection
    leaves = kd_leaves(points)
    members = np.full((len(leaves), LEAF), -1)
    for k, rows in enumerate(leaves):
        members[k, : len(rows)] = rows
    low = np.array([points[rows].min(axis=0) for rows in leaves])
    high = np.array([points[rows].max(axis=0) for rows in leaves])
    limit = chi_square_limit(PROJECTED, miss_chance)

    best_ids = np.full((len(queries), nearest), -1)
    best = np.full((len(queries), nearest), np.inf)
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        part = slice(first, first + _QUERIES_AT_ONCE)
        at = (queries[part] @ projection)[:, None, :]
        gap = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=2)
        order = np.argsort(gap, axis=1, kind="stable")
        active = np.arange(len(order))
        for turn in range(len(leaves)):
            # Squared distances; the slack keeps rounding from ending a search among equal vectors.
            beyond = gap[active, order[active, turn]]
            active = active[~(beyond > limit * best[first + active, -1] ** 2 + 1e-9)]
            if not len(active):
                break
            rows = members[order[active, turn]]
            distance = np.sqrt(((vectors[rows] - queries[first + active][:, None, :]) ** 2).sum(axis=2))
            found = ids[rows]
            distance[(rows < 0) | (found == query_ids[first + active][:, None])] = np.inf
            distance = np.concatenate([best[first + active], distance], axis=1)
            found = np.concatenate([best_ids[first + active], found], axis=1)
            ranked = np.lexsort((found, distance), axis=1)[:, :nearest]
            best[first + active] = np.take_along_axis(distance, ranked, axis=1)
            best_ids[first + active] = np.take_along_axis(found, ranked, axis=1)
    best_ids[np.isinf(best)] = -1
    return best_ids, best


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The nearest other vectors of each query, by Euclidean distance.

    ``vectors`` has vec_id and embedding, an array of numbers; ``is_query`` marks
    the rows to search for.  Returns query_id, rank (from 1), vec_id and score,
    the exact distance in double precision; ties go to the smaller vec_id.  All
    candidates come back if there are no more than ``nearest``.

    Rows without an id take no part, nor do vectors that are null, zero or hold
    a null or a number that is not finite.  Vectors are compared with those of
    their own length.  Every row is indexed, in blocks of about ``block_rows``;
    each query searches every block.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(numbers, lambda x: x != 0)
    held = vectors.select(F.col("vec_id").cast("long"), numbers.alias("vector"), is_query.alias("is_query"), usable.alias("usable"))
    held = held.where("usable and vec_id is not null").select("vec_id", "vector", "is_query", F.size("vector").alias("length"))
    rows, n_queries = held.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, chunks = max(1, -(-rows // block_rows)), max(1, -(-n_queries // QUERIES_TOGETHER))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Queries meet every block; very many queries are dealt into chunks that do so one by one.
    data = held.select("vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(chunks).alias("chunk"))
    queries = held.where("is_query").select("vec_id", "vector", "length", every(blocks).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(block) and len(asked):
            length = block["length"][0].as_py()
            both = [(t["vec_id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, length)) for t in (block, asked)]
            ids, distances = search_block(*both[0], *both[1], nearest)
            kept = ids >= 0
            found = [np.repeat(both[1][0], kept.sum(axis=1)), ids[kept], distances[kept]]
        return pa.table(found or [pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())], names=["query_id", "vec_id", "score"])

    keys = ["length", "block", "chunk"]
    found = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
