"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so codebooks and errors are exact and do not depend
on how Spark splits the rows.  The codebook of each part position is refined over
the distinct parts, each weighing as often as it occurs.  Tasks hold the parts in
lexicographic order, which makes them the leaves of a trie whose levels are the
part's dimensions: walking it depth-first, a node adds its own dimension to the
distances that its parent has to all entries, so parts that begin alike share that
work.  Leaves take the nearest entry and add up its weighted sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans import store

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
_LARGEST = 1 << 27  # larger components count as this, which keeps every sum within 64 bits
_LEAVES = 1 << 11  # parts whose distances are held at once
_ADDED_TOGETHER = 1 << 18  # parts summed before a task passes their sums on


def whole_components(vector: Column | str, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component; null if the vector is null or has a null, infinite or NaN component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    limit = F.lit(float(_LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale))).cast("int")))


class PartTrie:
    """Distances of lexicographically sorted parts to all entries of one codebook."""

    def __init__(self, codebook: np.ndarray):
        self._entries = np.ascontiguousarray(codebook.T)  # one row a dimension
        self._last: np.ndarray | None = None  # the part walked last and the distances along its path
        self._path = np.zeros((len(self._entries), len(codebook)), np.int64)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the lowest of equally near ones, and the squared distance."""
        found = [self._walk(parts[first : first + _LEAVES]) for first in range(0, len(parts), _LEAVES)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Continue the walk over the next leaves, from the node that they share with the last one."""
        before = parts[:1] - 1 if self._last is None else self._last[None]
        differs = np.logical_or.accumulate(np.concatenate([before, parts[:-1]]) != parts, axis=1)
        node, above = np.zeros(len(parts), np.int64), np.zeros((1, self._entries.shape[1]), np.int64)
        for depth, entries in enumerate(self._entries):
            # A node opens where the part differs from the one before within this depth;
            # leaves in front of the first new node still belong to the path walked last.
            opens = np.flatnonzero(differs[:, depth])
            own = above[node[opens]] + (parts[opens, depth, None] - entries) ** 2
            above = np.concatenate([self._path[depth : depth + 1], own])
            node = np.cumsum(differs[:, depth])
            self._path[depth] = above[-1]
        self._last = parts[-1]
        entry = above.argmin(axis=1)
        return entry[node], above[np.arange(len(above)), entry][node]


def _part_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def _refined(parts: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Replace each entry by the floored mean of the parts nearest to it; unused entries stay."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries = [PartTrie(codebook) for codebook in codebooks]
        totals = [np.zeros((len(c), c.shape[1] + 1), np.int64) for c in codebooks]

        def emitted() -> Iterator[pa.RecordBatch]:
            for position, total in enumerate(totals):
                used = np.flatnonzero(total[:, 0])
                if len(used):
                    columns = [pa.array(np.full(len(used), position, np.int32)), pa.array(used.astype(np.int32)), pa.array(total[used].tolist(), pa.list_(pa.int64()))]
                    yield pa.record_batch(columns, names=["position", "entry", "total"])
                    total[:] = 0

        seen = 0
        for batch in batches:
            position, rows, n = batch["position"].to_numpy(), _part_rows(batch["part"]), batch["n"].to_numpy()
            for k in np.unique(position):
                of = position == k
                entry, _ = tries[k].nearest(rows[of])
                np.add.at(totals[k], entry, np.column_stack([n[of], rows[of] * n[of, None]]))
            seen += len(rows)
            if seen >= _ADDED_TOGETHER:
                yield from emitted()
                seen = 0
        yield from emitted()

    width = codebooks[0].shape[1] + 1
    totals = parts.mapInArrow(sums, "position int, entry int, total array<long>").groupBy("position", "entry")
    # Sums of a very large table pass 64 bits, so they are added up as decimals.
    totals = totals.agg(F.array(*[F.sum(F.col("total")[k].cast("decimal(38,0)")) for k in range(width)]).alias("total"))
    refined = [codebook.copy() for codebook in codebooks]
    for row in totals.collect():  # one row for each used entry
        count, *components = (int(v) for v in row.total)
        refined[row.position][row.entry] = [c // count for c in components]
    return refined


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part position of ``vectors`` (vec_id, whole array<int>), fitted to all of them.

    A codebook starts as that part of the vectors with the smallest vec_ids.
    Vectors must have the same length, a multiple of ``parts``; there is no
    codebook without vectors.  ``vectors`` is read several times, so pass a
    stored table.
    """
    first = vectors.orderBy("vec_id", "whole").limit(entries).select("whole").collect()
    if not first:
        return []
    width = len(first[0].whole) // parts
    start = np.array([row.whole for row in first], np.int64)
    codebooks = [start[:, k * width : (k + 1) * width] for k in range(parts)]
    cut = F.array(*[F.struct(F.lit(k).alias("position"), F.slice("whole", k * width + 1, width).alias("part")) for k in range(parts)])
    distinct = vectors.select(F.inline(cut)).groupBy("position", "part").agg(F.count("*").alias("n"))
    scratch = store.Scratch("vector-parts")
    counted = scratch.staged(distinct)
    ranges = max(parts, counted.rdd.getNumPartitions())
    ordered = scratch.staged(counted.repartitionByRange(ranges, "position", "part").sortWithinPartitions("position", "part"))
    for _ in range(rounds):
        codebooks = _refined(ordered, codebooks)
    scratch.drop(counted, ordered)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Add code (two hex digits for each part) and error (sum of squared distances) to vectors with ``whole``."""

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = _part_rows(batch["whole"])
            code, error = np.zeros((len(whole), len(codebooks)), np.uint8), np.zeros(len(whole), np.int64)
            for k, part in enumerate(np.split(whole, len(codebooks), axis=1)):
                distinct, of = np.unique(part, axis=0, return_inverse=True)  # in lexicographic order
                entry, distance = PartTrie(codebooks[k]).nearest(distinct)
                code[:, k], error = entry[of], error + distance[of]
            digits = code.tobytes().hex()
            step = 2 * len(codebooks)
            codes = pa.array([digits[at : at + step] for at in range(0, len(digits), step)], pa.string())
            kept = [column for name, column in zip(batch.schema.names, batch.columns) if name != "whole"]
            yield pa.record_batch([*kept, codes, pa.array(error)], names=[*(n for n in batch.schema.names if n != "whole"), "code", "error"])

    kept = [f"`{name}` {kind}" for name, kind in vectors.dtypes if name != "whole"]
    return vectors.mapInArrow(coded, ", ".join([*kept, "code string", "error long"]))


def codebooks_sha256(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(v) for codebook in codebooks for v in codebook.ravel().tolist()).encode()).hexdigest()


def compress_vectors(df: DataFrame, vector: str = "embedding", label: str = "label") -> DataFrame:
    """Fit codebooks to all vectors of ``df`` (vec_id, the vector and a label) and code every one.

    Returns vec_id, code, error, label_error (the error of all vectors with the
    same label; those without one belong together) and codebooks_sha256.
    Vectors that are null or hold a null, infinite or NaN component are left out,
    and so are those shorter than the longest.
    Rows that repeat a vec_id are coded separately.  Without usable vectors the
    result is empty.
    """
    whole = df.select("vec_id", F.col(label).alias("label"), whole_components(vector).alias("whole")).where("whole is not null")
    vectors = store.staged(whole, "vector-codes")
    length = vectors.agg(F.max(F.size("whole"))).first()[0] or 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components don't divide into {PARTS} parts")
    vectors = vectors.where(F.size("whole") == max(length, 1))
    codebooks = train_codebooks(vectors)
    coded = store.staged(encode_vectors(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebooks_sha256(codebooks)).alias("codebooks_sha256"))
