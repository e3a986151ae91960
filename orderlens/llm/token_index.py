"""Token ids of all documents in compressed index files that answer questions in place.

Documents are laid out in ascending order of doc_id and cut into shards, one
Parquet file each.  A shard keeps its token ids as a wavelet matrix: one plane of
bits for every binary digit, highest first, in which the tokens are stably sorted
by the digits above.  Running counts of ones give rank and select, so single
tokens, counts of an id and the places where it occurs are read from the planes,
without unpacking the shard.

A shard closes with the document that fills it, so documents are never cut and a
very long one makes a longer shard.  Null and empty texts have their end id only;
rows that repeat a doc_id stay separate documents, and rows without one come
first.  An empty table gives an index without files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.encoding import text_encoder
from orderlens.operators.enrich import small_enough_to_broadcast

SHARD_TOKENS = 1 << 22
RANGE_BYTES = 1 << 25  # text that one task encodes, about
_BLOCK = 64  # bytes of a plane between running counts

_SHARD = pa.schema([
    ("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("planes", pa.list_(pa.binary())), ("ones_before", pa.list_(pa.binary())),
])
SHARD_SCHEMA = "part int, number int, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>, ones_before array<binary>"


def _narrow(digits: int) -> type:
    """The smallest type used for numbers of so many binary digits."""
    return np.uint16 if digits <= 16 else np.uint32 if digits <= 32 else np.uint64


class WaveletMatrix:
    """A sequence of non-negative integers as planes of bits with rank and select."""

    def __init__(self, n: int, planes: Sequence[np.ndarray], ones_before: Sequence[np.ndarray]):
        self.n, self.planes, self.ones_before = n, planes, ones_before

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        planes, counts = [], []
        digits = int(values.max(initial=1)).bit_length()
        values = values.astype(_narrow(digits))
        for digit in range(digits - 1, -1, -1):
            ones = (values & values.dtype.type(1 << digit)) != 0
            plane = np.packbits(ones, bitorder="little")
            plane = np.pad(plane, (0, -len(plane) % _BLOCK))
            in_block = np.bitwise_count(plane.view(np.uint64)).reshape(-1, _BLOCK // 8).sum(axis=1)
            planes.append(plane)
            counts.append(np.concatenate([[0], np.cumsum(in_block)]).astype(np.uint32))
            # Taking places is faster than selecting by mixed truth values.
            values = np.concatenate([values.take(np.flatnonzero(~ones)), values.take(np.flatnonzero(ones))])
        return cls(len(values), planes, counts)

    def _digits(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """Each plane with its digit, its running counts and the number of its zeros."""
        for k, (plane, before) in enumerate(zip(self.planes, self.ones_before)):
            yield len(self.planes) - 1 - k, plane, before, self.n - int(before[-1])

    @staticmethod
    def _ones(plane: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ones in front of each place."""
        words = plane.view(np.uint64)
        word, block = at >> 6, at // (8 * _BLOCK)
        found = before[block].astype(np.int64)
        for k in range(_BLOCK // 8 - 1):
            earlier = block * (_BLOCK // 8) + k
            inside = earlier < word
            found[inside] += np.bitwise_count(words[earlier[inside]])
        partly = (at & 63) > 0
        kept = words[word[partly]] & ((np.uint64(1) << (at[partly] & 63).astype(np.uint64)) - np.uint64(1))
        found[partly] += np.bitwise_count(kept)
        return found

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        at, values = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for digit, plane, before, zeros in self._digits():
            one = (plane[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
            ones = self._ones(plane, before, at)
            at = np.where(one, zeros + ones, at - ones)
            values |= one.astype(np.uint32) << np.uint32(digit)
        return values

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` stands in front of each place."""
        first, at = self._narrowed(value, np.asarray(at, np.int64))
        return at - first

    def _narrowed(self, value: int, at: np.ndarray) -> tuple[int, np.ndarray]:
        """In the order after the last plane: where ``value`` starts, and where its run up to each place ends."""
        if value >> len(self.planes):
            return 0, np.zeros(len(at), np.int64)
        at = np.append(at, 0)
        for digit, plane, before, zeros in self._digits():
            ones = self._ones(plane, before, at)
            at = zeros + ones if value >> digit & 1 else at - ones
        return int(at[-1]), at[:-1]

    def select(self, value: int) -> np.ndarray:
        """All places of ``value``, in order."""
        first, (end,) = self._narrowed(value, np.array([self.n]))
        at = np.arange(first, end)
        for k in range(len(self.planes) - 1, -1, -1):
            plane, before = self.planes[k], self.ones_before[k]
            if value >> (len(self.planes) - 1 - k) & 1:
                at = self._nth(plane, before, at - (self.n - int(before[-1])), ones=True)
            else:
                at = self._nth(plane, before, at, ones=False)
        return at

    @staticmethod
    def _nth(plane: np.ndarray, before: np.ndarray, n: np.ndarray, ones: bool) -> np.ndarray:
        """Places of the n-th ones or zeros, counted from 0 and ascending."""
        if not len(n):
            return n
        counts = before.astype(np.int64) if ones else np.arange(len(before)) * 8 * _BLOCK - before
        block = np.searchsorted(counts, n, side="right") - 1
        touched, of = np.unique(block, return_inverse=True)
        bits = np.unpackbits(plane.reshape(-1, _BLOCK)[touched], axis=1, bitorder="little") == ones
        row, place = np.nonzero(bits)
        starts = np.searchsorted(row, np.arange(len(touched)))
        return block * 8 * _BLOCK + place[starts[of] + n - counts[block]]

    def values(self) -> np.ndarray:
        """The whole sequence, merged upwards from the last plane."""
        last = len(self.planes) - 1
        values = np.zeros(self.n, _narrow(len(self.planes)))
        # Below the last plane the values stand sorted by all their digits; each
        # plane tells which of them came from its zeros and which from its ones.
        for k in range(last, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.n, bitorder="little").view(bool)
            merged = np.empty_like(values)
            zeros = self.n - int(self.ones_before[k][-1])
            merged[np.flatnonzero(~ones)] = values[:zeros]
            merged[np.flatnonzero(ones)] = values[zeros:] | values.dtype.type(1 << (last - k))
            values = merged
        return values.astype(np.uint32)


def write_token_index(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, special_as_text: bool = False,
    shard_tokens: int = SHARD_TOKENS, range_bytes: int = RANGE_BYTES,
) -> None:
    """Encode ``text`` of every document, end each with ``end_id`` and write the index to ``path``.

    ``docs`` has doc_id and text; other columns are ignored.  It is dealt into
    ranges of doc_id by the size of its texts, each written by one task.  Rows
    that share a doc_id are kept in the order in which they are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, end_id, special_as_text)
        number, held, part = 0, [], None
        for batch in batches:
            for first, ids, bounds in encoder.encode(batch["text"]):
                part = batch["part"][first].as_py()
                doc_ids = batch["doc_id"].slice(first, len(bounds) - 1)
                while len(doc_ids):
                    room = shard_tokens - sum(len(h[1]) for h in held)
                    taken = min(int(np.searchsorted(bounds, bounds[0] + room)), len(doc_ids))
                    held.append((doc_ids[:taken], ids[bounds[0] : bounds[taken]].astype(np.uint32), np.diff(bounds[: taken + 1])))
                    doc_ids, bounds = doc_ids[taken:], bounds[taken:]
                    if sum(len(h[1]) for h in held) >= shard_tokens:
                        yield _shard(part, number, held)
                        number, held = number + 1, []
        if held:
            yield _shard(part, number, held)

    ordered = rows.repartitionByRange(int(size // range_bytes) + 1, F.asc_nulls_first("doc_id"), "row")
    ordered = ordered.sortWithinPartitions(F.asc_nulls_first("doc_id"), "row").select("doc_id", "text", F.spark_partition_id().alias("part"))
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _shard(part: int, number: int, held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ids = np.concatenate([h[1] for h in held])
    matrix = WaveletMatrix.of(ids)
    row = {
        "part": part, "number": number, "n_tokens": len(ids), "doc_ids": pa.concat_arrays([h[0] for h in held]),
        "lengths": np.concatenate([h[2] for h in held]),
        "planes": [plane.tobytes() for plane in matrix.planes], "ones_before": [before.tobytes() for before in matrix.ones_before],
    }
    return pa.record_batch([pa.array([value], kind) for value, kind in zip(row.values(), _SHARD.types)], schema=_SHARD)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """The shards under ``path``, each with ``start``, the number of tokens in all shards before it."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # Shards are numbered within the part of the documents that one task wrote.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))
    sizes = shards.select("part", "number", "n_tokens").join(before, "part")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    starts = sizes.select("part", "number", (F.col("before_part") + inside).alias("start"))
    if small_enough_to_broadcast(starts):  # else the shards themselves are shuffled
        starts = F.broadcast(starts)
    return shards.join(starts, ["part", "number"])


def _from_shards(index: DataFrame, found: Callable[[WaveletMatrix, pa.Array, np.ndarray, int], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``found`` to each shard's matrix, doc_ids, document bounds and start."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                planes = [np.frombuffer(p.as_buffer(), np.uint8) for p in batch["planes"][k].values]
                before = [np.frombuffer(p.as_buffer(), np.uint32) for p in batch["ones_before"][k].values]
                bounds = np.concatenate([[0], np.cumsum(batch["lengths"][k].values.to_numpy())])
                yield from found(WaveletMatrix(int(bounds[-1]), planes, before), batch["doc_ids"][k].values, bounds, batch["start"][k].as_py())

    return index.select("start", "doc_ids", "lengths", "planes", "ones_before").mapInArrow(read, schema)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Every document of an index: doc_id, start (tokens of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """

    def documents(matrix: WaveletMatrix, doc_ids: pa.Array, bounds: np.ndarray, start: int) -> Iterator[pa.RecordBatch]:
        values = matrix.values().astype("<u4")
        for first in range(0, len(doc_ids), 4096):
            last = min(first + 4096, len(doc_ids))
            some, places = values[bounds[first] : bounds[last]], 4 * (bounds[first : last + 1] - bounds[first])
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(places), pa.py_buffer(some)])
            yield pa.record_batch(
                [doc_ids[first:last], pa.array(start + bounds[first:last]), pa.array(np.diff(bounds[first : last + 1])), ids.cast(pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"],
            )

    return _from_shards(index, documents, "doc_id long, start long, n_tokens long, ids binary")


def token_counts(index: DataFrame, token_ids: Sequence[int]) -> DataFrame:
    """How often each document holds each of ``token_ids``: doc_id, start, token_id, n; without zeros."""

    def counted(matrix: WaveletMatrix, doc_ids: pa.Array, bounds: np.ndarray, start: int) -> Iterator[pa.RecordBatch]:
        for token_id in token_ids:
            n = np.diff(matrix.rank(token_id, bounds))
            held = np.flatnonzero(n)
            columns = [doc_ids.take(pa.array(held)), pa.array(start + bounds[held]), pa.array(np.full(len(held), token_id, np.int64)), pa.array(n[held])]
            yield pa.record_batch(columns, names=["doc_id", "start", "token_id", "n"])

    return _from_shards(index, counted, "doc_id long, start long, token_id long, n long")


def token_places(index: DataFrame, token_ids: Sequence[int], around: int = 0) -> DataFrame:
    """Where each of ``token_ids`` occurs: doc_id, start, token_id, place in its document and the ids nearby.

    ``nearby`` holds the token with up to ``around`` tokens of the same document
    on each side.
    """

    def located(matrix: WaveletMatrix, doc_ids: pa.Array, bounds: np.ndarray, start: int) -> Iterator[pa.RecordBatch]:
        for token_id in token_ids:
            at = matrix.select(token_id)
            of = np.searchsorted(bounds, at, side="right") - 1
            first, last = np.maximum(at - around, bounds[of]), np.minimum(at + around + 1, bounds[of + 1])
            ends = np.concatenate([[0], np.cumsum(last - first)])
            window = matrix.access(np.repeat(first - ends[:-1], last - first) + np.arange(ends[-1]))
            nearby = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(window.astype(np.int64)))
            columns = [doc_ids.take(pa.array(of)), pa.array(start + bounds[of]), pa.array(np.full(len(at), token_id, np.int64)), pa.array(at - bounds[of]), nearby]
            yield pa.record_batch(columns, names=["doc_id", "start", "token_id", "place", "nearby"])

    return _from_shards(index, located, "doc_id long, start long, token_id long, place long, nearby array<long>")
