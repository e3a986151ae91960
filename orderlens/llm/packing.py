"""Packing of tokenized documents into sequences of a fixed length.

Documents are cut only where they have more tokens than a sequence, and the
pieces packed by best fit.  A local search then takes the
emptiest sequences apart: it moves pieces into fuller ones, or exchanges one or
two pieces there for a longer one, as long as that increases the sum of squared
fills, until sequences are empty and can go.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.encoding import text_encoder
from orderlens.llm.memory import return_unused

CAPACITY = 4096
END_ID = 1
PACKED_TOGETHER = 40_000  # pieces that one task packs at a time
_ROWS_OUT = 1024  # pieces in one Arrow batch; each has up to CAPACITY ids
_PATIENCE = 25  # sequences in a row that could not be emptied before the search ends


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut what is longer than ``capacity``.

    Returns (doc_id, piece, start, length, ids): the piece's number from 0, the
    ids of its document before it, its length and its ids as little-endian
    unsigned 32-bit numbers.  A null or empty text is one piece with the end id.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, end_id)
        for batch in batches:
            for first, ids, bounds in encoder.encode(batch["text"]):
                pieces = -(-np.diff(bounds) // capacity)
                doc = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                places = np.append(bounds[doc] + piece * capacity, bounds[-1])
                length = np.diff(places)
                for at in range(0, len(doc), _ROWS_OUT):
                    to = min(at + _ROWS_OUT, len(doc))
                    some = pa.py_buffer(ids[places[at] : places[to]].astype("<u4"))
                    parts = pa.BinaryArray.from_buffers(pa.binary(), to - at, [None, pa.py_buffer((4 * (places[at : to + 1] - places[at])).astype(np.int32)), some])
                    columns = [batch["doc_id"].take(pa.array(first + doc[at:to])), pa.array(piece[at:to].astype(np.int32)), pa.array(piece[at:to] * capacity), pa.array(length[at:to]), parts]
                    yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
        return_unused()  # once a task, as it takes time

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def _best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def _exchangeable(items: list[int], lengths: np.ndarray) -> list[int]:
    """Two pieces of each length: others would only repeat what these can be exchanged for."""
    seen = Counter()
    kept = []
    for item in items:
        seen[int(lengths[item])] += 1
        if seen[int(lengths[item])] <= 2:
            kept.append(item)
    return kept


def _swap_search(lengths: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty the least filled bins by moves and exchanges that increase the sum of squared fills."""
    fill = np.array([lengths[items].sum() for items in bins], np.int64)
    least, failed = -(-int(fill.sum()) // capacity), 0
    for donor in np.argsort(fill, kind="stable").tolist():
        if failed >= _PATIENCE or int((fill > 0).sum()) <= least:
            break
        # What a fuller bin could give: nothing, one piece or two.
        open_bins = np.flatnonzero((fill < capacity) & (fill > 0) & (np.arange(len(bins)) != donor))
        offers = [(b, given) for b in open_bins.tolist() for k in (0, 1, 2) for given in combinations(_exchangeable(bins[b], lengths), k)]
        if not offers:
            break
        at = np.array([b for b, _ in offers])
        size = np.array([sum(int(lengths[i]) for i in given) for _, given in offers])
        usable = np.ones(len(offers), bool)
        moved = True
        while bins[donor] and moved:
            moved = False
            for item in sorted(bins[donor], key=lambda i: -lengths[i]):
                length = int(lengths[item])
                gain = length - size
                good = usable & (gain > 0) & (gain <= capacity - fill[at]) & (fill[at] + gain > fill[donor])
                if not good.any():
                    continue
                best = int(np.argmax(np.where(good, gain, -1)))
                other, given = offers[best]
                bins[other] = [i for i in bins[other] if i not in given] + [item]
                bins[donor] = [i for i in bins[donor] if i != item] + list(given)
                fill[other] += gain[best]
                fill[donor] -= gain[best]
                usable &= at != other  # its offers no longer hold
                moved = True
                break
        failed = 0 if not bins[donor] else failed + 1
    return [items for items in bins if items]


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; no bin holds more than ``capacity``."""
    of, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, items in enumerate(_swap_search(lengths, _best_fit(lengths, capacity), capacity)):
        of[items] = number
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return of, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, together: int = PACKED_TOGETHER) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length and any other columns).

    Pieces are dealt at random into groups of about ``together``, each packed by
    one task, which costs at most about one part-filled sequence a group.  Offsets
    leave no gaps.  ``pieces`` is read twice, so pass a stored table.
    """
    groups = max(1, -(-pieces.count() // together))
    columns = pieces.columns

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        of, offset = pack(table["length"].to_numpy(), capacity)
        group = table["_group"][0].as_py()
        return table.select(columns).append_column("sequence_id", pa.array(of * groups + group)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(packed, schema)
