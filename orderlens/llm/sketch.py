"""Fixed-size sketches of a column of 64-bit hashes, merged across partitions.

``repeated_cells`` is a count-min sketch reduced to what a prefilter asks:
every hash adds one to a cell, counters stop at two, and a hash whose cell
stays below two is certain to occur once.  Collisions only overestimate, so a
filter on the sketch never loses a repeated hash.  The sketch's size is a
parameter and does not follow the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_BITS = 27  # 2**27 cells: 16 MB once merged
_BLOCK_BITS = 16
_FLUSH = 1 << 22  # hashes gathered before a partition emits its share of the sketch
_PART = pa.schema([("block", pa.int32()), ("cells", pa.binary())])


def _emit(held: list[np.ndarray]) -> pa.RecordBatch:
    """One row per block of cells touched: the cells' places in it, a repeated cell twice.  Empties ``held``."""
    cells = np.concatenate(held)
    held.clear()
    cells.sort()
    again = np.zeros(len(cells), dtype=bool)
    again[2:] = cells[2:] == cells[:-2]
    cells = cells[~again]  # counters stop at two
    block = (cells >> np.uint32(_BLOCK_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    places = (cells & np.uint32((1 << _BLOCK_BITS) - 1)).astype(np.uint16)
    return pa.record_batch(
        [pa.array(block[starts]), pa.array([p.tobytes() for p in np.split(places, starts[1:])], pa.binary())],
        schema=_PART,
    )


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the shares of each block and keep one bit per cell: reached two."""
    counters: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch["block"].to_pylist(), batch["cells"].to_pylist()):
            held = counters.setdefault(block, np.zeros(1 << _BLOCK_BITS, np.uint8))
            places = np.frombuffer(cells, np.uint16)
            twice = places[1:][places[1:] == places[:-1]]
            held[places] += 1
            held[twice] = 2
            np.minimum(held, 2, out=held)
    for block, held in counters.items():
        yield pa.record_batch([pa.array([block], pa.int32()), pa.array([np.packbits(held > 1).tobytes()])], schema=_PART)


def repeated_cells(
    df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], cell_bits: int = CELL_BITS
) -> Broadcast:
    """Sketch the hashes that ``hashes_of`` takes from ``df``'s batches; broadcast the cells that reach two.

    Test hashes against the result with :func:`maybe_repeated`.
    """

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append((hashes >> np.uint64(64 - cell_bits)).astype(np.uint32))
                n += len(hashes)
                if n >= _FLUSH:
                    yield _emit(held)
                    n = 0
        if n:
            yield _emit(held)

    merged = df.mapInArrow(share, "block int, cells binary").repartition("block").mapInArrow(_merge, "block int, cells binary")
    bits = np.zeros((1 << (cell_bits - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), np.uint8)
    for row in merged.collect():  # at most 2**cell_bits bits in all
        bits[row.block] = np.frombuffer(row.cells, np.uint8)
    return df.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def maybe_repeated(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where a hash may occur more than once; False is certain."""
    cells = hashes >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)


MEMBER_BITS = 24  # of the largest filter, which takes 2 MB
_BITS_A_KEY = 16


def _members(places: DataFrame) -> tuple[Column, int]:
    """A filter of the bits, counted from 1, that a table's one column holds: 64-bit words, and the number of bits.

    Bits whose places differ by a multiple of that number are one, so few keys have a short filter.
    """
    parts = places.toDF("place").groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    held = np.zeros(((1 << MEMBER_BITS) // 32768, 4096), np.uint8)
    for row in parts.collect():  # at most 512 rows
        held[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    words = held.reshape(-1).view(np.int64)
    keys = int(np.bitwise_count(words.view(np.uint64)).sum())
    while len(words) > 64 and len(words) * 32 >= keys * _BITS_A_KEY:
        words = words[: len(words) // 2] | words[len(words) // 2 :]
    table = pa.table({"words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(words))})
    return places.sparkSession.createDataFrame(table).scalar(), len(words) * 64


def may_occur(keys: list[Column], wanted: DataFrame) -> Column:
    """False where ``keys`` are certainly no row of ``wanted``, which has the same types; never null.

    Spark tests the filter itself, so no task needs a second Python process for it.
    """

    def place(columns: list[Column], bits: int) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(bits))

    words, bits = _members(wanted.select(place([F.col(name) for name in wanted.columns], 1 << MEMBER_BITS) + 1))
    at = place(keys, bits)
    return F.coalesce(F.getbit(F.get(words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(63).cast("int")) == 1, F.lit(False))


def maybe_among(df: DataFrame, wanted: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` may also occur in ``wanted``.

    None of those that do is lost and few others stay, so a join that follows
    shuffles little else.  The columns must have the same types in both.
    """
    return df.where(may_occur([df[name] for name in columns], wanted.select(*columns)))
