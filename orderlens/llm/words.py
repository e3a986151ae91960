"""Words of whole columns of texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return).  The functions take Arrow string
columns, so Spark's ``mapInArrow`` hands over its buffers without making Python
strings, and work through them in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # text handled at once; keeps the temporary arrays in the processor's cache
SLICE_ROWS = 1 << 10

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.default_rng(20210607).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODE = _BYTE_CODE.copy()
_FOLDED_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z count as a-z
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Powers:
    """Powers of the hash's base and its inverse, extended when a longer text comes."""

    up = _powers(_BASE, SLICE_BYTES)
    down = _powers(_BASE_INVERSE, SLICE_BYTES)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up[:n], cls.down[:n]
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Words(NamedTuple):
    """Words of consecutive rows: row ``first + i`` owns ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray  # the rows' bytes, and where each word starts and ends in them
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), offsets


def row_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most SLICE_ROWS rows and, unless one row is longer, SLICE_BYTES bytes."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, rows)
        yield first, last
        first = last


def hashed_words(texts: pa.Array, fold_case: bool = False) -> Iterator[Words]:
    """Hash every word of every row, slice by slice; ``fold_case`` reads A-Z as a-z."""
    data, offsets = text_buffers(texts)
    code = _FOLDED_CODE if fold_case else _BYTE_CODE
    for first, last in row_slices(offsets):
        begin, rows = offsets[first], offsets[first : last + 1] - offsets[first]
        text = data[begin : offsets[last]]
        if not len(text):
            none = np.zeros(0, np.int64)
            yield Words(first, none.astype(np.uint64), np.zeros(last - first + 1, np.int64), text, none, none)
            continue
        cut = np.zeros(len(text) + 1, dtype=bool)
        cut[rows] = True
        gap = np.ones(len(text) + 2, dtype=bool)
        gap[1:-1] = _IS_SPACE[text]
        starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | cut[:-1]))
        ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | cut[1:])) + 1
        up, down = _Powers.of(len(text))
        total = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(code[text] * up, out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        yield Words(first, hashes, np.searchsorted(starts, rows), text, starts, ends)


def sequences(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` consecutive words of one row.

    Returns the hashes and the position of each run's first word in ``words.hashes``.
    """
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    up, down = _Powers.of(len(words.hashes))
    np.cumsum(words.hashes * up, out=total[1:])
    inside = np.zeros(len(words.hashes), dtype=bool)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        inside[begin : max(begin, end - n + 1)] = True
    at = np.flatnonzero(inside)
    return mix((total[at + n] - total[at]) * down[at]), at


def count_words(texts: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    data, offsets = text_buffers(texts)
    counts = np.zeros(len(texts), np.int64)
    for first, last in row_slices(offsets):
        rows, text = offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        if len(text):
            inside = ~_IS_SPACE[text]
            starts = inside.copy()
            starts[1:] &= ~inside[:-1]
            begins = rows[:-1][rows[:-1] < rows[1:]]
            starts[begins] = inside[begins]
            total = np.concatenate([[0], np.cumsum(starts)])
            counts[first:last] = total[rows[1:]] - total[rows[:-1]]
    return pa.array(counts)
