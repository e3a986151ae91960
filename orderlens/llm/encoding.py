"""Token ids of whole columns of texts, each distinct stretch of text encoded once.

A text is cut where the tokenizers used here always start a new piece whatever
stands around: before a single space between two visible characters, and between
an ASCII letter or digit and a mark that follows it.  The ids of a text are
those of its stretches one after another, so the tokenizer only sees each
distinct stretch, and numpy puts the ids of all texts together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderlens.llm.words import text_buffers

SLICE_BYTES = 1 << 20  # text encoded at once, unless one text is longer
KNOWN_STRETCHES = 1_500_000  # remembered by a worker process, in about 60 MB; encoded again once forgotten
_SLICES_TOGETHER = 20  # known stretches are looked up once for so many slices, as each time takes a pass over all that are known
_ENCODED_TOGETHER = 5_000  # the tokenizer's own results take much room

_SPACE = 0x20
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_TWO_BYTES = np.zeros(256, bool)  # first bytes of two-byte characters; none of these is white space
_TWO_BYTES[0xC3:0xE0] = True
_ALPHANUMERIC = np.array([bytes([b]).isalnum() for b in range(256)])
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?")] = True


def _cuts(text: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the stretches of consecutive rows start, in the rows' bytes."""
    visible, two = _VISIBLE[text], _TWO_BYTES[text]
    before, after = np.zeros(len(text), bool), np.zeros(len(text), bool)
    before[1:] = visible[:-1]
    before[2:] |= two[:-2]
    after[:-1] = visible[1:] | two[1:]
    cut = (text == _SPACE) & before & after
    cut[1:] |= _MARK[text[1:]] & _ALPHANUMERIC[text[:-1]]
    cut[rows[:-1][rows[:-1] < rows[1:]]] = True
    return np.flatnonzero(cut)


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s : s + n]`` for every start ``s`` and length ``n``, one after another."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - ends + lengths, lengths)
    at += np.arange(len(at))
    return values[at]


class TextEncoder:
    """Encodes Arrow string columns with one tokenizer file, ending every text with ``end_id``.

    Strings of the tokenizer's special tokens within a text count as those
    tokens, as the tokenizer itself reads them; with ``special_as_text`` they
    are ordinary text.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = special_as_text
        self._end = np.array([end_id], np.uint32)
        self._forget()

    def _forget(self) -> None:
        """Start anew: number 0 is the end of a text, and known stretches count from 1."""
        self._known = pa.array([], pa.string())
        self._ids, self._bounds = self._end, np.array([0, 1])

    def _numbers_of(self, stretches: pa.StringArray) -> np.ndarray:
        if len(self._known) > KNOWN_STRETCHES:
            self._forget()
        # The known are looked up among the given, which are fewer: their hash table is all the room that this takes.
        place = pc.index_in(self._known, value_set=stretches)
        numbers = np.full(len(stretches), -1)
        numbers[place.drop_null().to_numpy()] = np.flatnonzero(place.is_valid())
        new = stretches.filter(pa.array(numbers < 0))
        numbers[numbers < 0] = np.arange(len(self._known), len(self._known) + len(new))
        ids, lengths = [self._ids], [np.zeros(0, np.int64)]
        for first in range(0, len(new), _ENCODED_TOGETHER):
            some = self._tokenizer.encode_batch_fast(new[first : first + _ENCODED_TOGETHER].to_pylist(), add_special_tokens=False)
            of_each = [encoding.ids for encoding in some]
            ids.append(np.fromiter(chain.from_iterable(of_each), np.uint32))
            lengths.append(np.fromiter(map(len, of_each), np.int64, len(of_each)))
        self._known = pa.concat_arrays([self._known, new])
        self._ids = np.concatenate(ids)
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(lengths))])
        return numbers + 1

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids, bounds): row ``first + i`` has ``ids[bounds[i]:bounds[i + 1]]``.

        A null or empty text has the end id only.
        """
        for slices in batched(self._slices(texts), _SLICES_TOGETHER):
            distinct = pa.chunked_array([stretches for *_, stretches in slices]).dictionary_encode().combine_chunks()
            numbers, indices = self._numbers_of(distinct.dictionary), distinct.indices.to_numpy()
            at = 0
            for first, ends, stretches in slices:
                yield first, *self._put_together(numbers[indices[at : at + len(stretches)]], ends)
                at += len(stretches)
        pa.default_memory_pool().release_unused()  # the worker process lives on after the task

    @staticmethod
    def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.StringArray]]:
        """Runs of rows: the first row, how many stretches each row and all before it have, and the stretches."""
        data, offsets = text_buffers(texts)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            rows, text = offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
            starts = _cuts(text, rows) if len(text) else np.zeros(0, np.int64)
            places = np.append(starts, len(text)).astype(np.int32)
            stretches = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(text)))
            yield first, np.searchsorted(starts, rows[1:]), stretches
            first = last

    def _put_together(self, numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a run of rows and where each row's start."""
        numbers = np.insert(numbers, ends, 0)
        places = self._bounds[numbers]
        lengths = self._bounds[numbers + 1] - places
        after = np.concatenate([[0], np.cumsum(lengths)])
        return gathered(self._ids, places, lengths), after[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


@cache
def text_encoder(path: str, end_id: int, special_as_text: bool = False) -> TextEncoder:
    """The worker process's own encoder, which later tasks go on using."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return TextEncoder(path, end_id, special_as_text)
