"""Document fingerprints by winnowing, as Spark column expressions.

Every run of a few consecutive words gets a hash.  Of each window of neighbouring
hashes the smallest is kept, the rightmost one on ties, together with its
position.  Two texts that share a run of at least ``gram + window - 1`` words
therefore share a kept hash.  Words longer than a few letters' worth count as
several, so texts without spaces have fingerprints too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 3  # words hashed together
WINDOW = 8  # neighbouring hashes of which one is kept
_WORDS = r"[^\x20\x09-\x0D]{1,24}"
_LAST = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The marks of a text, an array of longs in text order.

    A mark holds a hash in its upper half and the position of the run's first
    word, counted down from 2**31 - 1, in its lower half: the smallest mark of a
    window is its rightmost smallest hash.  A text shorter than ``gram`` words
    has one mark for all of them; a null text or one without words has none.
    """

    def marks(words: Column) -> Column:
        def mark(word: Column, i: Column) -> Column:
            run = F.hash(word, *(F.get(words, i + k) for k in range(1, gram)))
            return F.shiftleft(run.cast("long"), 32) + (F.lit(_LAST) - i)

        return F.slice(F.transform(words, mark), F.lit(1), F.greatest(F.size(words) - (gram - 1), F.least(F.size(words), F.lit(1))))

    def smallest(values: Column) -> Column:
        least, width = values, 1
        while width < window:
            step = min(width, window - width)
            least = _let(least, lambda v: F.transform(v, lambda x, i: F.least(x, F.get(v, i + step))))
            width += step
        whole = F.greatest(F.size(values) - (window - 1), F.least(F.size(values), F.lit(1)))
        return F.array_distinct(F.slice(least, F.lit(1), whole))

    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORDS), F.lit(0)), lambda word: F.hash(word))
    return _let(_let(words, marks), smallest)


def mark_hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 32).cast("int")))


def as_text(marks: Column) -> Column:
    """A fingerprint as text: hash and position of each mark, as in ``1a2b3c4d:17``."""
    def one(mark: Column) -> Column:
        return F.concat_ws(":", F.lower(F.hex(F.shiftrightunsigned(mark, 32))), (F.lit(_LAST) - mark.bitwiseAND(F.lit(0xFFFFFFFF))).cast("string"))

    return F.array_join(F.transform(marks, one), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of either fingerprint that both have; 1 for two empty ones.

    Takes the results of :func:`mark_hashes`.
    """
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)
