"""Tolerant conversion of amount text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional decimal point (or a point followed by
# digits), optional exponent.  Anything else (thousands separators, currency
# signs, inf, NaN, hexadecimal, type suffixes, padding) is junk.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_amount(c: Column | str) -> Column:
    """The amount as a double, or null when the text is not a plain number.

    Spark's own cast also accepts ``1d``, ``0x1p3`` and ``NaN``; the pattern
    guard keeps those out, so one junk value cannot poison a sum or median.
    Neither can a number too large for a double: it is null, not infinity.
    """
    c = F.col(c) if isinstance(c, str) else c
    number = c.try_cast("double")
    return F.when(c.rlike(AMOUNT_PATTERN) & (F.abs(number) < float("inf")), number)
