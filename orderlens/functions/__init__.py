"""Column expressions: each function takes and returns a ``Column``.

They are built only from ``pyspark.sql.functions``, so they run inside
whole-stage code generation on the executors.
"""

from orderlens.functions.text import (
    is_missing,
    null_if_missing,
    strip_outer,
    clean_text,
    normalize_email,
    email_is_valid,
    region_or_unknown,
)
from orderlens.functions.dates import parse_date, year_month
from orderlens.functions.numbers import parse_amount, AMOUNT_PATTERN
from orderlens.functions.status import normalize_status
from orderlens.functions.csv_fields import split_csv_line, strip_carriage_return

__all__ = [
    "is_missing",
    "null_if_missing",
    "strip_outer",
    "clean_text",
    "normalize_email",
    "email_is_valid",
    "region_or_unknown",
    "parse_date",
    "year_month",
    "parse_amount",
    "AMOUNT_PATTERN",
    "normalize_status",
    "split_csv_line",
    "strip_carriage_return",
]
