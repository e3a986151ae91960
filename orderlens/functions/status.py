"""Order status vocabulary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import STATUS_SPELLINGS
from orderlens.functions.text import strip_outer


def normalize_status(
    c: Column | str, spellings: Mapping[str, Sequence[str]] = STATUS_SPELLINGS
) -> Column:
    """Strip, lower-case and map a free-text status to its canonical name.

    Unknown text, null and missing tokens give null; the row is kept.
    """
    key = F.lower(strip_outer(c))
    out = None
    for status, words in spellings.items():
        cond = key.isin(list(words))
        out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
    return out
