"""Money totals that do not depend on row order or partitioning.

Doubles added in different orders differ in the last bits, so a total could
change with the partitioning or between reruns.  Every amount is therefore split
into an exact decimal part and what the decimal cannot hold: nothing for
ordinary prices, everything for absurdly large values, a trace for values with
very many places.  Both parts are always added up, so no value is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,6)"
# Amounts below this go into the decimal part; it has room for 10**14 of them.
EXACT_BELOW = 1e18


def money_parts(c: Column | str) -> Column:
    """Both sums of a double money column, as a struct that running totals can keep."""
    c = F.col(c) if isinstance(c, str) else c
    exact = F.coalesce(F.when(F.abs(c) < EXACT_BELOW, c).try_cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))
    return _parts(exact, c - exact.cast("double"))


def merged_money(parts: str) -> Column:
    """Sum of a column of :func:`money_parts`."""
    return _parts(F.col(f"{parts}.exact"), F.col(f"{parts}.rest"))


def _parts(exact: Column, rest: Column) -> Column:
    return F.struct(
        F.coalesce(F.sum(exact), F.lit(0).cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("exact"),
        F.coalesce(F.sum(rest), F.lit(0.0)).alias("rest"),
    )


def money_value(parts: Column | str) -> Column:
    """The total that :func:`money_parts` stands for, as a double."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    return parts["exact"].cast("double") + parts["rest"]


def money_sum(c: Column | str) -> Column:
    """Sum of a double money column, 0.0 over no values."""
    return money_value(money_parts(c))
