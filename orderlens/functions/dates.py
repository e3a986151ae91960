"""Date parsing for the three layouts the extracts use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import DATE_LAYOUTS


def parse_date(c: Column | str, layouts: Sequence[tuple[str, str]] = DATE_LAYOUTS) -> Column:
    """Parse text into a date by the first layout whose pattern fits the whole text.

    The regular expression of a layout guards its datetime pattern: it demands a
    four-digit year and one- or two-digit month and day, and rejects padding
    and trailing times.  ``try_to_date`` then rejects impossible calendar dates
    (``31/02/2024``) with null instead of an error.  There is no year 0.
    """
    c = F.col(c) if isinstance(c, str) else c
    date = F.coalesce(
        *[F.when(c.rlike(regex), F.try_to_date(c, fmt)) for regex, fmt in layouts]
    )
    return F.when(F.year(date) > 0, date)


def year_month(date: Column | str) -> Column:
    """'yyyy-MM' month key of a date; null for a null date."""
    return F.date_format(date, "yyyy-MM")
