"""Splitting one CSV line into its fields, on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted text with doubled quotes inside.  Possessive repeats keep the
# matcher from recursing, so a quoted text may be as long as a line.
_QUOTED = r'"((?:[^"]++|"")*+)"'
# One field, preceded by the comma that opens it.  A comma separates fields when
# an even number of quotes stands before it, so a field is made of characters
# other than commas and of texts between two quotes, wherever they stand in it; a
# last quote without a partner takes the rest of the line.  The line is read with
# a leading comma added, so every match is non-empty and empty fields are kept.
_FIELD = r',((?:[^",]++|"[^"]*+")*+(?:"[^"]*+)?+)'


def strip_carriage_return(line: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, r"\r\z", "")


def split_csv_line(line: Column | str) -> Column:
    """Array of the line's fields with CSV quoting removed.

    Commas behind an odd number of double quotes do not split; a quoted field loses its outer
    quotes and doubled quotes become one.  Text after the closing quote is kept,
    and so is unquoted text, spaces included.  The array length is the line's
    field count.
    """
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = F.regexp_extract(f, f"^{_QUOTED}", 1)
        after = F.regexp_replace(f, f"^{_QUOTED}", "")
        return F.when(f.rlike(f"^{_QUOTED}"), F.concat(F.regexp_replace(quoted, '""', '"'), after)).otherwise(f)

    return F.transform(raw, unquote)
