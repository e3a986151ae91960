"""Text cleaning expressions: missing tokens, stripping, emails, regions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.config import MISSING_TEXT_TOKENS, MISSING_TOKENS, UNKNOWN_REGION

# Characters stripped from the ends of text: the Unicode white space
# characters (tab, line feed, vertical tab, form feed, carriage return, space,
# next line, no-break space, ogham space mark, en quad .. hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space) plus the information separators U+001C..U+001F, the set
# Python's str.strip removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the value is null, empty or exactly one of ``tokens``."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens)) | (c == F.lit(""))


def null_if_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The value itself, or null when it is missing (see :func:`is_missing`)."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def strip_outer(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str, tokens: Iterable[str] = MISSING_TEXT_TOKENS) -> Column:
    """Missing tokens to null, then strip; text empty after stripping is null."""
    stripped = strip_outer(null_if_missing(c, tokens))
    return F.when(stripped != F.lit(""), stripped)


def normalize_email(c: Column | str, tokens: Iterable[str] = MISSING_TEXT_TOKENS) -> Column:
    """Lower-cased, stripped address; null when empty or then a missing token.

    Tokens are compared in lower case too, so the case of the input does not
    matter and normalising twice changes nothing.
    """
    return null_if_missing(strip_outer(F.lower(_col(c))), sorted({t.lower() for t in tokens}))


def email_is_valid(email: Column | str) -> Column:
    """True when the address contains both '@' and '.', anywhere; never null."""
    e = _col(email)
    return F.coalesce(e.contains("@") & e.contains("."), F.lit(False))


def region_or_unknown(
    c: Column | str,
    tokens: Iterable[str] = MISSING_TEXT_TOKENS,
    unknown: str = UNKNOWN_REGION,
) -> Column:
    """Stripped region, or ``unknown`` when it is missing before or after stripping."""
    stripped = strip_outer(null_if_missing(c, tokens))
    return F.coalesce(null_if_missing(stripped, tokens), F.lit(unknown))
