"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (general category Zs): what silver trims from text.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Every character Python's str.isspace() accepts: what sanitize_text strips.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
    + SPACE_SEPARATORS
    + "\u2028\u2029"
)


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing space separators; tabs and line breaks stay."""
    return F.btrim(c, F.lit(SPACE_SEPARATORS))


def blank_to_null(c: Column) -> Column:
    """Trim space separators and turn an empty result into NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True for '' or text made only of space separators; NULL for NULL."""
    return strip_spaces(c) == F.lit("")


def sanitize_text(c: Column, max_len: int = 1000) -> Column:
    """Strip all surrounding white space, then keep the first max_len code points.

    NULL stays NULL and '' stays ''; inner white space is kept.
    """
    if max_len < 0:
        raise ValueError("max_len must be non-negative")
    return F.substring(F.btrim(c, F.lit(WHITESPACE)), 1, max_len)
