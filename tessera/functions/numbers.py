"""Safe parsing of years, measures and flags, and exact half-away-from-zero rounding.

Bronze stores every value as text. These expressions read that text the way
silver defines it and never raise on bad input: unreadable text gives NULL
(or false for flags).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import blank_to_null, strip_spaces

# A decimal integer, decimal fraction or exponent numeral, optionally signed.
NUMERAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Flag spellings read as true, in any letter case; any other text reads as false.
TRUE_FLAGS = ("true", "t", "yes", "y", "1")
# Flag spellings that mean false on purpose; text outside both lists is defaulted.
FALSE_FLAGS = ("false", "f", "no", "n", "0")

# Valid year range; years outside it become NULL.
MIN_YEAR = -5000
MAX_YEAR = 2100

_EXACT = "decimal(38,18)"
_WHOLE = "decimal(38,0)"


def parse_year(c: Column) -> Column:
    """Trimmed text as an integer year; fractions and exponents round half away from zero.

    Text that is not a numeral, or a value that does not fit an int, gives NULL.
    """
    t = blank_to_null(c)
    exact = F.round(t.try_cast(_EXACT), 0)
    return F.when(t.rlike(NUMERAL_PATTERN), exact.try_cast("int"))


def year_in_range(year: Column, lo: int = MIN_YEAR, hi: int = MAX_YEAR) -> Column:
    """Keep a year inside [lo, hi], otherwise NULL; the row itself stays."""
    return F.when(year.between(lo, hi), year)


def parse_number(c: Column) -> Column:
    """Trimmed text as a double when it is a plain numeral; NULL otherwise."""
    t = blank_to_null(c)
    return F.when(t.rlike(NUMERAL_PATTERN), t.try_cast("double"))


def parse_measure(c: Column, places: int = 4) -> Column:
    """Non-negative decimal value of the trimmed text, rounded half away from zero.

    Rounding works on the exact decimal value, so 12.34565 gives 12.3457.
    Negative or unreadable values give NULL. Values beyond decimal(38,18)
    fall back to double arithmetic.
    """
    t = blank_to_null(c)
    exact = t.try_cast(_EXACT)
    approx = t.try_cast("double")
    return F.when(
        t.rlike(NUMERAL_PATTERN),
        F.coalesce(
            # the double keeps the sign of values too small for the decimal
            F.when((exact >= 0) & (approx >= 0), F.round(exact, places).cast("double")),
            F.when(exact.isNull() & (approx >= 0), F.round(approx, places)),
        ),
    )


def parse_flag(c: Column) -> Column:
    """True when the trimmed text is a true spelling in any case; otherwise false, never NULL."""
    return F.coalesce(F.lower(strip_spaces(c)).isin(*TRUE_FLAGS), F.lit(False))


def is_flag_literal(c: Column) -> Column:
    """True when the trimmed text is any recognised true or false spelling."""
    return F.lower(strip_spaces(c)).isin(*TRUE_FLAGS, *FALSE_FLAGS)


def div_half_away(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, exactly, as a long.

    num is integral and den a positive integer. The arithmetic stays in
    decimal(38,0), so large sums lose no precision.
    """
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    a = F.abs(n) * 2 + d
    b = d * 2
    magnitude = ((a - a % b) / b).cast("long")
    return F.when(d > 0, F.signum(n).cast("long") * magnitude)


def share_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """part × 100 / whole, rounded half away from zero to `places`, computed exactly."""
    scaled = div_half_away(part.cast(_WHOLE) * (10 ** (places + 2)), whole)
    return (scaled / F.lit(10**places)).cast("double")


def measure_units(c: Column, scale: int = 4) -> Column:
    """A measure already rounded to `scale` places, as an exact integer count of units."""
    return F.round(c * (10**scale)).cast(_WHOLE)


def rounded_mean(units_sum: Column, n: Column, scale: int = 4, places: int = 2) -> Column:
    """Mean of values given as integer units of 10^-scale, rounded half away from zero.

    units_sum is the exact sum of measure_units over the group and n the number
    of non-null values; the result is NULL when n is 0.
    """
    if places > scale:
        raise ValueError("places must not exceed scale")
    den = n.cast(_WHOLE) * (10 ** (scale - places))
    return F.when(n > 0, (div_half_away(units_sum, den) / F.lit(10**places)).cast("double"))
