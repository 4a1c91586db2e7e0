"""Number coercion: text to double, NaN to null, truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions.text import col_of

# A plain signed decimal number: digits with an optional fraction (or a bare
# fraction), and an optional exponent.  'NaN', '1,200', '£300' and '1d' fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def trimmed(c) -> Column:
    """Cell text trimmed of spaces."""
    return F.trim(col_of(c))


def is_plain_number(c) -> Column:
    """True when the text, trimmed of spaces, is a plain signed decimal number; null for null input."""
    return trimmed(c).rlike(PLAIN_NUMBER)


def plain_number(c) -> Column:
    """The number a cell states, or null.

    The regex guard comes first: under ANSI rules ``cast`` raises on junk, and
    ``try_cast`` alone would accept 'NaN' and '1d'.
    """
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL, so that sums, counts and maxima skip it."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def truncate_long(c) -> Column:
    """Truncate toward zero to a bigint (a bare cast truncates)."""
    return col_of(c).cast("long")


def round_half_even_long(c) -> Column:
    """Round half to even to a bigint, as published tables do."""
    return F.bround(col_of(c), 0).cast("long")


def sum0(c) -> Column:
    """Sum that skips nulls and gives 0 for no values."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0))
