"""Label cleaning expressions for sheet, theme, metric and headline text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing white space of any kind (spaces, tabs, other Unicode spaces).
_TRAILING_WS = r"(?U)\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rstrip_ws(c) -> Column:
    """Remove trailing white space, tabs included (``rtrim`` only strips spaces)."""
    return F.regexp_replace(col_of(c), _TRAILING_WS, "")


def stage_labels(c) -> Column:
    """Rewrite stage suffixes '(APPLIED)' / '(FUNDED)' as '- APPLIED' / '- FUNDED', then strip the right end."""
    out = F.replace(col_of(c), F.lit("(APPLIED)"), F.lit("- APPLIED"))
    out = F.replace(out, F.lit("(FUNDED)"), F.lit("- FUNDED"))
    return rstrip_ws(out)


def programme_key(c, year_suffix: str = " 2024") -> Column:
    """Sheet name to programme key: drop the year suffix, strip the right end, lower-case, spaces to '_'."""
    out = F.replace(col_of(c), F.lit(year_suffix), F.lit(""))
    out = F.lower(rstrip_ws(out))
    return F.replace(out, F.lit(" "), F.lit("_"))


def theme_slug(c) -> Column:
    """File slug of a theme: spaces and '/' to '_', parentheses removed, '_-_' to '_', right-trimmed, lower-cased."""
    out = F.translate(col_of(c), " /", "__")
    out = F.translate(out, "()", "")
    out = F.replace(out, F.lit("_-_"), F.lit("_"))
    return F.lower(rstrip_ws(out))


def diversity_slug(c) -> Column:
    """Slug of a demographic theme: lower-case, spaces and '/' to '_', trailing '_' removed."""
    out = F.lower(F.translate(col_of(c), " /", "__"))
    return F.regexp_replace(out, "_+$", "")


def sanitize_header(c) -> Column:
    """Commas in metric names become spaces, runs not collapsed (they would break CSV headers)."""
    return F.replace(col_of(c), F.lit(","), F.lit(" "))


def headline_key(c) -> Column:
    """Headline text folded for comparison: outer white space trimmed, inner runs collapsed, lower-cased.

    Empty results become null so that they are ignored like missing headlines.
    """
    out = F.regexp_replace(col_of(c), r"(?U)\s+", " ")
    out = F.lower(F.regexp_replace(out, r"^ | $", ""))
    return F.when(out != "", out)


def trim_ws(c) -> Column:
    """Trim leading and trailing white space of any kind; empty text becomes null."""
    out = F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")
    return F.when(out != "", out)
