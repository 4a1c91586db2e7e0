"""Similarity of free-text labels, as built-in Spark expressions.

Both labels are normalised (lower-case, '&' to 'and', every other character
that is neither a letter nor a digit to a space, runs of spaces collapsed,
ends trimmed).  The score is ``100 * (1 - edit distance / longer length)`` in
characters, taking the better of the plain forms and the forms with their
words sorted; an empty form scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions.text import col_of


def match_form(c) -> Column:
    out = F.replace(F.lower(col_of(c)), F.lit("&"), F.lit("and"))
    out = F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")
    return F.trim(out)


def sorted_form(form) -> Column:
    """The words of a normalised form in code-point order."""
    return F.array_join(F.array_sort(F.split(col_of(form), " ")), " ")


def pair_score(a, b) -> Column:
    """Score of two normalised forms; 0 when both are empty."""
    a, b = col_of(a), col_of(b)
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.levenshtein(a, b) / longest)
    )


def label_score(a_form, a_sorted, b_form, b_sorted) -> Column:
    """Best of the plain and word-sorted scores."""
    return F.greatest(pair_score(a_form, b_form), pair_score(a_sorted, b_sorted))
