"""List text, as written by Python's ``repr`` of a list of strings, to arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions.text import col_of

# One item of the list: single-quoted, double-quoted, or Python's None.
_ITEM = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|None"""
_LIST_SHAPE = rf"(?s)\A\s*\[\s*(?:(?:{_ITEM})\s*(?:,\s*|(?=\])))*+\]\s*\z"
# An even number of backslashes: what follows is not escaped by them.
_PLAIN = r"(?<!\\)((?:\\\\)*+)"


def _json_string(item: Column) -> Column:
    """A quoted Python string as a JSON string; None as null."""
    text = item.substr(F.lit(2), F.length(item) - 2)
    text = F.regexp_replace(text, _PLAIN + r"\\'", "$1'")
    text = F.regexp_replace(text, _PLAIN + r"\\x([0-9a-f]{2})", r"$1\\u00$2")
    text = F.regexp_replace(text, _PLAIN + '"', r'$1\\"')
    return F.when(item == "None", F.lit("null")).otherwise(F.concat(F.lit('"'), text, F.lit('"')))


def parse_list_text(c) -> Column:
    """Python list literal of quoted strings and None -> array<string>.

    Items keep their text exactly, whatever stands inside the quotes; None items
    become null elements; '[]' gives an empty array; null stays null; any other
    text (a bare name, or a list that does not parse) becomes a one-element
    array holding the text as it is.
    """
    c = col_of(c)
    items = F.transform(F.regexp_extract_all(c, F.lit(_ITEM), F.lit(0)), _json_string)
    parsed = F.from_json(F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")), "array<string>", {"mode": "PERMISSIVE"})
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c.rlike(_LIST_SHAPE), F.coalesce(parsed, F.array(c)))
        .otherwise(F.array(c))
    )


def list_items(c) -> Column:
    """Parsed list without null elements (empty when the text is null)."""
    return F.coalesce(F.filter(parse_list_text(c), lambda x: x.isNotNull()), F.array().cast("array<string>"))
