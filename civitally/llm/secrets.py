"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Everything is a built-in column expression.  A scan looks at each text on its
own, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
MATCH_BLOCK = 64


@dataclass(frozen=True)
class CharacterClass:
    """Candidates made only of ``alphabet``; ``least_bits`` per character in some window make one a secret."""

    name: str
    alphabet: str
    least_bits: float


DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("entropy_hex", DIGITS + "abcdef", 3.2),
    CharacterClass("entropy_upper_hex", DIGITS + "ABCDEF", 2.9),  # about 1 in 100 random keys of 20 characters stays below
    CharacterClass("entropy_lower", DIGITS + LOWER, 3.4),  # likewise, and for upper case
    CharacterClass("entropy_upper", DIGITS + LOWER.upper(), 3.4),
    CharacterClass("entropy_base64", DIGITS + LOWER + LOWER.upper() + "+/_=-", 3.9),
)
# Long strings that are no secrets: words and paths without a digit, numbers, UUIDs, content digests, placeholders.
ALLOWED = (
    r"^[A-Za-z+/_=-]+$",
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"^sha(1|256|384|512)[-_=]",
    r"(?i)example|placeholder|xxxx|0{8}",
)


# The leftmost non-overlapping matches of a pattern: start, end, match.  Wrapping a value in an array and
# transforming that works it out once, however often the inner loops read it.  A loop copies its state at
# every step, so no loop carries a long list: matches are taken in blocks, and each block's place is summed up first.
MATCHES = """
if({text} rlike {pattern},
  transform(array(transform(array(split({text}, {pattern}, -1)), between ->
    transform(regexp_extract_all({text}, {pattern}, 0), (match, i) -> struct(match, length(between[i]) as gap)))[0]), pieces ->
  transform(array(transform(sequence(0, (size(pieces) - 1) div {block}), b ->
    aggregate(slice(pieces, int(b) * {block} + 1, {block}), 0, (n, piece) -> n + piece.gap + length(piece.match)))), lengths ->
  flatten(transform(lengths, (own, b) ->
    aggregate(
      slice(pieces, b * {block} + 1, {block}),
      struct(aggregate(slice(lengths, 1, b), 0, (n, more) -> n + more) as at, cast(array() as {type}) as found),
      (state, piece) -> struct(
        state.at + piece.gap + length(piece.match) as at,
        array_append(state.found, struct(
          state.at + piece.gap as start, state.at + piece.gap + length(piece.match) as end, piece.match as match)) as found),
      state -> state.found))))[0])[0],
  cast(array() as {type}))"""


def _matches(text: str, pattern: str) -> Column:
    literal = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(MATCHES.format(text=text, pattern=literal, block=MATCH_BLOCK, type="array<struct<start:int,end:int,match:string>>"))


def _spans(matches: str, kind: str, order: int, keep: Callable[[Column], Column]) -> Column:
    """Spans (start, order, end, kind) of the matches in a column for which ``keep(match)`` holds."""
    return F.transform(
        F.filter(matches, lambda m: keep(m["match"])),
        lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def window_entropy(value: Column, alphabet: str, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` consecutive characters.

    One pass keeps a count per character: each step adds the character that
    enters the window, takes off the one that leaves, and corrects the sum of
    ``n log n`` for those two only.  Shorter values give 0.
    """
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    weight = lambda n: F.when(n > 1, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(F.lit(0.0))

    def step(state: Column, place: Column) -> Column:
        enters = F.get(state["codes"], place)
        leaves = F.when(place >= window, F.get(state["codes"], place - window)).otherwise(F.lit(0))
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        change = weight(more + 1) - weight(more) - F.when(leaves > 0, weight(less) - weight(less - 1)).otherwise(F.lit(0.0))
        total = state["total"] + F.when(enters == leaves, F.lit(0.0)).otherwise(change)
        counts = F.transform(state["counts"], lambda n, i: n + (i == enters).cast("int") - (i == leaves).cast("int"))
        bits = F.when(place >= window - 1, F.lit(math.log2(window)) - total / window).otherwise(F.lit(0.0))
        return F.struct(state["codes"].alias("codes"), counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    start = F.struct(codes.alias("codes"), F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, step)["best"]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_spans, spans``.

    A span reads ``kind:start:end`` in characters, end exclusive; spans are
    sorted by start and comma-joined.  ``base_spans`` are pattern matches:
    assignments of 12 or more value characters to a credential's name, access
    keys, and hexadecimal strings.  ``spans`` adds strings of high entropy that
    no ``allowed`` pattern matches.  A null text counts as empty and has no
    spans; a long one takes time in proportion to its length and its matches.  Each row stands alone, whatever its id.
    """
    patterns = {"assignments": ASSIGNMENT, "access_keys": ACCESS_KEY, "hex_strings": HEX, "candidates": CANDIDATE}
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    searched = texts.select("doc_id", *[_matches("text", pattern).alias(name) for name, pattern in patterns.items()])
    always = lambda match: F.lit(True)
    base = [
        _spans("assignments", "assign", 0, lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 12),
        _spans("access_keys", "access", 1, always),
        _spans("hex_strings", "hex", 2, always),
    ]

    def unusual(match: Column) -> Column:
        return ~match.rlike("|".join(f"(?:{p})" for p in allowed)) if allowed else F.lit(True)

    added = []
    for i, kind in enumerate(classes):
        only = f"^[{kind.alphabet}]+$"  # a hyphen stands last in an alphabet, where it means itself
        smaller = [c for j, c in enumerate(classes) if (len(c.alphabet), j) < (len(kind.alphabet), i)]

        def dense(match: Column, kind=kind, only=only, smaller=smaller) -> Column:
            fits = match.rlike(only)
            for c in smaller:  # a string belongs to the smallest class that holds all its characters
                fits &= ~match.rlike(f"^[{c.alphabet}]+$")
            return F.when(fits & unusual(match), window_entropy(match, kind.alphabet) >= kind.least_bits).otherwise(F.lit(False))

        added.append(_spans("candidates", kind.name, 3 + i, dense))
    rows = searched.select("doc_id", *[c.alias(f"s{i}") for i, c in enumerate(base + added)])
    found = [F.col(f"s{i}") for i in range(len(base + added))]
    return rows.select(
        "doc_id", *[F.size(found[i]).cast("long").alias(name) for i, name in enumerate(("n_assign", "n_access", "n_hex"))],
        _listed(F.concat(*found[:3])).alias("base_spans"), _listed(F.concat(*found)).alias("spans"))
