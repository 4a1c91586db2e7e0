"""Benchmark passages in training texts, found with an FM-index per training shard.

Test items are cut into phrases of 13 words.  Each task indexes its shard of the
training texts as a sequence of word numbers: a suffix array gives the
Burrows-Wheeler transform, kept in a wavelet matrix that answers rank queries
for all phrases at once.  Backward search narrows every phrase to its range of
suffixes; sampled suffix positions turn the ranges into places, and overlapping
places are merged into removal spans.

Stretches that cannot hold a phrase, because some pair of neighbouring words
occurs in none, are left out of the index; no match is lost by that.  The test
set is searched for in blocks of bounded size, one after the other, so no task
holds more than one.  Training texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.store import written
from civitally.llm.words import NOT_ALPHANUMERIC, slices, words

PHRASE_WORDS = 13
SHARD_BYTES = 4_000_000
TEST_SET_BLOCK_BYTES = 16_000_000
SAMPLE_RATE = 8


@dataclass
class Phrases:
    """Distinct phrases as rows of word numbers (0 pads short ones) and the items each stands in."""

    vocabulary: np.ndarray  # sorted word hashes; word number = place + 1
    rows: np.ndarray
    lengths: np.ndarray
    pairs: np.ndarray  # sorted numbers of neighbouring words
    item_first: np.ndarray
    items: np.ndarray
    names: list[str]


def phrases_of(names: list[str], texts: list[str | None], size: int = PHRASE_WORDS) -> Phrases:
    cut = words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
    vocabulary, number = np.unique(cut.hash, return_inverse=True)
    counts, text = np.diff(cut.first), cut.text_of_word()
    starts = np.flatnonzero((cut.room() >= size) | ((counts < size)[text] & (np.arange(len(number)) == cut.first[text])))
    place = starts[:, None] + np.arange(size)
    inside = place < cut.first[text[starts] + 1][:, None]
    rows = np.where(inside, np.append(number + 1, 0)[np.minimum(place, len(number))], 0)
    found, which = np.unique(rows, axis=0, return_inverse=True)
    owners = np.unique(np.stack((which.ravel(), text[starts]), 1), axis=0)
    after = found[:, 1:]
    pairs = np.unique((found[:, :-1] * (len(vocabulary) + 1) + after)[after > 0])
    return Phrases(vocabulary, found, (found > 0).sum(1), pairs, np.searchsorted(owners[:, 0], np.arange(len(found) + 1)), owners[:, 1], names)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order, by doubling the compared length."""
    _, rank = np.unique(text, return_inverse=True)
    size = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-size] = rank[size:] + 1
        both = rank.astype(np.int64) * (len(text) + 1) + after
        order = np.argsort(both, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(both[order]) != 0)))
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        size *= 2


class WaveletMatrix:
    """How often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            one = (symbols >> bit) & 1
            zeros = np.concatenate(([0], np.cumsum(1 - one)))
            self.levels.append((bit, zeros))
            symbols = np.concatenate((symbols[one == 0], symbols[one == 1]))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start, place = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (start, place))
        return place - start


class FmIndex:
    """Full-text index of a sequence of symbols; symbol 0 separates stretches and is never searched."""

    def __init__(self, text: np.ndarray, largest: int, sample_rate: int = SAMPLE_RATE) -> None:
        breaks = text == 0
        unique = text + breaks.sum()
        unique[breaks] = np.arange(breaks.sum())  # separators differ, so comparisons end at them
        order = suffix_array(unique)
        self.last = text[order - 1]  # the text ends with a separator, which precedes its first symbol
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.ranks = WaveletMatrix(self.last, largest)
        # kept: every sample_rate-th position, and those after a separator, where a walk back must stop
        self.sampled = (order % sample_rate == 0) | (self.last == 0)
        self.position = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def search(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each row, by adding its symbols from the last to the first."""
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.last))
        for back in range(rows.shape[1] if len(rows) else 0):
            on = np.flatnonzero((lengths > back) & (low < high))
            symbol = rows[on, lengths[on] - 1 - back]
            low[on] = self.before[symbol] + self.ranks.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.ranks.rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix: step back to a sampled one and add the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(on := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[on]]
            rows[on] = self.before[symbol] + self.ranks.rank(symbol, rows[on])
            steps[on] += 1
        return self.position[self.sample_at[rows]] + steps


def _stretches(number: np.ndarray, text: np.ndarray, phrases: Phrases) -> np.ndarray:
    """Places of the words that can belong to a phrase."""
    shortest = int(phrases.lengths.min())
    fits = number > 0
    if shortest > 1:
        pair = number[:-1] * (len(phrases.vocabulary) + 1) + number[1:]
        good = fits[:-1] & fits[1:] & (text[:-1] == text[1:])
        good[good] = np.isin(pair[good], phrases.pairs)
        need = shortest - 1
        runs = np.concatenate(([0], np.cumsum(good)))
        starts = np.flatnonzero(runs[need:] - runs[:-need] == need) if len(runs) > need else np.zeros(0, np.int64)
        edges = np.zeros(len(number) + 1, np.int64)
        edges[starts] += 1
        edges[starts + shortest] -= 1
        fits = np.cumsum(edges)[:-1] > 0
    return np.flatnonzero(fits)


def find_phrases(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and text, first word and phrase of every occurrence in a shard."""
    cut = words(texts, NOT_ALPHANUMERIC, lower=True)
    counts, none = np.diff(cut.first), np.zeros(0, np.int64)
    if not len(phrases.rows) or not len(cut.hash):
        return counts, none, none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, cut.hash), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[at] == cut.hash, at + 1, 0)
    text = cut.text_of_word()
    place = _stretches(number, text, phrases)
    if not len(place):
        return counts, none, none, none
    apart = np.flatnonzero((np.diff(place) != 1) | (np.diff(text[place]) != 0)) + 1
    indexed = np.append(np.insert(number[place], apart, 0), 0)
    origin = np.append(np.insert(place, apart, -1), -1)
    index = FmIndex(indexed, len(phrases.vocabulary))
    low, high = index.search(phrases.rows, phrases.lengths)
    found = np.repeat(np.arange(len(low)), high - low)
    ends = np.cumsum(high - low)
    first = origin[index.locate(np.arange(len(found)) + np.repeat(low - (ends - (high - low)), high - low))]
    return counts, text[first], first - cut.first[text[first]], found


SPANS = "array<struct<first:long,end:long>>"


def _finder(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                counts, text, first, phrase = find_phrases(part.column("text"), phrases)
                order = np.lexsort((first, text))
                text, first, phrase = text[order], first[order], phrase[order]
                own = np.searchsorted(text, np.arange(part.num_rows + 1))
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for i in np.unique(text).tolist():
                    at = slice(own[i], own[i + 1])
                    spans[i] = _merge([(s["first"], s["end"]) for s in spans[i]] + list(zip(first[at].tolist(), (first[at] + phrases.lengths[phrase[at]]).tolist())))
                    named = {phrases.names[x] for p in np.unique(phrase[at]) for x in phrases.items[phrases.item_first[p] : phrases.item_first[p + 1]]}
                    items[i] = sorted(named.union(items[i]))
                columns = {"n_words": pa.array(counts), "spans": pa.array(spans, part.schema.field("spans").type), "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([columns.get(c, part.column(c)) for c in part.schema.names], part.schema.names)

    return find


def _merge(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[dict[str, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


def _test_set_blocks(test_set: DataFrame, limit: int) -> Iterator[Phrases]:
    """The test set's phrases, in blocks of at most ``limit`` bytes of text (or one item)."""
    names, texts, size = [], [], 0
    for row in test_set.where("text is not null and name is not null").toLocalIterator():
        if names and size + len(row["text"]) > limit:
            yield phrases_of(names, texts)
            names, texts, size = [], [], 0
        names.append(row["name"])
        texts.append(row["text"])
        size += len(row["text"])
    if names:
        yield phrases_of(names, texts)


def mark_contaminated(
    docs: DataFrame,
    test_set: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    with_row: bool = False,
    block_bytes: int = TEST_SET_BLOCK_BYTES,
) -> DataFrame:
    """One row per document: ``doc_id, n_words, spans, items, n_hit, contaminated`` and, if ``with_row``, the whole input row as ``row``.

    Words are runs of a-z, 0-9 and characters beyond ASCII, with A-Z in lower
    case.  A phrase is 13 consecutive words of an item, or all of a shorter one.
    ``spans`` are the merged word ranges of all occurrences, ``items`` the ids
    (as text, sorted) they come from.  A document is contaminated when one word
    in twenty or more is covered.  Null texts have no words, and items without
    words or id are passed over.  Every row stands alone, whatever its id.

    Each block of ``block_bytes`` of the test set takes one pass; between passes
    the documents are written with what was found so far.
    """
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if with_row else []
    found = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *row, F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    items = test_set.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).cast("string").alias("text"))
    blocks = 0
    for phrases in _test_set_blocks(items, block_bytes):
        if blocks:
            found = written(found, "decontaminate")
        found, blocks = found.mapInArrow(_finder(phrases), found.schema), blocks + 1
    if not blocks:
        found = found.mapInArrow(_finder(phrases_of([], [])), found.schema)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.withColumn("n_hit", hit).select(
        "doc_id", "n_words", "spans", "items", "n_hit", ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"),
        *["row"] * with_row)
