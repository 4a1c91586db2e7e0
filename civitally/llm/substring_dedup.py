"""Repeated passages, found by counting windows of 35 words, whole blocks of them where possible.

Texts are cut into content-defined blocks: neighbouring windows that share the
same smallest 16-word hash form one block, so equal passages are cut at the same
places wherever they stand.  Blocks are spread over the cluster by that hash.

1. For each hash, count its blocks and see whether all of them read the same.
2. Blocks that read the same everywhere are repeated as a whole.
3. Where they differ, a repeat can begin or end inside the block.  Only there
   single windows are counted by hash, which finds the exact word.

Counts are combined before each shuffle, so a passage in a third of all texts is
no heavier than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.store import written
from civitally.llm.words import Words, mix, sliding_min, slices, words

WINDOW_WORDS = 35
ANCHOR_WORDS = 16


def _blocks(cut: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of windows: smallest hash, hash of all that is read, first window, number of windows."""
    starts = np.flatnonzero(cut.room() >= WINDOW_WORDS)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    anchor = sliding_min(cut.sequences(ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(starts)))
    place = (np.arange(len(starts)) - np.repeat(at, count)).astype(np.uint64)
    read = np.add.reduceat(mix(cut.sequences(WINDOW_WORDS)[starts] + place), at) + count.astype(np.uint64)
    return anchor[new], read, starts[new], count


def _self_repeating(cut: Words, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Blocks in which some window occurs twice, as in a text that goes round in circles."""
    block = np.repeat(np.arange(len(first)), count)
    own = cut.sequences(WINDOW_WORDS)[_ranges(first, count)] ^ mix(block, seed=4)
    ordered = np.sort(own)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.unique(block[np.isin(own, again)]) if len(again) else again.astype(np.int64)


def _text_keys(cut: Words) -> np.ndarray:
    """A hash of each text's word sequence; equal texts have equal keys."""
    place = np.arange(len(cut.hash)) - np.repeat(cut.first[:-1], np.diff(cut.first))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(cut.hash + mix(place)))))
    return mix(sums[cut.first[1:]] - sums[cut.first[:-1]] + np.diff(cut.first).astype(np.uint64)).view(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            cut = words(part.column("text"))
            anchor, read, first, count = _blocks(cut)
            key = _text_keys(cut)[np.searchsorted(cut.first, first, side="right") - 1]
            again = _self_repeating(cut, first, count)  # counted as two different readings, so that their windows are looked up
            rows = (np.append(anchor, anchor[again]), np.append(read, ~read[again]), np.append(key, key[again]))
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in rows], ["anchor", "read", "key"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(_text_keys(words(part.column("text"))))], [*part.schema.names, "key"])


def _members(values: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its text."""
    lists = lists.cast(pa.list_(pa.int64()))
    known = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    if not len(known) or not len(values):
        return np.zeros(len(values), bool)
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists])
    salt = mix(np.arange(len(lists), dtype=np.uint64), seed=3)
    return np.isin(values ^ salt[text], known ^ np.repeat(salt, sizes))


def _boundary_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            cut = words(part.column("text"))
            anchor, _, first, count = _blocks(cut)
            text = np.searchsorted(cut.first, first, side="right") - 1
            asked = _members(anchor, text, part.column("mixed"))
            at = _ranges(first[asked], count[asked])
            key = part.column("key").to_numpy()[np.repeat(text[asked], count[asked])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cut.sequences(WINDOW_WORDS)[at].view(np.int64)), pa.array(cut.sequences(WINDOW_WORDS, seed=9)[at].view(np.int64)),
                 pa.array(key)], ["window", "check", "key"])


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for each range in turn."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - count), count)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            cut = words(part.column("text"))
            anchor, _, first, count = _blocks(cut)
            text = np.searchsorted(cut.first, first, side="right") - 1
            whole = _members(anchor, text, part.column("same"))
            asked = _members(anchor, text, part.column("mixed"))
            at = _ranges(first[asked], count[asked])
            hit = _members(cut.sequences(WINDOW_WORDS)[at], np.repeat(text[asked], count[asked]), part.column("windows"))
            edges = np.zeros(len(cut.hash) + 1, np.int64)  # repeats as +1 and -1 at their ends
            np.add.at(edges, first[whole], 1)
            np.add.at(edges, first[whole] + count[whole] + WINDOW_WORDS - 1, -1)
            np.add.at(edges, at[hit], 1)
            np.add.at(edges, at[hit] + WINDOW_WORDS, -1)
            removed = np.cumsum(edges)[:-1] > 0
            totals = np.concatenate(([0], np.cumsum(removed)))[cut.first]
            data, texts = cut.data.tobytes(), []
            for i in range(part.num_rows):
                own = slice(cut.first[i], cut.first[i + 1])
                keep = ~removed[own]
                texts.append(b" ".join([data[a:b] for a, b in zip(cut.start[own][keep].tolist(), cut.end[own][keep].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(cut.first)), pa.array(np.diff(totals)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _kept(batches):
        sums = [hashlib.sha256(x.as_buffer()).hexdigest() for x in part.column("kept")]
        yield part.set_column(3, "kept", pa.array(sums))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``.

    A word goes when some 35 consecutive words around it also start anywhere
    else, in another text or in the same one; every occurrence goes, the first
    one too.  Windows are judged on the texts as given.  ``kept`` holds the
    other words joined by single spaces, or with ``digest`` their SHA-256 in
    hexadecimal.  A null text has no words; shorter texts than a window stay
    whole.  Repeated rows count as separate texts, whatever their ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    blocks = texts.select("text").mapInArrow(_index, "anchor long, read long, key long")
    known = blocks.groupBy("anchor").agg(F.count("*").alias("n"), F.min("read").alias("low"), F.max("read").alias("high")).where("n > 1")
    found = blocks.select("anchor", "key").join(known.select("anchor", (F.col("low") == F.col("high")).alias("same")), "anchor")
    factors = written(found.groupBy("key").agg(
        F.collect_set(F.when(F.col("same"), F.col("anchor"))).alias("same"),
        F.collect_set(F.when(~F.col("same"), F.col("anchor"))).alias("mixed")), "substring-dedup")

    keyed = texts.mapInArrow(_keyed, f"id {id_type}, text string, key long")
    asked = keyed.select("text", "key").join(factors.where(F.size("mixed") > 0).select("key", "mixed"), "key")
    windows = written(asked.select("text", "key", "mixed").mapInArrow(_boundary_windows, "window long, check long, key long"), "substring-dedup")
    repeated = windows.groupBy("window", "check").count().where("count > 1").drop("count")
    ends = windows.join(repeated, ["window", "check"]).groupBy("key").agg(F.collect_set("window").alias("windows"))
    parsed = keyed.join(factors.join(ends, "key", "left"), "key", "left").select("id", "text", "same", "mixed", "windows")
    return parsed.mapInArrow(_digest if digest else _kept, f"id {id_type}, n_words long, n_removed long, kept string").withColumnRenamed("id", "doc_id")
