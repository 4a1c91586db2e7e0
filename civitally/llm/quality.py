"""Document quality: gradient-boosted trees over statistics of the text.

Statistics of every whole text come from numpy passes over its bytes and words.
The trees are grown on histograms of a bounded sample of labelled documents and
stored as flat arrays, one entry per node of a complete binary tree, so scoring a
batch takes one vectorised step per tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.llm.store import written
from civitally.llm.words import slices, texts_bytes, words

TRAINING_ROWS = 30_000  # labelled documents used at most; they are picked by a hash of their id
BINS, DEPTH, TREES, RATE, LEAST_ROWS, SHRINK = 64, 5, 120, 0.12, 15, 2.0

BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "blank": b" \t", "line_end": b"\n",
    "stop": b".", "comma": b",;:", "ask": b"!?", "bar": b"|", "symbol": b"#$%&*+<=>@^_~\\/`", "bracket": b"()[]{}", "quote": b"\"'-", "high": bytes(range(128, 256)),
}
STATISTICS = (
    "log_bytes", "log_words", "word_bytes", "word_spread", "longest_word", "one_letter", "distinct_words", "top_word", "repeated_pair",
    "repeated_triple", "lines", "distinct_lines", "line_words", "same_neighbour", *BYTE_GROUPS)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with the numbers named in ``STATISTICS``; a null or empty text has zeros."""
    data, offsets = texts_bytes(texts)
    cut = words(texts, lower=True)
    n_texts, size = len(texts), np.diff(offsets)
    counts, text = np.diff(cut.first), cut.text_of_word()
    per_word, per_byte = np.maximum(counts, 1), np.maximum(size, 1)
    total = lambda values: np.bincount(text, values, n_texts)
    length = (cut.end - cut.start).astype(float)
    mean = total(length) / per_word

    def distinct(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct values per text, and how often the most frequent one occurs."""
        order = np.lexsort((values, owner))
        v, o = values[order], owner[order]
        new = np.ones(len(v), bool)
        new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
        at = np.flatnonzero(new)
        most = np.zeros(n_texts)
        np.maximum.at(most, o[at], np.diff(np.append(at, len(v))))
        return np.bincount(o[at], minlength=n_texts), most

    kinds, top = distinct(cut.hash, text)
    repeated = []
    for n in (2, 3):
        full = cut.room() >= n
        repeated.append(1 - distinct(cut.sequences(n)[full], text[full])[0] / np.maximum(counts - n + 1, 1))
    longest = np.zeros(n_texts)
    np.maximum.at(longest, text, length)
    line = words(texts, b"\n")
    lines = np.diff(line.first)
    same = np.zeros(len(cut.hash), bool)
    same[1:] = (cut.hash[1:] == cut.hash[:-1]) & (text[1:] == text[:-1])
    columns = [
        np.log1p(size), np.log1p(counts), mean, np.sqrt(np.maximum(total(length**2) / per_word - mean**2, 0)), np.log1p(longest), total(length == 1) / per_word,
        kinds / per_word, top / per_word, *repeated, np.log1p(lines), distinct(line.hash, line.text_of_word())[0] / np.maximum(lines, 1),
        counts / np.maximum(lines, 1), total(same) / per_word]
    group = np.zeros(256, np.int64)
    for i, members in enumerate(BYTE_GROUPS.values()):
        group[list(members)] = i + 1
    width = len(BYTE_GROUPS) + 1
    shares = np.bincount(np.repeat(np.arange(n_texts) * width, size) + group[data], minlength=n_texts * width).reshape(-1, width)
    return np.column_stack([*columns, shares[:, 1:] / per_byte[:, None]]).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees, flat: node i has the children 2i+1 (value up to the limit) and 2i+2."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit trees for the logistic loss on histograms of at most ``BINS`` values per statistic."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**DEPTH - 1
    trees = Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if len(np.unique(y)) < 2:
        return trees
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)])  # bin b: up to cut b
    cells = binned + np.arange(width) * BINS
    total, features, limits, leaves = np.full(n, base), [], [], []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        feature, limit, split = np.zeros(inner, np.int64), np.full(inner, np.inf), np.full(inner, BINS)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            s, b, c = (np.bincount(at, w, nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for w in (np.repeat(slope, width), np.repeat(bend, width), None))
            gain = lambda s, b: s**2 / (b + SHRINK)
            value = gain(s, b) + gain(s[..., -1:] - s, b[..., -1:] - b) - gain(s[..., -1:], b[..., -1:])
            value[(c < LEAST_ROWS) | (c[..., -1:] - c < LEAST_ROWS)] = 0
            best = value.reshape(nodes, -1).argmax(1)
            for i in range(nodes):
                f, cut = divmod(int(best[i]), BINS)
                if value[i, f, cut] > 1e-9:
                    feature[first + i], limit[first + i], split[first + i] = f, cuts[f][cut], cut
            node = 2 * node + 1 + (binned[np.arange(n), feature[node]] > split[node])
        place = node - inner
        leaf = RATE * np.bincount(place, slope, inner + 1) / (np.bincount(place, bend, inner + 1) + SHRINK)
        total += leaf[place]
        features.append(feature), limits.append(limit), leaves.append(leaf)
    return Trees(base, np.array(features), np.array(limits), np.array(leaves))


def held_out(doc_id: Column) -> Column:
    """Documents that never lend their label to training."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values = text_statistics(part.column("text"))
            flat = pa.array(values.ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * values.shape[1]), flat)
            yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "statistics"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Learn from up to ``rows`` labelled documents outside the held-out fifth.

    Only their texts are measured, and only the statistics reach the driver.
    Documents without a label, labels without a document and null labels are
    passed over; an id with several texts or labels gives one example, with the
    higher label.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("id")))
    picked = written(known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(rows), "quality")
    id_type = texts.schema["id"].dataType.simpleString()
    chosen = texts.join(F.broadcast(picked.select("id")), "id", "left_semi")  # at most ``rows`` ids are sent
    statistics = chosen.mapInArrow(_measure, f"id {id_type}, statistics array<float>").join(picked, "id")
    found = statistics.groupBy("id").agg(F.max("statistics").alias("statistics"), F.max("label").alias("label")).orderBy("id").toArrow()
    x = np.array(found["statistics"].combine_chunks().flatten()).reshape(-1, len(STATISTICS))
    return grow(x, np.array(found["label"], float))


def _score(trees: Trees):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.append_column("score", pa.array(trees.score(text_statistics(part.column("text")))))

    return score


def score_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3, with_row: bool = False) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted`` and, if ``with_row``, the whole input row as ``row``.

    ``score`` is the probability of label 1, from the text alone; ``predicted``
    is 1 from ``threshold`` on.  Null texts are scored like empty ones.
    """
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if with_row else []
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), *row)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(_score(trees), f"{fields}, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
        *["row"] * with_row)
