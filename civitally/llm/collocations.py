"""Phrases whose words belong together, mined with weighted acyclic automata.

Phrases of two to four words are counted per language inside pieces of text that
punctuation and line ends bound.

1. A table of fixed size says which words and word pairs can be frequent at all:
   it counts hash buckets over all texts, and a bucket's total is never less than
   the count of anything in it.
2. Every task turns its texts into automata.  From each word on, it follows up to
   four words while their pairs can be frequent, sorts these windows, and adds
   them in that order, so each state is made once.  A state stands for the phrase
   that leads to it and carries the number of its occurrences.  The first arc
   reads a pair of words, so that one very common word fills no range alone.
3. Automata are dealt out by ranges of that pair's label, united, and their
   weights summed.  A task holds one range, and ranges grow in number with the
   texts, not in size.
4. Frequent phrases are composed with the automata of their parts: a part at the
   front is a state on the phrase's own path, any other part is looked up where its
   words are counted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civitally.llm.buckets import SLOT_BITS, bucket, may_hold, shared_table
from civitally.llm.store import written
from civitally.llm.words import SLICE_BYTES, Words, mix, slices, words

MOST_WORDS = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
PIECE_ENDS = b".,;:!?\n\v\f\r"

BUFFERED = 2_000_000  # windows or bucket hits that a task gathers before it sorts them
RANGE_ENTRIES = 2_000_000

_PIECE_END = re.compile(r"[.,;:!?\n\v\f\r]")


class PhraseCounts:
    """Weighted acyclic automaton over the words of phrases.

    ``labels[d]`` are the arcs into the states of depth ``d`` in sorted order,
    ``parent[d]`` the states they leave, ``weight[d]`` how often the phrase up to
    there occurs.  Depth 0 reads two words, whose labels are in ``pairs``.
    """

    def __init__(self, pairs: np.ndarray, labels: list[np.ndarray], parent: list[np.ndarray], weight: list[np.ndarray]):
        self.pairs, self.labels, self.parent, self.weight = pairs, labels, parent, weight

    @staticmethod
    def pair_labels(pairs: np.ndarray) -> np.ndarray:
        return mix(mix(pairs[:, 0], seed=7) + pairs[:, 1])

    @classmethod
    def from_windows(cls, windows: np.ndarray) -> PhraseCounts:
        """Build from rows of four words, zeros after the last one; a row counts for every phrase that it begins with."""
        first = cls.pair_labels(windows[:, :2])
        order = np.lexsort((windows[:, 3], windows[:, 2], first))
        keys = (first[order], windows[order, 2], windows[order, 3])
        new, above = np.zeros(len(order), bool), None
        new[:1] = True
        labels, parent, weight = [], [], []
        for depth, key in enumerate(keys):
            new = new.copy()
            new[1:] |= key[1:] != key[:-1]
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(order)))
            real = key[at] > 0 if depth else np.ones(len(at), bool)
            labels.append(key[at[real]])
            parent.append(above[at[real]] if depth else np.zeros(len(at), np.int64))
            weight.append(count[real])
            above = (np.cumsum(real) - 1)[np.cumsum(new) - 1]  # each row's state at this depth
            if not depth:
                pairs = windows[order[at], :2]
        return cls(pairs, labels, parent, weight)

    @classmethod
    def union(cls, parts: list[PhraseCounts], least: int = 1) -> PhraseCounts:
        """One automaton with the summed weights of several; states below ``least`` go (all that follow them are lighter)."""
        place = [np.zeros(1, np.int64)] * len(parts)  # where each part's states are in the union
        pairs, labels, parent, weight = None, [], [], []
        for depth in range(MOST_WORDS - 1):
            above = np.concatenate([at[p.parent[depth]] for at, p in zip(place, parts)])
            label = np.concatenate([p.labels[depth] for p in parts])
            order = np.lexsort((label, above))
            order = order[above[order] >= 0]
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(above[order]) != 0) | (label[order][1:] != label[order][:-1])
            at = np.flatnonzero(new)
            total = np.add.reduceat(np.concatenate([p.weight[depth] for p in parts])[order], at) if len(at) else at
            kept = total >= least
            where = np.full(len(label), -1)
            where[order] = np.where(kept, np.cumsum(kept) - 1, -1)[np.cumsum(new) - 1]
            place = np.split(where, np.cumsum([len(p.labels[depth]) for p in parts])[:-1])
            first = order[at][kept]
            labels.append(label[first])
            parent.append(above[first])
            weight.append(total[kept])
            if not depth:
                pairs = np.concatenate([p.pairs for p in parts])[first]
        return cls(pairs, labels, parent, weight)

    def ranges(self, n: int) -> Iterator[tuple[int, PhraseCounts]]:
        """Cut into at most ``n`` automata by equal ranges of the first label."""
        of = range_of(self.labels[0], n)
        edges = np.append(np.flatnonzero(np.diff(of, prepend=-1)), len(of))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            labels, parent, weight, span, number = [], [], [], (low, high), int(of[low])
            for depth in range(MOST_WORDS - 1):
                if depth:
                    before, span = span[0], tuple(np.searchsorted(self.parent[depth], span))
                own = slice(*span)
                labels.append(self.labels[depth][own])
                parent.append(self.parent[depth][own] - (before if depth else 0))
                weight.append(self.weight[depth][own])
            yield number, PhraseCounts(self.pairs[low:high], labels, parent, weight)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(x) for x in self.labels], np.int64)
        arcs = [np.bincount(p, minlength=len(above)).astype(np.uint32) for p, above in zip(self.parent[1:], self.labels)]
        return b"".join(x.tobytes() for x in (sizes, self.pairs, *self.labels[1:], *arcs, *[w.astype(np.int64) for w in self.weight]))

    @classmethod
    def from_bytes(cls, data: bytes) -> PhraseCounts:
        at = 0

        def take(n: int, kind: type) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        sizes = take(MOST_WORDS - 1, np.int64).tolist()
        pairs = take(2 * sizes[0], np.uint64).reshape(-1, 2)
        labels = [cls.pair_labels(pairs), *[take(n, np.uint64) for n in sizes[1:]]]
        parent = [np.zeros(sizes[0], np.int64), *[np.repeat(np.arange(n), take(n, np.uint32)) for n in sizes[:-1]]]
        return cls(pairs, labels, parent, [take(n, np.int64) for n in sizes])

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the words of its phrases, and the weights on their paths from the first pair on."""
        rows, path = self.pairs, self.weight[0][:, None]
        yield rows, path
        for label, parent, weight in zip(self.labels[1:], self.parent[1:], self.weight[1:]):
            rows, path = np.column_stack((rows[parent], label)), np.column_stack((path[parent], weight))
            yield rows, path


def range_of(labels: np.ndarray, n: int) -> np.ndarray:
    return ((labels >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte strings that hold ``values`` up to each end in turn."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bounded slices of texts; a very long text is cut where a piece ends."""
    for batch in batches:
        for part in slices(batch, "text"):
            if part.num_rows > 1 or (pc.binary_length(part.column("text"))[0].as_py() or 0) <= 2 * SLICE_BYTES:
                yield part
                continue
            text, at = part.column("text")[0].as_py(), 0
            while at < len(text):
                end = _PIECE_END.search(text, at + SLICE_BYTES)
                end = end.end() if end else len(text)
                yield pa.RecordBatch.from_arrays([pa.array([text[at:end]]), part.column("lang")], ["text", "lang"])
                at = end


class _Slice:
    """The words of some texts: labels, languages, and buckets of each word and of the pair that it begins."""

    def __init__(self, part: pa.RecordBatch):
        self.cut: Words = words(part.column("text"), separators=b" \t" + PIECE_ENDS, lower=True)
        self.label = np.maximum(self.cut.hash, np.uint64(1))
        codes = part.column("lang").dictionary_encode()
        self.languages = codes.dictionary.to_pylist()
        text = self.cut.text_of_word()
        self.language = codes.indices.to_numpy()[text]
        salt = np.array([xxh64_intdigest(x) for x in self.languages], np.uint64)[self.language]
        ends = np.cumsum(np.isin(self.cut.data, np.frombuffer(PIECE_ENDS, np.uint8)))
        self.joined = np.zeros(len(text), bool)  # whether the next word is in the same piece
        if len(text):
            self.joined[:-1] = (text[1:] == text[:-1]) & (ends[self.cut.start[1:]] == ends[self.cut.end[:-1] - 1])
        after = np.append(self.label[1:], np.uint64(0))
        self.word_bucket = bucket(self.label ^ salt)
        self.pair_bucket = bucket(PhraseCounts.pair_labels(np.column_stack((self.label, after))) ^ salt)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered, size = [], 0

    def counted() -> pa.RecordBatch:
        buckets, count = np.unique(np.concatenate(gathered), return_counts=True)
        group = buckets >> SLOT_BITS
        ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
        return pa.RecordBatch.from_arrays(
            [pa.array(group[ends - 1].astype(np.int32)), _lists((buckets & (2**SLOT_BITS - 1)).astype(np.uint16), ends),
             _lists(np.minimum(count, 255).astype(np.uint8), ends)], ["group", "slots", "counts"])

    for part in _whole_pieces(batches):
        own = _Slice(part)
        gathered += [own.word_bucket, own.pair_bucket[own.joined]]
        size += len(gathered[-1]) + len(gathered[-2])
        if size > 2 * BUFFERED:
            yield counted()
            gathered, size = [], 0
    if size:
        yield counted()


BITS = pa.schema([("group", pa.int32()), ("bits", pa.binary()), ("entries", pa.int64())])


def _frequent_buckets(least: int):
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bits of the frequent slots in each group of buckets; rows come sorted by group."""
        at, counts, entries = None, None, 0

        def row() -> pa.RecordBatch:
            bits = np.packbits(counts >= least, bitorder="little").tobytes()
            return pa.RecordBatch.from_pylist([{"group": at, "bits": bits, "entries": entries}], BITS)

        for batch in batches:
            for group, slots, more in zip(*(c.to_pylist() for c in batch.columns)):
                if group != at:
                    if at is not None:
                        yield row()
                    at, counts, entries = group, np.zeros(2**SLOT_BITS, np.int64), 0
                slots = np.frombuffer(slots, np.uint16)
                counts[slots] += np.frombuffer(more, np.uint8)
                entries += len(slots)
        if at is not None:
            yield row()

    return total


def _automata(shared, n_ranges: int):
    """Automata of each task's texts by range, frequent words with their counts, and the number of words per language."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, single, total = defaultdict(list), defaultdict(list), defaultdict(int)
        known, names = np.zeros(0, np.uint64), {}

        def rows() -> Iterator[pa.RecordBatch]:
            found = []
            for language, parts in windows.items():
                for number, own in PhraseCounts.from_windows(np.concatenate(parts)).ranges(n_ranges):
                    found.append({"lang": language, "range": number, "automaton": own.to_bytes()})
            for language, n in total.items():
                found.append({"lang": language, "count": n})
            yield pa.RecordBatch.from_pylist(found, SHARD)
            for language, parts in single.items():
                label, count = np.unique(np.concatenate(parts), return_counts=True)
                empty = pa.nulls(len(label), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(label), pa.string()), pa.nulls(len(label), pa.int32()), empty, pa.array(label.view(np.int64)),
                     pa.array([names[x] for x in label.tolist()], pa.string()), pa.array(count)], schema=SHARD)

        size = 0
        for part in _whole_pieces(batches):
            own = _Slice(part)
            often, pair = may_hold(shared, own.word_bucket), own.joined & may_hold(shared, own.pair_bucket)
            label, first = np.unique(own.label[often], return_index=True)
            new = ~np.isin(label, known)
            at = np.flatnonzero(often)[first[new]]
            data = own.cut.data.tobytes()
            for x, a, b in zip(label[new].tolist(), own.cut.start[at].tolist(), own.cut.end[at].tolist()):
                names[x] = data[a:b].lower().decode()
            known = np.union1d(known, label[new])
            start = np.flatnonzero(pair)
            rest = np.concatenate((own.label, np.zeros(MOST_WORDS, np.uint64)))
            more = np.concatenate((pair, np.zeros(MOST_WORDS, bool)))
            third = more[start + 1]
            fourth = third & more[start + 2]
            window = np.column_stack((own.label[start], rest[start + 1], rest[start + 2] * third, rest[start + 3] * fourth))
            for code, language in enumerate(own.languages):
                mine = own.language == code
                total[language] += int(np.count_nonzero(mine))
                windows[language].append(window[mine[start]])
                single[language].append(own.label[often & mine])
            size += len(start) + np.count_nonzero(often) // 2
            if size > BUFFERED:
                yield from rows()
                size = 0
                for gathered in (windows, single, total):
                    gathered.clear()
        if total:
            yield from rows()

    return build


SHARD = pa.schema([("lang", pa.string()), ("range", pa.int32()), ("automaton", pa.binary()), ("label", pa.int64()), ("word", pa.string()), ("count", pa.int64())])


def _united(least: int):
    def unite(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        whole = PhraseCounts.union([PhraseCounts.from_bytes(x.as_py()) for x in table["automaton"]], least)
        phrases, paths = [], []
        for rows, path in whole.phrases():
            phrases += rows.view(np.int64).tolist()
            paths += path.tolist()
        language = pa.array([key[0].as_py()] * len(phrases), pa.string())
        return pa.table({"lang": language, "words": pa.array(phrases, pa.list_(pa.int64())), "path": pa.array(paths, pa.list_(pa.int64()))})

    return unite


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """Each language's best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n``
    all words of the language.  The score is twice the phrase's share of its parts
    in millionths, rounded down.  Phrases need ``least`` occurrences; those that
    mostly occur inside a longer one are left out.  A-Z counts as lower case.  A
    null language is called ``und``, a null text is empty, and repeated rows count
    each time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    hits = texts.mapInArrow(_bucket_counts, "group int, slots binary, counts binary")
    groups = written(hits.repartition("group").sortWithinPartitions("group").mapInArrow(
        _frequent_buckets(least), "group int, bits binary, entries long"), "collocations")
    n_ranges = 1 + (groups.agg(F.sum("entries")).first()[0] or 0) // RANGE_ENTRIES
    shared = shared_table(groups)
    shards = written(texts.mapInArrow(
        _automata(shared, n_ranges), "lang string, range int, automaton binary, label long, word string, count long"), "collocations")

    phrases = written(shards.where("automaton is not null").select("lang", "range", "automaton").groupBy("lang", "range").applyInArrow(
        _united(least), "lang string, words array<long>, path array<long>"), "collocations").withColumn("a", F.element_at("path", -1))
    single = shards.where("label is not null").groupBy("lang", "label").agg(F.sum("count").alias("count"), F.min("word").alias("word")).where(F.col("count") >= least)
    single = written(single, "collocations")
    sizes = shards.where("label is null and automaton is null").groupBy("lang").agg(F.sum("count").alias("n"))

    n_words = F.size("words")
    cuts = phrases.select(
        "lang", "words", "a", "path", F.element_at("words", 1).alias("label"), F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k"),
    ).withColumn("rest", F.slice("words", F.col("k") + 1, n_words - F.col("k")))
    counts = phrases.select("lang", F.col("words").alias("rest"), F.col("a").alias("r")).unionByName(
        single.select("lang", F.array("label").alias("rest"), F.col("count").alias("r")))
    first = single.select("lang", "label", F.col("count").alias("front"))
    looked_up = cuts.join(counts, ["lang", "rest"]).join(first, ["lang", "label"]).withColumn(
        "l", F.when(F.col("k") == 1, F.col("front")).otherwise(F.get("path", F.col("k") - 2)))
    score = F.expr("2000000BD * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = looked_up.withColumn("score", score).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inside = F.flatten(F.transform(
        F.sequence(F.lit(2), n_words - 1),
        lambda m: F.transform(F.sequence(F.lit(1), n_words - m + 1), lambda at: F.slice("words", at, m))))
    longer = phrases.where(n_words > 2).select("lang", F.explode(inside).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    covered = 100 * _exact(F.col("longer")) >= COVERED_PERCENT * _exact(F.col("a"))
    alone = scored.join(longer, ["lang", "words"], "left").where(~F.coalesce(covered, F.lit(False))).select("lang", "words", "a", "cut.*")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    leading = alone.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)  # ties are decided by the phrase below
    spelled = leading.select("*", F.posexplode("words").alias("at", "label")).join(single.select("lang", "label", "word"), ["lang", "label"])
    spelled = spelled.groupBy("lang", "words", "a", "l", "r", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
