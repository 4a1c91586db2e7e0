"""Near-duplicate documents: MinHash signatures joined by Hamming distance.

A document is the set of its distinct five-word shingles.  Two documents are
linked when their sets reach a Jaccard similarity of 0.75, and linked documents
form components.

1. Every set gets a signature of 64 positions of 16 bits (MinHash).  Documents
   with the same set are represented by one of them.
2. A multi-index finds all pairs of signatures that differ in at most 31
   positions: the signature is cut into 16 chunks of 4 positions, so one chunk
   has at most one wrong position (pigeonhole), and leaving out each position of
   a chunk in turn gives 4 keys per chunk of which one must agree.  At a
   similarity of exactly 0.75 fewer than 2 pairs in 100,000 differ in more
   positions; above it, fewer still.
3. Candidates are confirmed on their full shingle sets, in two passes.  The
   first compares each document with the smallest id it shares a key with, if
   their signatures are close enough.  This is linear in the documents and
   already joins most copies.  The second
   compares whatever is still apart in such a neighbourhood, in blocks of
   bounded size.  Pairs that are already in one component are never compared,
   and only links leave a task, so a large group of copies is not expanded into
   its pairs, yet no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.buckets import bucket, may_hold, table_of
from civitally.llm.store import written
from civitally.llm.words import Words, mix, slices, words
from civitally.operators.graph import connected_components

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
POSITIONS, CHUNK = 64, 4
MAX_DISTANCE = 2 * (POSITIONS // CHUNK) - 1  # one wrong position allowed in each chunk
BLOCK = 512  # documents on either side of one comparison task

_SEEDS = mix(np.arange(2 * POSITIONS, dtype=np.uint64), seed=5).astype(np.uint32)


def shingle_sets(cut: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's hashes begin.

    A text with fewer than ``n`` words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    counts = np.diff(cut.first)
    full = cut.room() >= n
    values, text = cut.sequences(n)[full], cut.text_of_word()[full]
    for length in range(1, n):
        short = np.flatnonzero(counts == length)
        values = np.append(values, cut.sequences(length, seed=length)[cut.first[short]])
        text = np.append(text, short)
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signature of each set: a row of 16-bit positions (zeros for an empty set)."""
    out = np.zeros((len(first) - 1, POSITIONS), np.uint16)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        x, begins = (values >> np.uint64(32)).astype(np.uint32), first[filled]
        for k in range(POSITIONS):
            y = x * (_SEEDS[2 * k] | np.uint32(1)) + _SEEDS[2 * k + 1]
            y ^= y >> np.uint32(15)
            y *= np.uint32(0x2C1B3C6D)
            out[filled, k] = np.minimum.reduceat(y, begins) & np.uint32(0xFFFF)
    return out


def _binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column of byte strings from one array of values and the value offsets of each row."""
    offsets = (np.asarray(offsets) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, first = shingle_sets(words(part.column("text"), lower=True))
            filled = np.flatnonzero(np.diff(first))
            sums = np.zeros((2, part.num_rows), np.uint64)
            if len(filled):
                for i in (0, 1):
                    sums[i, filled] = np.add.reduceat(mix(values, seed=21 + i), first[filled])
            marks = signatures(values, first)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(first)), *map(pa.array, sums.view(np.int64)),
                 _binaries(marks.ravel(), np.arange(part.num_rows + 1) * POSITIONS)],
                ["id", "n_shingles", "set_1", "set_2", "signature"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        marks = _matrix(batch.column("signature")).astype(np.uint64)
        for chunk in range(0, POSITIONS, CHUNK):
            for left_out in range(CHUNK):
                at = [chunk + i for i in range(CHUNK) if i != left_out]
                key = np.full(len(marks), chunk + left_out, np.uint64)
                for i, position in enumerate(at):
                    key |= marks[:, position] << np.uint64(16 * (i + 1))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("id")], ["key", "id"])


def _full_sets(wanted: Broadcast):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch.column("id"), 0).to_numpy()
            for part in slices(batch.filter(pa.array(may_hold(wanted, bucket(ids)))), "text"):
                values, first = shingle_sets(words(part.column("text"), lower=True))
                marks = signatures(values, first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), _binaries(marks.ravel(), np.arange(part.num_rows + 1) * POSITIONS), _binaries(values, first)],
                    ["id", "signature", "shingles"])

    return sets


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures differ in few enough positions."""
    for batch in batches:
        if batch.num_rows:
            apart = np.count_nonzero(_matrix(batch.column("signature")) != _matrix(batch.column("hub_signature")), axis=1)
            yield batch.select(["hub", "id"]).filter(pa.array(apart <= MAX_DISTANCE))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, POSITIONS)


def _links(table: pa.Table) -> pa.Table:
    """Links between the ``left`` and the other documents of one comparison block.

    Candidates are tried by growing signature distance, and only while their
    components are still apart.
    """
    ids = table["id"].to_numpy()
    marks = _matrix(table["signature"])
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    is_left = table["left"].to_numpy(zero_copy_only=False)
    names, component = np.unique(table["component"].to_numpy(), return_inverse=True)
    parent = list(range(len(names)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    right = np.flatnonzero(~is_left)
    found = []
    for a in np.flatnonzero(is_left):
        distance = np.count_nonzero(marks[right] != marks[a], axis=1)
        near = (distance <= MAX_DISTANCE) & (component[right] != component[a])
        near &= 100 * np.minimum(sizes[right], sizes[a]) >= SIMILARITY_PERCENT * np.maximum(sizes[right], sizes[a])
        found.append(np.stack((distance[near], np.full(near.sum(), a), right[near])))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), int)
    links = []
    for _, a, b in pairs[:, np.argsort(pairs[0], kind="stable")].T.tolist():
        x, y = root(component[a]), root(component[b])
        if x != y:
            small, large = (a, b) if sizes[a] <= sizes[b] else (b, a)
            at = np.searchsorted(sets[large], sets[small])
            both = np.count_nonzero(sets[large][np.minimum(at, sizes[large] - 1)] == sets[small])
            if 100 * both >= SIMILARITY_PERCENT * (sizes[a] + sizes[b] - both):
                parent[y] = x
                links.append((ids[a], ids[b]))
    src, dst = zip(*links) if links else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def _compare(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (src, dst) inside neighbourhoods ``members(hub, id, component, left)``.

    Documents marked ``left`` meet every document of their neighbourhood.  Both
    sides are dealt into blocks, so no task holds more than two blocks.
    """
    sizes = members.groupBy("hub").agg(
        F.ceil(F.count_if("left") / BLOCK).alias("rows"), F.ceil(F.count("*") / BLOCK).alias("columns"))
    dealt = members.join(sizes, "hub")

    def side(df: DataFrame, left: bool, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(own))
        other_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        df = df.select("hub", "id", "component", block.alias("own"), other_blocks.alias("other"))
        at = ("own", "other") if left else ("other", "own")
        return df.select("hub", "id", "component", F.lit(left).alias("left"), F.col(at[0]).alias("i"), F.col(at[1]).alias("j"))

    tasks = side(dealt.where("left"), True, "rows", "columns").unionByName(side(dealt, False, "columns", "rows"))
    return tasks.join(sets, "id").groupBy("hub", "i", "j").applyInArrow(_links, "src long, dst long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that can be reached over links, ``kept``
    marks the document that has it.  Words are split at white space, with A-Z
    in lower case.  A null, empty or blank text has no shingles and is linked
    with nothing.  Rows that repeat an id are one document with several texts.
    A row without an id is in no component and kept.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = written(
        texts.mapInArrow(_describe, "id long, n_shingles long, set_1 long, set_2 long, signature binary"), "near-dedup")
    same = described.where("id is not null and n_shingles > 0").groupBy("set_1", "set_2").agg(F.min("id").alias("representative"))
    placed = described.drop("signature").join(same, ["set_1", "set_2"], "left")

    signed = described.join(same.select(F.col("representative").alias("id")).distinct(), "id", "left_semi").where("n_shingles > 0")
    keys = signed.select("id", "signature").mapInArrow(_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    near = written(keys.join(shared, "key").select("hub", "id").distinct(), "near-dedup")
    wanted = table_of(near.select("id"))
    sets = written(texts.mapInArrow(_full_sets(wanted), "id long, signature binary, shingles binary"), "near-dedup")

    marks = sets.select("id", "signature")
    paired = near.where("id != hub").join(marks, "id").join(marks.toDF("hub", "hub_signature"), "hub")
    close = written(paired.mapInArrow(_close, "hub long, id long"), "near-dedup")
    hubs = close.select("hub", F.col("hub").alias("id")).distinct()
    to_hub = close.unionByName(hubs).select("hub", "id", F.col("id").alias("component"), (F.col("id") == F.col("hub")).alias("left"))
    links = written(_compare(to_hub, sets), "near-dedup")
    vertices = near.select("id").distinct()
    component = connected_components(vertices, links)

    known = near.join(component, "id")
    main = known.groupBy("hub", "component").count().groupBy("hub").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("parts"), F.sum("count").alias("size"))
    apart = known.join(main.where("parts > 1 and size > 2"), "hub").select(
        "hub", "id", "component", (F.col("component") != F.col("main")).alias("left"))
    more = written(_compare(apart, sets), "near-dedup")
    # an id whose rows hold several texts joins the components of all of them
    texts_of = placed.where("representative is not null").groupBy("id").agg(
        F.min("representative").alias("src"), F.max("representative").alias("last")).where("src < last")
    same_id = placed.join(texts_of, "id").where("src < representative").select("src", F.col("representative").alias("dst"))
    component = connected_components(vertices, links.unionByName(more).unionByName(same_id))

    reached = placed.join(component.withColumnRenamed("id", "representative"), "representative", "left")
    smallest = F.coalesce("component", "representative", "id")
    return reached.select(
        F.col("id").alias("doc_id"), "n_shingles", smallest.alias("component_id"),
        F.coalesce(F.col("id") == smallest, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the document with the smallest id.

    Of rows that repeat an id, one stays.  Rows without an id stay.
    """
    kept = near_duplicates(docs, id_col, text_col).where("kept and doc_id is not null").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).unionByName(docs.where(F.col(id_col).isNull()))
