"""Near duplicates by SimHash, joined with covering locality-sensitive hashing.

A text's fingerprint has 64 bits.  A bit is set when more than half of the
text's three-word shingles have it set in their XXH64 hash.  Texts are linked
when their fingerprints differ in at most two bits.

1. Equal fingerprints are one vertex from here on, so exact copies cost nothing.
2. Seven masks cover the radius: each bit position has a non-zero vector of
   three bits, and mask ``v`` keeps the positions whose vector has an odd product
   with ``v``.  For any two positions some ``v`` is orthogonal to both vectors, so
   that mask leaves both out, and every pair within the radius agrees under it.
   Fingerprints that agree with no other one under any mask are done.
3. The others are confirmed without comparing pairs.  Two fingerprints differ in
   at most two bits exactly when they share a neighbour (or one is the other's),
   so each names itself and its neighbours in the positions that its agreeing
   masks leave out.  All that name one value are within the radius of each other,
   and they are 65 at most, however many agree under a mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civitally.llm.store import written
from civitally.operators.graph import connected_components

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
TEXT_BLOCK = 1 << 20  # bytes of a text that are cut into words at once

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def covering_masks(radius: int = RADIUS, bits: int = 64) -> list[int]:
    """Masks such that any ``radius`` positions are left out together by one of them."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(bits) if (v & (1 + i % vectors)).bit_count() % 2) for v in range(1, vectors + 1)]


def _shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """Hashes of the shingles of a text, a block of it at a time."""
    at, left, cut = 0, [], False
    while at < len(text):
        space = _SPACE.search(text, at + TEXT_BLOCK)
        end = space.start() if space else len(text)
        found = left + text[at:end].lower().split()
        at, left = end, found[1 - SHINGLE_WORDS :]
        if len(found) >= SHINGLE_WORDS:
            cut = True
            joined = b" ".join(found)
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
            starts = np.concatenate(([0], ends[:-1] + 1))
            spans = zip(starts[: 1 - SHINGLE_WORDS].tolist(), ends[SHINGLE_WORDS - 1 :].tolist())
            yield np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
    if left and not cut:
        yield np.array([xxh64_intdigest(b" ".join(left), SEED)], np.uint64)


def fingerprint(text: str | None) -> int:
    """SimHash of a text; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode()):
        for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
            ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.fromiter((fingerprint(x.as_py()) for x in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))], ["id", "fingerprint"])


def _links(fingerprints: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within the radius."""
    signed = [m - 2**64 if m >= 2**63 else m for m in covering_masks()]
    kept = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept"), F.lit(~m).alias("free"))
        for i, m in enumerate(signed)]))
    tables = fingerprints.select("fingerprint", kept.alias("t")).select("fingerprint", "t.*")
    shared = tables.groupBy("table", "kept").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    agreeing = tables.join(shared.select("table", "kept"), ["table", "kept"]).groupBy("fingerprint").agg(F.bit_or("free").alias("free"))
    neighbours = F.expr("""transform(filter(sequence(0, 63), i -> (free & shiftleft(1L, i)) != 0), i -> fingerprint ^ shiftleft(1L, i))""")
    named = agreeing.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), neighbours)).alias("named"))
    together = named.groupBy("named").agg(F.collect_set("fingerprint").alias("group")).where(F.size("group") > 1)
    return together.select(F.array_min("group").alias("src"), F.explode("group").alias("dst")).where("src < dst").distinct()


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest id
    that can be reached over links.  Words are split at white space, with A-Z in
    lower case; a text of one or two words is one shingle.  Null, empty and blank
    texts have fingerprint zero and are linked like any other.  Rows that repeat
    an id are separate texts.  A row without an id joins a component but cannot
    name it, so ``component_id`` is null where no row has one.  Texts are read in
    blocks, so a very long one takes time in proportion and little memory.  Other
    columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = written(texts.mapInArrow(_fingerprints, "id long, fingerprint long"), "simhash")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    links = written(_links(distinct.select("fingerprint")), "simhash")
    component = connected_components(links.select(F.col("src").alias("id")).distinct(), links)
    placed = distinct.join(component.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(lookup, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
