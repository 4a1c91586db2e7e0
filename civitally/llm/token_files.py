"""Token-id files: whole documents encoded, packed into 64-bit words and written in id order.

Ids are packed by the Simple-8b scheme: the top 4 bits of a word select how many
equally wide values share its other 60 bits, so short runs of large ids and long
runs of small ones both pack well.  A value that needs more than 60 bits becomes
an escape: the word holds its place in the block's list of plain values.

A data set is a folder of Parquet files whose rows are blocks.  A block holds
whole documents: their ids, where each begins (``offsets``), the packed
``words`` and the ``escapes``.  Blocks decode on their own with a few numpy
operations per selector, and ``first`` places them within their ``shard``.
Shards are in document order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.llm.words import slices, texts_bytes, words

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])  # values per word, by selector
WIDTHS = 60 // COUNTS
ESCAPE = 15
_BITS = np.ceil(np.log2(np.arange(1 << 16) + 1)).astype(np.uint8)
BLOCK_SCHEMA = "shard int, block int, first long, n_ids long, doc_ids array<long>, offsets array<long>, words binary, escapes binary"
KNOWN_PIECES = 1_000_000  # pieces of text whose ids a worker remembers
BLOCK_BYTES = 1_000_000  # text in one block; a longer text has a block to itself


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned integers into (words, escapes)."""
    values = values.astype(np.uint64)
    n = len(values)
    large = values >> np.uint64(60) > 0
    bits = np.zeros(n, np.uint8)
    for part in range(4):  # bits needed, from a table for each 16 of them
        more = (values >> np.uint64(16 * part)) & np.uint64(0xFFFF)
        if part and not more.any():
            continue
        bits = np.where(more > 0, _BITS[more] + np.uint8(16 * part), bits)
    choice = np.full(n, len(COUNTS) - 1, np.uint8)  # the fullest selector that fits from each place on
    highest, covered = np.where(large, np.uint8(61), bits), 1
    for selector in reversed(range(len(COUNTS))):
        count = int(COUNTS[selector])
        while covered < count:  # highest[i] = largest need among the `covered` values from i on
            step = min(covered, count - covered)
            highest = np.maximum(highest[: len(highest) - step], highest[step:]) if len(highest) > step else highest[:0]
            covered += step
        choice[: len(highest)][highest <= WIDTHS[selector]] = selector
    choice[large] = ESCAPE
    step = np.where(large, 1, COUNTS[np.minimum(choice, len(COUNTS) - 1)]).tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts] if n else choice
    packed = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        own = np.flatnonzero(selectors == selector)
        for i in range(count):
            packed[own] |= values[starts[own] + i] << np.uint64(i * width)
    escaped = np.flatnonzero(selectors == ESCAPE)
    packed[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return packed, values[large]


def unpack(packed: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values that ``pack`` was given."""
    selectors = (packed >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [0, 1])[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(counts.sum(), np.uint64)
    for selector, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist())):
        own = np.flatnonzero(selectors == selector)
        for i in range(count):
            out[starts[own] + i] = (packed[own] >> np.uint64(i * width)) & np.uint64(2**width - 1)
    escaped = selectors == ESCAPE
    out[starts[escaped]] = escapes[(packed[escaped] & np.uint64(2**60 - 1)).astype(np.int64)]
    return out


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces already seen.

    For tokenizers that lower the case, drop white space and split words from
    punctuation: the ids of a text are then those of its pieces, cut at white
    space and where a full stop or comma follows a letter.  Pieces are told
    apart by a 64-bit hash, so each distinct one is encoded once.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [x.content.lower().encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes, and where their counts stand
        self.ids, self.first, self.count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece in turn, and how many it has."""
        marked = bool(self.ends_word.any())
        # lowering U+0130 adds an accent, which cuts its word into several
        single = [marked and p.isalpha() and (p.isascii() or max(p) < "\u0250" and "\u0130" not in p) for p in pieces]
        at = np.flatnonzero(single)
        joined = self.tokenizer.encode_batch_fast([" ".join([pieces[i] for i in at])], add_special_tokens=False)[0].ids
        joined = np.array(joined, np.uint32)
        last = np.flatnonzero(self.ends_word[joined])  # plain words end with an id of their own kind
        rest = np.flatnonzero(~np.array(single, bool))
        others = [x.ids for x in self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)]
        counts = np.zeros(len(pieces), np.int64)
        counts[at] = np.diff(np.append(-1, last))
        counts[rest] = [len(x) for x in others]
        ids, owner = np.zeros(counts.sum(), np.uint32), np.repeat(np.array(single, bool), counts)
        ids[owner] = joined
        ids[~owner] = [i for x in others for i in x]
        return ids, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        data, _ = texts_bytes(texts)
        cased = np.isin(data, np.array([0xCC, 0xCD], np.uint8)).any()  # accents on their own could join a lowered letter
        if not cased:
            lowered = data.tobytes().lower()
            cased = any(x in lowered for x in self.added)  # added tokens stand for themselves in their own case only
        cut = words(texts, b" \n", lower=not cased, punctuation=b".,")
        if not len(cut.hash):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        pieces, at, which = np.unique(cut.hash, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        spot = np.searchsorted(self.known, pieces)
        new = np.ones(len(pieces), bool)
        inside = spot < len(self.known)
        new[inside] = self.known[spot[inside]] != pieces[inside]
        if new.any():
            whole = data.tobytes()
            text = [whole[a:b].decode() for a, b in zip(cut.start[at[new]].tolist(), cut.end[at[new]].tolist())]
            ids, counts = self._encode_new(text if cased else [t.lower() if t.isascii() else t for t in text])
            self.first = np.append(self.first, len(self.ids) + np.cumsum(counts) - counts)
            self.place = np.insert(self.place, spot[new], np.arange(len(self.count), len(self.count) + len(counts)))
            self.known = np.insert(self.known, spot[new], pieces[new])
            self.count, self.ids = np.append(self.count, counts), np.append(self.ids, ids)
            spot = np.searchsorted(self.known, pieces)
        codes = self.place[spot][which]
        counts = self.count[codes]
        ends = np.cumsum(counts)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[codes] - (ends - counts), counts)]
        return ids, np.diff(np.append(0, ends)[cut.first])


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _encode(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block, first = _encoder(path), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                ids, counts = encoder.encode(part.column("text"))
                ends = np.cumsum(counts + 1)
                stream = np.full(ends[-1], end_id, np.uint32)
                inside = np.ones(len(stream), bool)
                inside[ends - 1] = False
                stream[inside] = ids
                packed, escapes = pack(stream)
                row = {"shard": shard, "block": block, "first": first, "n_ids": len(stream), "doc_ids": part.column("id").to_pylist(),
                       "offsets": np.append(0, ends), "words": packed.tobytes(), "escapes": escapes.tobytes()}
                yield pa.RecordBatch.from_pylist([row], BLOCKS)
                block, first = block + 1, first + len(stream)

    return encode


BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("offsets", pa.list_(pa.int64())), ("words", pa.binary()), ("escapes", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text with the tokenizer file ``tokenizer`` and write the ids to the folder ``path``.

    ``end_id`` follows each document.  Documents are ordered by id, rows without
    an id first; rows that share an id are ordered by a hash of their text.  A
    null text is empty.  The tokenizer must drop white space.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    ordered.select("id", "text").mapInArrow(_encode(tokenizer, end_id), BLOCK_SCHEMA).write.parquet(path)


def _decoder(with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["escapes"], np.uint64)).astype("<u4")
                at, n = np.array(row["offsets"]), len(row["doc_ids"])
                data = memoryview(ids.tobytes())
                texts = [data[4 * a : 4 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                columns = {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "shard": pa.array(np.full(n, row["shard"], np.int32)),
                    "at": pa.array(row["first"] + at[:-1]), "n_tokens": pa.array(np.diff(at)), "ids_crc32": pa.array([zlib.crc32(x) for x in texts], pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(texts, pa.binary())} if with_ids else {}))

    return decode


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a folder of token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over its
    ids as little-endian 32-bit integers, which ``with_ids`` adds as ``ids``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row per file
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    fields = "doc_id long, shard int, at long, n_tokens long, ids_crc32 long"
    decoded = blocks.mapInArrow(_decoder(with_ids), fields + (", ids binary" if with_ids else ""))
    return decoded.join(before, "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)

