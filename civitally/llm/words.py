"""Words and word sequences of whole Arrow text columns, hashed with numpy.

Texts stay UTF-8 bytes.  A word is a maximal run of bytes outside a set of ASCII
separators, so multi-byte characters are never cut.  Each word gets a 64-bit
hash, and every run of ``n`` consecutive words inside a text gets the hash of
its word sequence from running sums, whatever ``n`` is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2_000_000

_ODD_1, _ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(32)
    x *= _ODD_2
    x ^= x >> np.uint64(29)
    x *= _ODD_1
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(10, int(size).bit_length()))


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), seed=11)


@dataclass
class Words:
    """The words of several texts: byte ranges, hashes, and where each text's words begin.

    ``first`` has one entry more than there are texts; ``lower`` folds A-Z before hashing.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from it on."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.hash))

    def sequences(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from each word on; meaningful only where ``room() >= n``."""
        return sequence_hashes(self.hash, n, seed)


def sequence_hashes(words: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``n`` values from each position on (0 where fewer are left)."""
    out = np.zeros(len(words), np.uint64)
    if len(words) < n:
        return out
    values = mix(words, seed + 101)
    width = len(words) - n + 1
    total, base = np.zeros(width, np.uint64), 0xC2B2AE3D27D4EB4F
    if n <= 8:
        for i, power in enumerate(powers(base, n)[:n]):
            total += values[i : i + width] * power
    else:  # doubling: the sum of 2m values is that of m values and the shifted next m
        done, part, size, offset = values, None, 1, 0
        while True:
            if n & size:
                piece = done[offset : offset + width] * powers(base, offset + 1)[offset]
                part = piece if part is None else part + piece
                offset += size
            if size * 2 > n:
                break
            done = done[: len(done) - size] + done[size:] * powers(base, size + 1)[size]
            size *= 2
        total = part
    out[:width] = mix(total, seed)
    return out


def texts_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each text's offset in them; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False, punctuation: bytes = b"") -> Words:
    """Cut every text of a column into words; a ``punctuation`` byte after a-z or A-Z begins a word of its own."""
    data, offsets = texts_bytes(texts)
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    apart = apart[fold]  # separators are judged after folding
    inside = ~apart[data]
    begins, ends = inside.copy(), np.zeros(len(data), bool)
    begins[1:] &= ~inside[:-1]
    ends[:-1] = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a text's first byte begins a word, its last one ends one
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    if punctuation and len(data):
        letter = (data[:-1] | 0x20) - np.uint8(97) < 26
        split = np.flatnonzero(letter & np.isin(data[1:], np.frombuffer(punctuation, np.uint8))) + 1
        begins[split] = ends[split - 1] = True
    if len(data):
        ends[-1] = inside[-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.zeros(0, np.uint64)
    if len(start):
        length = end - start
        kept = np.flatnonzero(inside)
        firsts = np.concatenate(([0], np.cumsum(length)[:-1]))
        place = np.arange(len(kept)) - np.repeat(firsts, length)
        terms = _BYTE_VALUES[fold][data[kept]] * powers(0x100000001B3, int(length.max()))[place]
        hashes = mix(np.add.reduceat(terms, firsts) + length.astype(np.uint64))
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of ``column`` (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on, for positions with that many left."""
    size, out = 1, values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out
