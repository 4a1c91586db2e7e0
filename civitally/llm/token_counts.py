"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections on their own would cut tokens that cross a boundary and
change the counts.  Here each document is encoded once; every token's character
span follows from its length, and is joined to the sections it overlaps.  A
token that crosses a boundary goes where the ``boundary`` rule says.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.words import slices, texts_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARACTERS = 100_000  # white space from this length on is encoded apart: the pattern matcher's stack overflows at about ten times that
_BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"  # what \s means in SPLIT
_LONG_BLANKS = re.compile(f"(?<!{_BLANK}){_BLANK}{{{PIECE_CHARACTERS},}}")


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The encoder of a rank file, and the number of bytes of each token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("tokens", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), sizes


def token_ids(encoder, text: str) -> list[int]:
    """Ids of a whole text, however much white space it has in a row."""
    ids, at = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) >= PIECE_CHARACTERS else ():
        end = run.end() - (run.end() < len(text))  # the last character goes with the text that follows
        ids += encoder.encode_ordinary(text[at : run.start()])
        ids += encoder._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoder.encode_ordinary(text[at:])


def section_starts(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which the sections of a text begin: its first byte, and each first non-blank line after a line end."""
    after = np.flatnonzero(data[:-1] == 10) + 1
    return np.append(0, after[data[after] != 10]) if len(data) else np.zeros(0, np.int64)


def attribute(ends: np.ndarray, starts: np.ndarray, boundary: str) -> np.ndarray:
    """Section of each token, given the tokens' end offsets and the sections' start offsets.

    ``first`` gives a token to the section of its first byte, ``last`` to that of
    its last byte, and ``most`` to the section that holds most of it, the
    earliest of equal ones.
    """
    begins = np.append(0, ends[:-1])
    first = np.searchsorted(starts, begins, side="right") - 1
    if boundary == "first":
        return first
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    if boundary == "last":
        return last
    out = first.copy()
    limits = np.append(starts, ends[-1] if len(ends) else 0)
    for i in np.flatnonzero(first != last):
        held = range(first[i], last[i] + 1)
        out[i] = max(held, key=lambda s: (min(limits[s + 1], ends[i]) - max(limits[s], begins[i]), -s))
    return out


def _counter(path: str, boundary: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sizes = _encoding(path)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = texts_bytes(part.column("text"))
                rows, columns = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    if not text:
                        continue
                    own = data[offsets[i] : offsets[i + 1]]
                    ends = np.cumsum(sizes[np.array(token_ids(encoder, text), np.int64)])
                    starts = section_starts(own)
                    tokens = np.bincount(attribute(ends, starts, boundary), minlength=len(starts))
                    letters = np.append(0, np.cumsum((own & 0xC0) != 0x80))  # characters before each byte
                    edges = letters[np.append(starts, len(own))]
                    rows.append(np.full(len(starts), i))
                    columns.append(np.stack((np.arange(1, len(starts) + 1), edges[:-1], edges[1:], tokens)))
                if rows:
                    ids = part.column("id").take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, np.concatenate(columns, 1))], ["doc_id", "section", "start", "end", "n_tokens"])

    return count


def section_token_counts(docs: DataFrame, ranks: str, boundary: str = "first", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per section of every document: ``doc_id, section, start, end, n_tokens``.

    ``ranks`` is a byte-level vocabulary file of base64 tokens with their ranks.
    A section is a line with the blank lines after it; ``start`` and ``end`` are
    its characters, end exclusive, and sections are numbered from 1.  The counts
    of a document add up to its number of tokens.  Null and empty texts have no
    sections.  Rows are handled one by one, so repeated ids repeat their rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_counter(ranks, boundary), f"doc_id {id_type}, section long, start long, end long, n_tokens long")
