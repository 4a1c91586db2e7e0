"""Repair the structure of chat conversations with the fewest edits.

A well-formed conversation is an optional system turn and then pairs of a user
turn and an assistant turn.  Keeping a turn is free, giving it another role
costs 1, deleting it 2, and inserting an empty turn 5.  Blank and repeated turns
must go, and a turn that breaks off in mid-sentence costs 5 if it stays.

Costs are computed from the last turn back.  Before each turn, four numbers say
what the rest costs from each state of the grammar.  Less their smallest one,
they take a few dozen different values, so blocks of turns have their effect on
each of them listed beforehand (the Four Russians' method), and a conversation
is crossed a block at a time.  Then the edits are read off from the first turn
on: a block is expanded backward from the costs at its end, which leaves every
cheapest way open, and among these the one first in the alphabet is taken.

Turns are shuffled once, by conversation.  A task reads them as a stream; of a
long conversation it holds one byte a turn and a digest of each text in memory,
and sets the texts aside on disk until the edits are known.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT_AS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the role that may be given or inserted
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# A turn's symbol: its role's initial (o for any other) and whether it is cut off, or that it must go.
SYMBOLS = [(role, cut_off) for role in "suao" for cut_off in (False, True)] + [None]
MUST_GO = len(SYMBOLS) - 1
BLOCK = 4
MEMORY_BYTES = 16 << 20  # texts of one conversation that stay in memory

_WHITE_SPACE = " \t\n\v\f\r"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


AT_END = _with_inserts([0, 99, 99, 0])


def _ways(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn: letter, cost, state after it."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        role, cut_off = SYMBOLS[symbol]
        extra = CUT_OFF * cut_off
        if (state, role) in KEPT_AS:
            yield "K", KEEP + extra, KEPT_AS[state, role]
        yield "R", RENAME + extra, NEXT[state]


def _before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs from each state before a turn, given those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _ways(state, symbol)) for state in range(4)])


class BlockTables:
    """For each normalised cost vector and each block of symbols: the vector before the block, and the cost taken off."""

    def __init__(self) -> None:
        self.vectors, number = [AT_END], {AT_END: 0}
        steps = []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for symbol in range(len(SYMBOLS)):
                before = _before(vector, symbol)
                least = min(before)
                normal = tuple(c - least for c in before)
                if normal not in number:
                    number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                row.append((number[normal], least))
            steps.append(row)
        one = np.array(steps)
        to, cost = one[:, :, 0], one[:, :, 1]
        self.step, self.taken = to.tolist(), cost.tolist()
        for _ in range(BLOCK - 1):  # one more turn before those of the block so far
            cost = (cost[:, None, :] + one[to][:, :, :, 1].transpose(0, 2, 1)).reshape(len(one), -1)
            to = one[to][:, :, :, 0].transpose(0, 2, 1).reshape(len(one), -1)
        self.to, self.cost = to.tolist(), cost.tolist()

    def boundaries(self, symbols: bytes) -> tuple[list[int], int]:
        """Vector after each block, first block first, and what the whole conversation costs."""
        full = len(symbols) // BLOCK * BLOCK
        at, total, after = 0, 0, []
        for i in range(len(symbols) - 1, full - 1, -1):  # the last turns fill no block
            at, total = self.step[at][symbols[i]], total + self.taken[at][symbols[i]]
        codes = np.frombuffer(symbols[:full], np.uint8).reshape(-1, BLOCK) @ len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1)
        for code in codes[::-1].tolist():
            after.append(at)
            at, total = self.to[at][code], total + self.cost[at][code]
        return after[::-1], total + self.vectors[at][START]

    def edits(self, symbols: bytes, after: list[int]) -> Iterator[tuple[str, int]]:
        """The cheapest edits, first in the alphabet among equals: letter, state after it."""
        state = START
        for block in range(len(after) + 1):
            own = symbols[block * BLOCK : (block + 1) * BLOCK]
            inner = [after[block] if block < len(after) else 0]
            for symbol in own[:0:-1]:
                inner.append(self.step[inner[-1]][symbol])
            for symbol, vector in zip(own, reversed(inner)):
                found, state = _choice(self.vectors[vector], state, symbol)
                yield from found
        while AT_END[state]:
            state = NEXT[state]
            yield "I", state


@lru_cache(maxsize=None)
def _choice(after: tuple[int, ...], state: int, symbol: int) -> tuple[list[tuple[str, int]], int]:
    """Edits up to and including the one that uses up a turn."""
    before, found = _before(after, symbol), []
    while True:
        options = [(letter, to) for letter, cost, to in _ways(state, symbol) if cost + after[to] == before[state]]
        if INSERT + before[NEXT[state]] == before[state]:
            options.append(("I", NEXT[state]))
        letter, state = min(options)
        found.append((letter, state))
        if letter != "I":
            return found, state


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for part in range(0, batch.num_rows, 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(part, 1024).columns))


def _repair(rows: Iterator[tuple], keep: Callable[[str, str, str], None]) -> dict:
    """Figures of one conversation; ``keep(edit, role, text)`` receives its edits in order."""
    symbols, seen = bytearray(), set()
    n = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    lowest = highest = turn = None
    distinct, last = 0, None
    with SpooledTemporaryFile(MEMORY_BYTES) as aside:
        for _, number, role, text in rows:
            if number is not None and number != turn:
                lowest, highest, turn, distinct = number if lowest is None else lowest, number, number, distinct + 1
            n["illegal"] += last is not None and last + role[:1] not in ("su", "ua", "au")
            last = role[:1]
            digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            visible = text.rstrip(_WHITE_SPACE)
            fault = ("blank" if not visible else "duplicate" if digest in seen
                     else "truncated" if visible[-1] not in ".!?" else None)
            seen.add(digest)
            if fault:
                n[fault] += 1
            symbols.append(MUST_GO if fault in ("blank", "duplicate")
                           else SYMBOLS.index((last if last and last in "sua" else "o", fault == "truncated")))
            pickle.dump((role, text), aside)
        tables = block_tables()
        after, n["cost"] = tables.boundaries(bytes(symbols))
        aside.seek(0)
        for edit, state in tables.edits(bytes(symbols), after):
            role, text = ("", "") if edit == "I" else pickle.load(aside)
            keep(edit, ROLE_NAMES[state] if edit in "IR" else role, text)
    n["gaps"] = highest - lowest + 1 - distinct if distinct else 0
    return n


REPORT = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []
    for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
        edits, digest, first = [], hashlib.sha256(), True

        def keep(edit: str, role: str, text: str) -> None:
            nonlocal first
            edits.append(edit)
            if edit != "D":
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False

        figures = _repair(rows, keep)
        out.append({"conv_id": conversation, **figures, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()})
        if len(out) == 4096:
            yield pa.RecordBatch.from_pylist(out, REPORT)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, REPORT)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, rows in groupby(_rows(batches), key=lambda row: row[0]):
        with SpooledTemporaryFile(MEMORY_BYTES) as kept:
            place = 0

            def keep(edit: str, role: str, text: str) -> None:
                nonlocal place
                if edit != "D":
                    pickle.dump({"conv_id": conversation, "turn": place, "role": role, "text": text, "edit": edit}, kept)
                    place += 1

            _repair(rows, keep)
            kept.seek(0)
            for at in range(0, place, 256):
                yield pa.RecordBatch.from_pylist([pickle.load(kept) for _ in range(min(256, place - at))], TURNS)


def _in_order(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` (role and text
    seen before) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end) count turns by
    their first fault, ``illegal`` neighbours whose roles cannot follow each other.
    ``audit`` has a letter per edit: Keep, Rename the role, Delete, Insert.
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.

    Turns are taken by number, then role and text; those without a number come
    first.  A null role or text reads as one blank.  Rows without a conversation id
    form one conversation.  Other columns are ignored.
    """
    return _in_order(turns).mapInArrow(
        _reports, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after repair: ``conv_id, turn, role, text, edit``, numbered from 0."""
    return _in_order(turns).mapInArrow(_repaired, "conv_id long, turn long, role string, text string, edit string")
