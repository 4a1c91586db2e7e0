"""A table of hash buckets, of one size whatever the data, that tells tasks which values cannot matter.

A value whose bit is unset is certainly not in the set that the table was made
from.  The more values, the more others pass as well, so whoever asks still
joins or counts exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from civitally.llm.words import mix

BUCKET_BITS, SLOT_BITS = 27, 15  # 16 MB in all, made in groups of 2**15 buckets


def bucket(values: np.ndarray) -> np.ndarray:
    return (mix(values, seed=5) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)


def shared_table(groups: DataFrame) -> Broadcast:
    """Send the bits of all ``groups(group, bits)`` to every task; at most 2**27 of them pass the driver."""
    table, width = bytearray(2 ** (BUCKET_BITS - 3)), 2 ** (SLOT_BITS - 3)
    for row in groups.select("group", "bits").collect():
        table[row.group * width : (row.group + 1) * width] = row.bits
    return groups.sparkSession.sparkContext.broadcast(bytes(table))


def may_hold(table: Broadcast, buckets: np.ndarray) -> np.ndarray:
    bits = np.frombuffer(table.value, np.uint8)
    return (bits[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).astype(bool)


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.unique(bucket(batch.column(0).to_numpy(zero_copy_only=False)))
        yield pa.RecordBatch.from_arrays(
            [pa.array((found >> SLOT_BITS).astype(np.int32)), pa.array((found & (2**SLOT_BITS - 1)).astype(np.int32))], ["group", "slot"])


def _bits(table: pa.Table) -> pa.Table:
    set_ones = np.zeros(2**SLOT_BITS, bool)
    set_ones[table["slot"].to_numpy()] = True
    return pa.table({"group": table["group"][:1], "bits": pa.array([np.packbits(set_ones, bitorder="little").tobytes()])})


def table_of(values: DataFrame) -> Broadcast:
    """The table of a column of numbers without nulls."""
    slots = values.mapInArrow(_slots, "group int, slot int").distinct()
    return shared_table(slots.groupBy("group").applyInArrow(_bits, "group int, bits binary"))
