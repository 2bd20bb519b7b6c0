"""Pack n-grams into binary blocks to reduce shuffle overhead.

A corpus has about as many n-grams as words, and one Spark row per n-gram would cost several times
the n-gram itself. Instead, each task buckets its entries into *slots* and emits one packed row per slot.
The slot count scales with the measured entry count, so a task that unpacks a slot holds about
`SLOT_ENTRIES` entries at any corpus size. Callers must keep hot keys out of the slots.

Blocks use a byte-stream-split layout: the lowest byte of every integer, then the next byte, and so on.
This makes zero or similar bytes contiguous, so they compress well in the shuffle.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from starloom.llm.arrays import run_offsets

SLOT_ENTRIES = 3_000_000


def compute_slot_count(spark: SparkSession, n_entries: int) -> int:
    """Return the slot count for `n_entries`, rounded up to a multiple of the shuffle partition count."""
    n_partitions = _get_shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(n_entries / (n_partitions * SLOT_ENTRIES)))


def hash_to_slot(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Map each 64-bit hash to one of `n_slots` equal-width ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_slots) >> np.uint64(32)).astype(
        np.min_scalar_type(n_slots)
    )


def pack_by_slot(slots: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the integer columns into one row per non-empty `slot`, preserving input order within each slot."""
    order = np.argsort(slots, kind="stable")
    offsets = run_offsets(slots[order])

    def pack_column(values: np.ndarray) -> pa.Array:
        byte_planes = (
            values[order].astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
        )
        return pa.array(
            [
                byte_planes[:, start:end].tobytes()
                for start, end in pairwise(offsets.tolist())
            ],
            pa.binary(),
        )

    slot_ids = slots[order[offsets[:-1]]].astype(np.int32)
    return pa.record_batch(
        [slot_ids, *map(pack_column, columns.values())], ["slot", *columns]
    )


def packed_schema(*names: str) -> str:
    """Return the DDL schema for packed rows with the given columns."""
    return ", ".join(["slot int", *(f"{name} binary" for name in names)])


def group_by_slot(rows: DataFrame) -> GroupedData:
    """Group rows by `slot`. Slots are assigned to partitions round-robin, which balances better than hashing."""
    return rows.repartitionById(
        _get_shuffle_partitions(rows.sparkSession), "slot"
    ).groupBy("slot")


def unpack_column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Unpack a column from all rows into a single array of 64-bit integers."""
    entries = [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(8, -1).T
        for block in rows[name]
        if block.is_valid
    ]
    return np.concatenate([np.zeros((0, 8), np.uint8), *entries]).ravel().view("<i8")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
