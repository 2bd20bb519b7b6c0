"""Tests for the helpers shared by the LLM operators."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import tables
from starloom.llm.parcels import pack_by_slot, unpack_column
from starloom.llm.words import word_hashes
from tests.support import rows_of, table


def test_packing_preserves_values_and_order_within_slot():
    slots = np.array([2, 0, 2, 0, 5])
    values = np.array([-(2**63), 2**63 - 1, 0, -1, 2**40])
    packed = pack_by_slot(slots, values=values)
    assert packed["slot"].to_pylist() == [0, 2, 5]
    assert unpack_column(packed, "values").tolist() == values[[1, 3, 0, 2, 4]].tolist()
    assert (
        unpack_column(pack_by_slot(slots[:0], values=values[:0]), "values").tolist()
        == []
    )


def test_distinct_words_have_distinct_hashes():
    swapped = ["aaaaaaaa" + "b" * 8 + "c" * 8, "aaaaaaaa" + "c" * 8 + "b" * 8]
    distinct_words = swapped + [
        "a" * m + char + "a" * n for m in range(20) for n in range(20) for char in "b\0"
    ]
    hashes, offsets = word_hashes(
        pa.array([" ".join(distinct_words), distinct_words[0].upper()])
    )
    assert offsets.tolist() == [0, len(distinct_words), len(distinct_words) + 1]
    assert len(set(hashes)) == len(distinct_words) and hashes[0] == hashes[-1]


@pytest.mark.parametrize("broadcast_rows", [tables.BROADCAST_ROWS, 2])
def test_split_by_ids_is_exact_with_and_without_broadcast(at_scale, broadcast_rows):
    with mock.patch.object(tables, "BROADCAST_ROWS", broadcast_rows):
        matched, unmatched = map(
            rows_of,
            tables.split_by_ids(at_scale.range(2000), at_scale.range(0, 2000, 40)),
        )
    assert (matched, unmatched) == (
        [(n,) for n in range(0, 2000, 40)],
        [(n,) for n in range(2000) if n % 40],
    )


def test_deduplication_does_not_shuffle_rows_with_unique_ids(at_scale):
    docs = table(
        at_scale,
        "doc_id bigint, text string",
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (2, None),
        (None, "d"),
    )
    deduplicated = tables.deduplicate_by_doc_id(docs)
    unique_rows_plan = (
        deduplicated._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .children()
        .head()
        .toString()
    )
    assert "LeftAnti" in unique_rows_plan and "hashpartitioning" not in unique_rows_plan
    assert rows_of(deduplicated) == [(1, "a"), (2, "c")]
