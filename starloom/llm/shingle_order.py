"""Shingle sets sorted by a global frequency order, rarest shingle first.

Shingles are counted across all distinct sets, and each one that occurs in two or more is encoded as a
*token*: an integer that sorts by frequency. A shingle unique to one set cannot contribute to an overlap,
so it only counts towards the set's size. Most shingles are unique, and most documents have too many
unique shingles to be a near-duplicate of any other. Those documents are pruned here.

The most frequent shingles, such as those from a footer or a heavily duplicated page, would skew the
counting stage. A first pass detects these hot shingles so that they can be encoded map-side. The
choice of hot shingles affects the token order but not the results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    to_list_array,
)
from starloom.llm.batches import map_slices
from starloom.llm.parcels import (
    group_by_slot,
    packed_schema,
    pack_by_slot,
    compute_slot_count,
    hash_to_slot,
    unpack_column,
)
from starloom.llm.tables import split_by_ids
from starloom.llm.words import mixed, shingle_sets
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, materialize_with_metrics

# A hot shingle needs this minimum document count and more than a 1-in-N share of all shingle occurrences.
# This bounds the number of hot shingles.
HOT_FROM_DOCUMENTS = 100
RAREST_HOT_SHINGLE = 2**21
# The high bits of a shingle's hash select its slot, and these low bits identify it within that slot.
_TAIL = np.uint64(2**48 - 1)
# Minimum sketch size in 64-bit words, and maximum tokens per word. Sizes are rounded up to a power of two.
SKETCH_WORDS, TOKENS_PER_WORD = 4, 32


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the class memberships and sorted token sets of `docs`, which must have unique ids.

    The first DataFrame has each `doc_id`, its `n_shingles` and its `class_id`: the smallest id with the
    same non-empty shingle set. The second has the `class_id`, `size`, ascending `tokens` and `sketch` of
    each class that shares at least `min_shared_percent` of its shingles with other documents.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    order = _build_shingle_order(docs, width)
    summary_schema = (
        "doc_id bigint, slot int, size bigint, digest string, hot array<bigint>"
    )
    summaries = materialize(
        map_slices(
            docs, lambda slices: map(order.summarize, slices), summary_schema, "doc_id"
        )
    )
    non_empty_summaries = summaries.where("digest IS NOT NULL")

    min_doc_ids = non_empty_summaries.groupBy("digest").agg(
        F.min("doc_id").alias("first")
    )
    with_min_id_df = lookup(summaries, min_doc_ids, "digest")
    members = materialize(
        with_min_id_df.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(first, doc_id) AS class_id"
        )
    )
    _, deduplicated_docs = split_by_ids(
        docs, members.where("doc_id != class_id").select("doc_id")
    )
    classes = non_empty_summaries.groupBy("digest").agg(
        F.expr("min_by(struct(doc_id, slot, size, hot), doc_id) AS first")
    )

    posting_schema = packed_schema("holders", "counts", "tails")
    postings = map_slices(
        deduplicated_docs,
        lambda slices: map(order.post, slices),
        posting_schema,
        "doc_id",
    )
    shared_tokens = group_by_slot(postings).applyInArrow(
        lambda rows: order.number_shared(rows), packed_schema("holders", "tokens")
    )
    by_doc_slot = group_by_slot(classes.select("first.*")).cogroup(
        group_by_slot(shared_tokens)
    )
    set_schema = (
        "class_id bigint, size bigint, tokens array<bigint>, sketch array<bigint>"
    )
    return members, by_doc_slot.applyInArrow(
        lambda left, right: _assemble_token_sets(left, right, min_shared_percent),
        set_schema,
    )


@dataclass(frozen=True)
class _ShingleOrder:
    width: int
    slots: int
    hot_shingles: pd.Index
    hot_tokens: np.ndarray

    def summarize(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's slot, shingle set size, set digest and hot tokens."""
        shingles, offsets = shingle_sets(rows["text"], self.width)
        sets = np.split(shingles, offsets[1:-1])
        digests = [
            hashlib.sha256(shingle_set).hexdigest()[:32] if len(shingle_set) else None
            for shingle_set in sets
        ]
        hot_indices = self.hot_shingles.get_indexer(shingles)
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "slot": self._slot_of_holder(rows["doc_id"].to_numpy()).astype(
                    np.int32
                ),
                "size": np.diff(offsets),
                "digest": pa.array(digests, pa.string()),
                "hot": to_list_array(
                    self.hot_tokens[hot_indices[hot_indices >= 0]],
                    lengths_to_offsets(hot_indices >= 0)[offsets],
                ),
            }
        )

    def post(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Build per-slot postings for non-hot shingles: document ids, per-document counts and low hash bits."""
        shingles, offsets = shingle_sets(rows["text"], self.width)
        non_hot_indices = np.flatnonzero(self.hot_shingles.get_indexer(shingles) < 0)
        slots = hash_to_slot(shingles, self.slots)
        order = non_hot_indices[np.argsort(slots[non_hot_indices], kind="stable")]
        slots = slots[order]
        doc_ids = rows["doc_id"].to_numpy()[offsets_to_row_indices(offsets)[order]]
        runs = run_offsets(slots, doc_ids)
        packed = pack_by_slot(
            slots[runs[:-1]], holders=doc_ids[runs[:-1]], counts=np.diff(runs)
        )
        return packed.append_column(
            "tails", pack_by_slot(slots, tails=shingles[order] & _TAIL)["tails"]
        )

    def number_shared(self, postings: pa.Table) -> pa.Table:
        """Count one slot's shingles, encode the shared ones as tokens and repack them by document slot."""
        _, inverse, counts = np.unique(
            unpack_column(postings, "tails"), return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        doc_ids = np.repeat(
            unpack_column(postings, "holders"), unpack_column(postings, "counts")
        )[is_shared]
        tokens = _encode_tokens(counts, postings["slot"][0].as_py())[inverse[is_shared]]
        return pa.table(
            pack_by_slot(self._slot_of_holder(doc_ids), holders=doc_ids, tokens=tokens)
        )

    def _slot_of_holder(self, doc_ids: np.ndarray) -> np.ndarray:
        return hash_to_slot(mixed(doc_ids), self.slots)


def _build_shingle_order(docs: DataFrame, width: int) -> _ShingleOrder:
    """Count all shingles, and find the hot ones among those that repeat within a slice."""

    def count_repeated_shingles(
        slices: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in slices:
            shingles, _ = shingle_sets(rows["text"], width)
            distinct, counts = np.unique(shingles.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"shingle": distinct[counts > 1], "documents": counts[counts > 1]}
            )
            yield pa.record_batch(
                {"shingle": pa.nulls(1, pa.int64()), "documents": [len(shingles)]}
            )

    partial_counts = map_slices(
        docs, count_repeated_shingles, "shingle bigint, documents bigint"
    )
    shingle_counts = partial_counts.groupBy("shingle").agg(
        F.sum("documents").alias("documents")
    )
    # The row with a null shingle holds the total count.
    frequent_df, metrics = materialize_with_metrics(
        shingle_counts.where(F.col("documents") >= HOT_FROM_DOCUMENTS),
        total=F.expr("coalesce(max(documents), 0)"),
    )
    hot_table = frequent_df.where(
        f"shingle IS NOT NULL AND documents > {metrics['total'] // RAREST_HOT_SHINGLE}"
    ).toArrow()
    n_slots = compute_slot_count(docs.sparkSession, metrics["total"])
    shingles = pd.Index(hot_table["shingle"].to_numpy().view("u8"))
    return _ShingleOrder(
        width,
        n_slots,
        shingles,
        _encode_tokens(hot_table["documents"].to_numpy(), slot=n_slots),
    )


def _encode_tokens(frequencies: np.ndarray, slot: int) -> np.ndarray:
    """Encode tokens with 8 bits for the log frequency, 24 for the slot and 31 for the index within the slot."""
    return (
        (4 * np.log2(frequencies)).astype(np.int64) << 55
        | slot << 31
        | np.arange(len(frequencies))
    )


def _assemble_token_sets(
    classes: pa.Table, shared_tokens: pa.Table, min_shared_percent: int
) -> pa.Table:
    """Build each class's sorted token list and sketch, dropping classes below `min_shared_percent`."""
    ids = classes["doc_id"].to_numpy()
    sizes = classes["size"].to_numpy()
    hot_tokens = classes["hot"]
    row_indices = pd.Index(ids).get_indexer(unpack_column(shared_tokens, "holders"))
    tokens = np.concatenate(
        [
            unpack_column(shared_tokens, "tokens")[row_indices >= 0],
            pc.list_flatten(hot_tokens).to_numpy(),
        ]
    )
    row_indices = np.concatenate(
        [
            row_indices[row_indices >= 0],
            offsets_to_row_indices(
                lengths_to_offsets(pc.list_value_length(hot_tokens).to_numpy())
            ),
        ]
    )
    counts = np.bincount(row_indices, minlength=len(ids))
    is_candidate = 100 * counts >= min_shared_percent * sizes
    row_indices, tokens = (
        row_indices[is_candidate[row_indices]],
        tokens[is_candidate[row_indices]],
    )
    tokens = tokens[np.lexsort((tokens, row_indices))]
    offsets = lengths_to_offsets(counts[is_candidate])
    list_columns = {
        "tokens": to_list_array(tokens, offsets),
        "sketch": _build_bitmap_sketches(tokens, offsets),
    }
    return pa.table(
        {"class_id": ids[is_candidate], "size": sizes[is_candidate], **list_columns}
    )


def _build_bitmap_sketches(tokens: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an XOR bitmap sketch per set, in which each token toggles the bit selected by its hash."""
    word_counts = 2 ** np.ceil(
        np.log2(np.maximum(np.diff(offsets) / TOKENS_PER_WORD, SKETCH_WORDS))
    ).astype(np.int64)
    row_indices = offsets_to_row_indices(offsets)
    sketch_offsets = lengths_to_offsets(word_counts)
    bit_indices = mixed(tokens).view(np.int64) & (64 * word_counts[row_indices] - 1)
    sketches = np.zeros(sketch_offsets[-1], np.int64)
    np.bitwise_xor.at(
        sketches, sketch_offsets[row_indices] + bit_indices // 64, 1 << bit_indices % 64
    )
    return to_list_array(sketches, sketch_offsets)
