"""Document boundaries and token counts for flat, unindexed token files.

A token file is a sequence of little-endian ids with a separator id after each document. Its blocks
are scanned for separators in parallel. The start offset and index of a block's first document depend
on earlier blocks, so both are computed by a prefix scan over one summary row per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from starloom.llm.byte_files import (
    list_file_blocks,
    map_blocks,
    write_terminated_records,
)
from starloom.sources.scratch import materialize

TOKEN_BYTES = 2
BLOCK_TOKENS = 2**23

_DOC_BOUNDARY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "place": pa.int64(),
        "previous_end": pa.int64(),
        "end": pa.int64(),
        "terminated": pa.bool_(),
        "tail": pa.list_(pa.int64()),
    }
)
_DOC_BOUNDARY_BATCH_SIZE = 2**16


def pack_token_ids(token_ids: Column | str, token_bytes: int = TOKEN_BYTES) -> Column:
    """Serialize id lists as token file bytes. Null lists are treated as empty; null or oversized ids raise an error."""

    def pack(id_lists: pa.Array) -> pa.Array:
        ids = (
            pc.list_flatten(id_lists)
            .cast(f"uint{8 * token_bytes}")
            .to_numpy()
            .astype(f"<u{token_bytes}", copy=False)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return to_binary_array(ids.view(np.uint8), token_bytes * offsets)

    def pack_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pack, batches)

    return F.arrow_udf(pack_all, "binary")(token_ids)


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    separator: int,
    token_bytes: int = TOKEN_BYTES,
) -> None:
    """Write a single `pack_token_ids` column to a new directory of `.bin` files, with `separator` after each row."""
    write_terminated_records(
        documents, output_dir, separator.to_bytes(token_bytes, "little"), ".bin"
    )


def read_document_spans(
    spark: SparkSession,
    path: str,
    separator: int,
    token_bytes: int = TOKEN_BYTES,
    tail_tokens: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files at or under `path`.

    Each row has the file's `path`, the document's zero-based `number` in that file, its `start`, its
    `n_tokens` excluding the separator, and its last `tail_tokens` ids as `tail`. Consecutive separators
    delimit an empty document. Tokens after a file's last separator form a document with `terminated`
    set to false. Empty files have no documents, and a trailing partial token is ignored.
    """

    def find_boundaries(file: pa.NativeFile, block: dict) -> Iterator[pa.RecordBatch]:
        block_start = block["start"] // token_bytes
        block_end = block["end"] // token_bytes
        # The tails of the first documents, and the last token of the file, may precede this block.
        read_start = max(block_start - tail_tokens - 1, 0)
        tokens = np.frombuffer(
            file.read_at(
                (block_end - read_start) * token_bytes, read_start * token_bytes
            ),
            f"<u{token_bytes}",
        )
        doc_ends = block_start + np.flatnonzero(
            tokens[block_start - read_start :] == separator
        )
        if block["end"] == block["size"] and block_end and tokens[-1] != separator:
            doc_ends = np.append(doc_ends, block_end)
        for batch_start in range(0, len(doc_ends), _DOC_BOUNDARY_BATCH_SIZE):
            indices = np.arange(
                batch_start, min(batch_start + _DOC_BOUNDARY_BATCH_SIZE, len(doc_ends))
            )
            ends = doc_ends[indices]
            lengths = np.minimum(doc_ends[indices], tail_tokens)
            tails = to_list_array(
                tokens[concat_ranges(ends - lengths - read_start, lengths)].astype(
                    np.int64
                ),
                lengths_to_offsets(lengths),
            )
            block_keys = [
                pa.repeat(value, len(indices)) for value in (block["path"], block_start)
            ]
            previous_ends = pa.array(doc_ends[indices - 1], mask=indices == 0)
            yield pa.record_batch(
                [*block_keys, indices, previous_ends, ends, ends < block_end, tails],
                _DOC_BOUNDARY_SCHEMA,
            )

    boundaries = materialize(
        map_blocks(
            list_file_blocks(spark, path, block_tokens * token_bytes),
            find_boundaries,
            _DOC_BOUNDARY_SCHEMA,
        )
    )
    block_summaries = boundaries.groupBy("path", "block").agg(
        F.count("*").alias("documents"), F.max("end").alias("last_end")
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_summaries.select(
        "path",
        "block",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    joined_df = boundaries.join(materialize(block_offsets), ["path", "block"])
    spans = joined_df.withColumn("start", F.coalesce("previous_end", "end_before") + 1)
    return spans.selectExpr(
        "path",
        "documents_before + place AS number",
        "start",
        "end - start AS n_tokens",
        "terminated",
        "filter(tail, (id, at) -> size(tail) - at <= end - start) AS tail",
    )


def summarize_token_files(spans: DataFrame) -> DataFrame:
    """Aggregate `read_document_spans` output per file: document and token counts, maximum length and completeness."""
    return spans.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.every("terminated").alias("terminated"),
    )
