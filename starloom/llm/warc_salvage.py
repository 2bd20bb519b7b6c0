"""Read potentially corrupt WARC files and recover all intact records.

When an entry fails validation, the reader scans forward to the next valid gzip member or uncompressed
record, reports the skipped bytes as one quarantined gap, and resumes from there.
Records and gaps together cover every byte of a file, except for empty gzip members.

A gzip member may contain many records, or an entire archive. Members within a gap are therefore
decompressed in chunks as far as possible and scanned for version lines in the same way.

Large files are read in blocks. A reader starting mid-record could mistake an archive embedded in that
record's payload for top-level records. To avoid this, a first pass finds the end offset of each
block's last record, and the next block resumes from there. Single-block files are read only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.byte_files import list_file_blocks, map_blocks
from starloom.llm.warc_records import (
    BLANK_LINE,
    ENTRY_START,
    CorruptEntryError,
    BufferedFileView,
    Record,
    read_entry,
    recover_records,
    search,
    format_sha1_digest,
)

BLOCK_BYTES = 2**30
MAX_ENTRY_BYTES = 2**28
RECOVERED = "recovered"
QUARANTINED = "quarantined"
RESCUED = "rescued"

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "status": pa.string(),
        "damage": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_STOP_OFFSET_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "stop": pa.int64()}
)
_BATCH_BYTES, _BATCH_ROWS = 2**23, 2**12


class _Segment(NamedTuple):
    start: int
    end: int
    records: Iterable[Record]
    damage: str | None = None


def read_archives(
    spark: SparkSession,
    path: str,
    block_bytes: int = BLOCK_BYTES,
    max_entry_bytes: int = MAX_ENTRY_BYTES,
) -> DataFrame:
    """Read gzipped or uncompressed archives at or under `path`, returning one row per record or gap.

    Every row has the file `path`, a byte `offset` and `length` within that file, and a `status`.
    For a quarantined gap, `damage` identifies the first failed check. A recovered record has its header
    `fields` keyed by lowercase name, the `http_header` if it contains an HTTP message, its `payload` and
    the payload digest (for a revisit, the digest of the referenced payload). Gzip members have no size
    limit, but a single record over `max_entry_bytes` is quarantined. Empty files and folders yield no rows.

    A record in a quarantined member is marked `rescued` if a digest or checksum verifies that it is intact.
    It has the same columns as a recovered record, with the offset and length of the enclosing gap.
    """

    def find_stop_offset(file: pa.NativeFile, block: dict) -> Iterator[pa.RecordBatch]:
        data = BufferedFileView(file)
        start = _find_next_valid_offset(
            data, block["start"], block["end"], max_entry_bytes
        )
        end_offsets = (
            segment.end
            for segment in _scan(data, start, block["end"], max_entry_bytes)
            if not segment.damage
        )
        yield pa.record_batch(
            [[block["path"]], [block["end"]], [max(end_offsets, default=None)]],
            _STOP_OFFSET_SCHEMA,
        )

    def read_block(file: pa.NativeFile, block: dict) -> Iterator[pa.RecordBatch]:
        data = BufferedFileView(file)
        start = block["resume"]
        rows = []
        batch_bytes = 0
        if start < block["start"]:
            # This block starts inside a gap that is reported by an earlier block.
            start = _find_next_valid_offset(
                data, block["start"], block["end"], max_entry_bytes
            )
        for row in _rows(data, start, block["end"], max_entry_bytes):
            rows.append({"path": block["path"], **row})
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    blocks = list_file_blocks(spark, path, block_bytes)
    non_final_blocks = blocks.filter("end < size")
    if non_final_blocks.select("path").isEmpty():
        return map_blocks(
            blocks.withColumn("resume", F.col("start")), read_block, _ENTRY_SCHEMA
        )
    with_stop_offsets = blocks.join(
        map_blocks(non_final_blocks, find_stop_offset, _STOP_OFFSET_SCHEMA),
        ["path", "start"],
        "left",
    )
    resume_offset = F.coalesce(
        F.max("stop").over(Window.partitionBy("path").orderBy("start")), F.lit(0)
    )
    return map_blocks(
        with_stop_offsets.withColumn("resume", resume_offset).repartition(
            blocks.count()
        ),
        read_block,
        _ENTRY_SCHEMA,
    )


def salvage_archives(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Write the `read_archives` output to a new Parquet table, with gaps in the `status=quarantined` partition."""
    read_archives(spark, source_path).write.partitionBy("status").parquet(target_path)


def _rows(
    data: BufferedFileView, start: int, end: int, max_bytes: int
) -> Iterator[dict]:
    for segment in _scan(data, start, end, max_bytes):
        byte_range = {"offset": segment.start, "length": segment.end - segment.start}
        status, records = RECOVERED, segment.records
        if segment.damage:
            yield {**byte_range, "status": QUARANTINED, "damage": segment.damage}
            status = RESCUED
            records = recover_records(data, segment.start, segment.end, max_bytes)
        for record in records:
            yield {**byte_range, "status": status, **_record_to_dict(record)}


def _scan(
    data: BufferedFileView, start: int, end: int, max_bytes: int
) -> Iterator[_Segment]:
    """Yield the entries and gaps that start in `[start, end)`. The last one may extend past `end`."""
    while start < end:
        try:
            records, entry_end = read_entry(data, start, max_bytes)
            segment = _Segment(start, entry_end, records)
        except CorruptEntryError as error:
            segment = _Segment(
                start,
                _find_next_valid_offset(data, start + 1, len(data), max_bytes),
                [],
                str(error),
            )
        yield segment
        start = segment.end


def _find_next_valid_offset(
    data: BufferedFileView, start: int, end: int, max_bytes: int
) -> int:
    """Return the offset of the first valid entry starting in `[start, end)`, or `end` if there is none."""
    while (start := search(data, ENTRY_START, start, end)) is not None:
        try:
            read_entry(data, start, max_bytes)
        except CorruptEntryError:
            start += 1
        else:
            return start
    return end


def _record_to_dict(record: Record) -> dict:
    http_header, payload = None, record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        header, _, payload = record.block.partition(BLANK_LINE)
        http_header = header.decode("latin-1")
    is_revisit = record.fields["warc-type"] == "revisit"
    digest = (
        record.fields.get("warc-payload-digest")
        if is_revisit
        else format_sha1_digest(payload)
    )
    return {
        "fields": record.fields,
        "http_header": http_header,
        "payload": payload,
        "payload_digest": digest,
    }
