"""Serialize, parse and validate individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

# An archive entry starts with a gzip member header or, if uncompressed, a WARC version line.
MEMBER_START = re.compile(rb"\x1f\x8b\x08")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
ENTRY_START = re.compile(MEMBER_START.pattern + b"|" + VERSION_LINE.pattern)
BLANK_LINE = b"\r\n\r\n"

_BLANK_LINE = re.compile(BLANK_LINE)
_LONGEST_MARK = len(b"WARC/1.1\r\n")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 2**22
_FIRST_READ_BYTES, _BUFFER_BYTES = 2**12, 2**22


class CorruptEntryError(Exception):
    """Raised when an entry is truncated or invalid. The message identifies the failed check."""


class _OversizedRecordError(CorruptEntryError):
    """Raised when a record's content block exceeds the size limit. `end` is the record's declared end offset."""

    def __init__(self, end: int):
        super().__init__("over the size limit")
        self.end = end


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


class BufferedFileView:
    """A file view that supports `bytes`-style slicing through a single read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._buffer = b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, end, _ = span.indices(self._size)
        if start < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = start, self._file.read_at(
                max(end - start, _BUFFER_BYTES), start
            )
        return self._buffer[start - self._start : end - self._start]


class _GzipMemberView:
    """A sliceable, streaming view of the part of a gzip member that can be decompressed.

    A slice may start up to `memory` bytes before a previously requested slice.
    """

    def __init__(self, data: BufferedFileView, start: int, end: int, memory: int):
        self._size = sum(map(len, _iter_decompressed_chunks(data, start, end)))
        self._pieces = _iter_decompressed_chunks(data, start, end)
        self._memory = memory
        self._start = 0
        self._buffer = bytearray()

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, end, _ = span.indices(self._size)
        while self._start + len(self._buffer) < end:
            self._buffer += next(self._pieces)
        stale_bytes = max(start - self._memory - self._start, 0)
        del self._buffer[:stale_bytes]
        self._start += stale_bytes
        return bytes(self._buffer[start - self._start : end - self._start])


_ByteSource = bytes | BufferedFileView | _GzipMemberView


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in WARC format: `sha1:` followed by uppercase base32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and adding the block's length and digest."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_fields.items()
            if value is not None
        ),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def search(data: _ByteSource, pattern: re.Pattern, start: int, end: int) -> int | None:
    """Return the first offset in `[start, end)` where a short pattern matches, or None."""
    chunk_size = _FIRST_READ_BYTES
    while start < min(end, len(data)):
        if match := pattern.search(data[start : start + chunk_size + _LONGEST_MARK]):
            return start + match.start() if start + match.start() < end else None
        start = start + chunk_size
        chunk_size = min(2 * chunk_size, _BUFFER_BYTES)
    return None


def read_entry(
    data: bytes | BufferedFileView, start: int, max_bytes: int
) -> tuple[Iterable[Record], int]:
    """Read the gzip member or uncompressed record at `start` and return its records and end offset.

    Raises `CorruptEntryError` if validation fails. A member that decompresses to more than `max_bytes`
    is validated in a streaming pass, then decompressed again as its records are consumed.
    """
    if data[start : start + 2] != b"\x1f\x8b":
        record, end = _read_record(data, start, max_bytes)
        return [record], end
    content, end = _inflate(data, start, max_bytes)
    if content is not None:
        return list(_iter_records(content, max_bytes)), end

    def stream_records() -> Iterator[Record]:
        yield from _iter_records(
            _GzipMemberView(data, start, end, memory=max_bytes + 2 * _MAX_HEADER_BYTES),
            max_bytes,
        )

    deque(stream_records(), maxlen=0)
    return stream_records(), end


def recover_records(
    data: BufferedFileView, start: int, end: int, max_bytes: int
) -> Iterator[Record]:
    """Yield the intact records from the invalid gzip members in `[start, end)`.

    A record must be verified by its own block digest, unless the member's checksum is valid and
    everything before it in the member is either a valid record or an oversized one.
    """
    while (start := search(data, MEMBER_START, start, end)) is not None:
        content = _GzipMemberView(
            data, start, end, memory=max_bytes + 2 * _MAX_HEADER_BYTES
        )
        offset = 0
        trusted_end = 0 if _has_valid_checksum(data, start) else None
        while (
            record_start := search(content, VERSION_LINE, offset, len(content))
        ) is not None:
            try:
                record, offset = _read_record(content, record_start, max_bytes)
            except CorruptEntryError as error:
                offset = record_start + 1
                if record_start == trusted_end and isinstance(
                    error, _OversizedRecordError
                ):
                    trusted_end = error.end
            else:
                if record_start == trusted_end:
                    trusted_end = offset
                    yield record
                elif (
                    record.fields.get("warc-block-digest", "").lower().partition(":")[0]
                    in _ALGORITHMS
                ):
                    yield record
        start += 1


def _iter_records(content: _ByteSource, max_bytes: int) -> Iterator[Record]:
    offset = 0
    while offset < len(content):
        record, offset = _read_record(content, offset, max_bytes)
        yield record


def _has_valid_checksum(data: BufferedFileView, start: int) -> bool:
    try:
        _inflate(data, start, 0)
    except CorruptEntryError:
        return False
    return True


def _iter_decompressed_chunks(
    data: BufferedFileView, start: int, end: int
) -> Iterator[bytes]:
    """Yield decompressed chunks of a gzip member, stopping at the first error.

    Chunk size is bounded by deflate's maximum compression ratio of about 1,000:1.
    """
    decompressor = zlib.decompressobj(wbits=31)
    with suppress(zlib.error):
        while start < end and not decompressor.eof:
            yield decompressor.decompress(
                data[start : min(start + _FIRST_READ_BYTES, end)]
            )
            start += _FIRST_READ_BYTES


def _inflate(
    data: bytes | BufferedFileView, start: int, max_bytes: int
) -> tuple[bytes | None, int]:
    """Decompress a gzip member, verify its checksum, and return its content and end offset.

    The content is None if it exceeds `max_bytes`.
    """
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    chunk_size = _FIRST_READ_BYTES
    while not decompressor.eof:
        if not (chunk := decompressor.unconsumed_tail):
            chunk = data[start : start + chunk_size]
            start = start + len(chunk)
            chunk_size = min(2 * chunk_size, _BUFFER_BYTES)
        if not chunk:
            raise CorruptEntryError("cut-off gzip member")
        try:
            decompressed = decompressor.decompress(chunk, _BUFFER_BYTES)
        except zlib.error:
            raise CorruptEntryError("corrupt gzip member") from None
        if len(content) <= max_bytes:
            content += decompressed
    return bytes(content) if len(content) <= max_bytes else None, start - len(
        decompressor.unused_data
    )


def _read_record(data: _ByteSource, start: int, max_bytes: int) -> tuple[Record, int]:
    if not VERSION_LINE.match(data[start : start + _LONGEST_MARK]):
        raise CorruptEntryError("no version line")
    header_end = search(data, _BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end is None:
        raise CorruptEntryError("cut-off header")
    fields = _fields(data[start:header_end].decode(errors="replace"))
    length = int(fields["content-length"])
    block_start = header_end + len(BLANK_LINE)
    end = block_start + length + len(BLANK_LINE)
    if length > max_bytes:
        raise _OversizedRecordError(end)
    if data[end - len(BLANK_LINE) : end] != BLANK_LINE:
        raise CorruptEntryError("wrong content length")
    block = data[block_start : block_start + length]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptEntryError("wrong block digest")
    return Record(fields, block), end


def _fields(header: str) -> dict[str, str]:
    fields = {}
    for line in header.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        # A duplicate required field indicates a truncated header followed by the next record's header.
        if not colon or (name.lower() in fields and name.lower() in _REQUIRED_FIELDS):
            raise CorruptEntryError("malformed header")
        fields[name.lower()] = value.strip()
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptEntryError("malformed header")
    return fields


def _matches_digest(content: bytes, digest_field: str) -> bool:
    algorithm, _, expected = digest_field.lower().rstrip("=").partition(":")
    if algorithm not in _ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
