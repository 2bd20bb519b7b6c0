"""Writing pages as web archives in which each distinct payload is stored once."""

import datetime as dt
import gzip
import string
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.byte_files import write_terminated_records
from starloom.llm.tables import null_to_empty
from starloom.llm.warc_records import serialize_record, format_sha1_digest
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

COMPRESSION_LEVEL = 3

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame, folder: str, captured_at: dt.datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per row of `page_id`, `url` and `html` into a new folder of `.warc.gz` files.

    Of the pages with the same payload of at least `min_revisit_bytes`, the one with the smallest id
    is a response and the others are revisits of it. All other pages are responses. A null page has
    an empty payload, and a null or empty URL is written as `about:blank`. Repeated rows each get the
    same record, and a null id comes after all others. No other column is read.
    """
    bodies = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    digested = bodies.withColumn("digest", F.sha2("payload", 256))
    groups = digested.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    repeated = (
        groups.agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Stored, the repeated payloads have a known size. If they are few, the pages need not be shuffled.
    marked = lookup(digested, materialize(repeated), "digest")
    date = captured_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(
        ids: pa.Array, urls: pa.Array, payloads: pa.Array, firsts: pa.Array
    ) -> pa.Array:
        rows = zip(*(values.to_pylist() for values in (ids, urls, payloads, firsts)))
        return pa.array(
            [_gzip_without_trailing_zero(_build_record(*row, date)) for row in rows],
            pa.binary(),
        )

    packed = F.arrow_udf(members, "binary")("page_id", "url", "payload", "first")
    write_terminated_records(marked.select(packed), folder, b"\0", ".warc.gz")


def extract_page_id(record_id: Column) -> Column:
    """The page that a record id of these archives stands for."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def _build_record(
    page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str
) -> bytes:
    digest = format_sha1_digest(payload)
    is_revisit = first not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Refers-To": f"<urn:page:{first}:{digest}>" if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """The record as a gzip member, less the zero byte that the file writer puts after each value.

    A member ends with the highest byte of its content's length. Where that is not zero, an empty member follows.
    """
    member = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
