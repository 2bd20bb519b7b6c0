"""Test writing WARC files and recovering records from corrupt ones. The records and their corruption are synthetic."""

import datetime as dt
import gzip
import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starloom.llm import warc_records
from starloom.llm.warc_records import serialize_record, format_sha1_digest
from starloom.llm.warc_salvage import read_archives, salvage_archives
from starloom.llm.warc_writer import extract_page_id, write_archives
from tests.llm.support import with_conflicting_columns
from tests.support import sort_rows, rows_of, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def plain(block):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2024"},
        block,
    )


def make_gzip_member(block, level=6):
    return gzip.compress(plain(block), level)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


NOISE = random.Random(0).randbytes(900)
NESTED = NOISE + plain(b"inner") + make_gzip_member(b"inner") + NOISE
# Consecutive segments of one file, each paired with its expected payload or logged corruption reason.
SEGMENT_CASES = [
    (b"leading junk \x1f\x8b\x08 WARC/1.0\r\n", "no version line"),
    (make_gzip_member(b"a"), b"a"),
    (flip_bit(make_gzip_member(NOISE), 300), "corrupt gzip member"),
    (plain(b""), b""),
    (flip_bit(plain(NOISE), 500), "wrong block digest"),
    (plain(NESTED), NESTED),
    (plain(NOISE)[:400], "wrong content length"),
    (make_gzip_member(NESTED, level=0), NESTED),
    (plain(b"x")[:55], "malformed header"),
    (plain(b"b").replace(b"Date: ", b"Date:\r\n\t"), b"b"),
    (gzip.compress(b"not a record") + bytes(5000), "no version line"),
    (make_gzip_member(b"c"), b"c"),
    (make_gzip_member(bytes(20_000)), "over the size limit"),
    (make_gzip_member(b"d"), b"d"),
    (make_gzip_member(NOISE)[:-9], "cut-off gzip member"),
]


@pytest.mark.parametrize("block_bytes", [10**6, 700])
def test_recovers_valid_records_and_logs_all_other_byte_ranges(
    spark, tmp_path, block_bytes
):
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join(segment for segment, _ in SEGMENT_CASES)
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_archives(
        spark, str(tmp_path), block_bytes, max_entry_bytes=10_000
    )
    offset, expected = 0, []
    for segment, outcome in SEGMENT_CASES:
        expected.append(
            (
                offset,
                len(segment),
                *((outcome, None) if isinstance(outcome, bytes) else (None, outcome)),
            )
        )
        offset += len(segment)
    assert (
        rows_of(records_df.select("offset", "length", "payload", "damage")) == expected
    )


BLOCKS = [random.Random(seed).randbytes(450).hex().encode() for seed in range(40)]
RECORDS = [plain(block) for block in BLOCKS]
RECORD_WITHOUT_DIGEST = plain(b"x").replace(b"WARC-Block-Digest", b"Remark")


@pytest.mark.parametrize(
    ("archive", "damage", "blocks"),
    [
        (
            gzip.compress(
                b"".join([*RECORDS, plain(bytes(20_000)), RECORD_WITHOUT_DIGEST])
            ),
            "over the size limit",
            [*BLOCKS, b"x"],
        ),
        (
            gzip.compress(b"".join([*RECORDS, RECORD_WITHOUT_DIGEST]))[:-4],
            "cut-off gzip member",
            BLOCKS,
        ),
        (
            gzip.compress(b"".join(RECORDS[:5]))[:-200],
            "cut-off gzip member",
            BLOCKS[:4],
        ),
        (
            gzip.compress(
                RECORDS[0] + RECORDS[1][:400] + RECORDS[2] + RECORD_WITHOUT_DIGEST
            ),
            "wrong content length",
            BLOCKS[:3:2],
        ),
    ],
    ids=["large record", "large and cut off", "cut off", "damaged inside"],
)
def test_rescues_intact_records_from_quarantined_gzip_member(
    spark, tmp_path, archive, damage, blocks
):
    (tmp_path / "a.warc.gz").write_bytes(plain(b"a") + archive)
    with mock.patch.object(warc_records, "_MAX_HEADER_BYTES", 500):
        records_df = read_archives(
            spark, str(tmp_path), block_bytes=2000, max_entry_bytes=10_000
        )
    assert rows_of(
        records_df.filter("status != 'rescued'").select("status", "length", "damage")
    ) == [
        ("quarantined", len(archive), damage),
        ("recovered", len(plain(b"a")), None),
    ]
    assert rows_of(records_df.filter("status = 'rescued'").select("payload")) == sorted(
        zip(blocks)
    )


@pytest.mark.parametrize("block_bytes", [10**6, 2000])
def test_valid_gzip_member_yields_all_records_regardless_of_size(
    spark, tmp_path, block_bytes
):
    archive = gzip.compress(
        b"".join(RECORDS) + b"".join(RECORDS).replace(b"WARC-Block-Digest", b"Remark")
    )
    (tmp_path / "a.warc.gz").write_bytes(plain(b"a") + archive + make_gzip_member(b"b"))
    expected = [
        ("recovered", block) for block in sorted([b"a", b"b", *BLOCKS, *BLOCKS])
    ]
    for max_entry_bytes in (10_000, 10**6):
        records_df = read_archives(spark, str(tmp_path), block_bytes, max_entry_bytes)
        assert rows_of(records_df.select("status", "payload")) == expected


def test_large_gzip_member_is_fully_validated():
    archive = gzip.compress(plain(bytes(9000)) * 2000)
    records, end = warc_records.read_entry(
        archive + make_gzip_member(b"next"), 0, 10_000
    )
    assert (sum(1 for _ in records), end) == (2000, len(archive))
    with pytest.raises(warc_records.CorruptEntryError, match="corrupt"):
        warc_records.read_entry(flip_bit(archive, len(archive) - 6), 0, 10_000)


def test_salvage_logs_corrupt_ranges_to_quarantine_partition(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(plain(b"a") + b"junk" + plain(b"b"))
    salvage_archives(spark, str(tmp_path / "a.warc"), str(tmp_path / "out"))
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "status=quarantined"))
    assert rows_of(quarantined_df.select("offset", "length")) == [(len(plain(b"a")), 4)]


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, min_revisit_bytes
):
    text = "é\r\n\r\nWARC/1.1\r\n😀"
    large_text = "x" * 2**24
    rows = [
        (2, "u\r\n\r\nv", text),
        (1, None, text),
        (None, "", text),
        (3, "u", None),
        (4, "u", ""),
        (5, "u", large_text),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, *rows, rows[1]), "digest", "first"
    )
    write_archives(pages_df, str(tmp_path / "out"), NOON, min_revisit_bytes)
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC-Type")
            for path in tmp_path.glob("out/*.warc.gz")
        )
        == 7
    )

    id_columns = [
        extract_page_id(F.col("fields")[name])
        for name in ("warc-record-id", "warc-refers-to")
    ]
    records_df = read_archives(spark, str(tmp_path / "out")).select(
        *id_columns, F.length("payload"), "payload_digest"
    )
    stored_pages = [
        (1, None, text),
        (1, None, text),
        (2, 1, text),
        (None, 1, text),
        (3, None, ""),
        (5, None, large_text),
    ]
    expected = [
        (
            page_id,
            original_id,
            0 if original_id else len(html.encode()),
            format_sha1_digest(html.encode()),
        )
        for page_id, original_id, html in [
            *stored_pages,
            (4, None if min_revisit_bytes else 3, ""),
        ]
    ]
    assert rows_of(records_df) == sort_rows(expected)


def test_empty_input_yields_no_records(spark, tmp_path):
    write_archives(table(spark, PAGE_SCHEMA), str(tmp_path / "out"), NOON)
    assert read_archives(spark, str(tmp_path / "out")).count() == 0
