"""Tests for CSV reading, writing, row numbering, type inference and archiving.

The edge-case and malformed values in these files are synthetic test data.
"""

import csv
import gzip
import io
import itertools
import random
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starloom.errors import MissingLayerError, StarloomError, UnclosedQuoteError
from starloom.session import run_in_parallel
from starloom.sources.archive import (
    archive_layer,
    describe_fields,
    restore_layer,
    list_superseded_snapshots,
)
from starloom.sources.csv_files import CsvOptions, read_csv, read_written_csv, write_csv
from starloom.sources.inference import infer_types, read_csv_inferred
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import at, sort_rows, rows_of, settings, table

READ_ERRORS = (PySparkException, Py4JJavaError)
SPLIT_READ_OPTIONS = CsvOptions(whole_file_bytes=0)
# Each case is (file content, expected columns, expected rows).
EDGE_CASE_FILES = [
    ('id,t\n1,"a\rb,c"\n', ["id", "t"], [("1", "a\rb,c")]),
    ('id,t\n1,"a\rb"', ["id", "t"], [("1", "a\rb")]),
    ("t\n  \n\na\n", ["t"], [("  ",), ("a",)]),
    ("id,t\n1,a\r\n2,b\rc\n", ["id", "t"], [("1", "a"), ("2", "b\rc")]),
    ("id,t\n1,a\n \n2,\n", ["id", "t"], [("1", "a"), ("2", None)]),
    ('id,"t\nu"\r\nid,"t\nu"\r\n', ["id", "t\nu"], [("id", "t\nu")]),
    ('\ufeff\n \n"id",t\n1,"a\r\n\r\n"\n', ["id", "t"], [("1", "a\r\n\r\n")]),
]


def write_csv_file(directory, content, filename="table.csv"):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_bytes(content.encode())
    return str(directory / filename)


def generate_edge_case_texts(count):
    rng = random.Random(8)
    tokens = ['"', ",", "\n", "\r", "\r\n", "\\", " ", "\t", "#", "a", "é", "🌿"]
    return [
        *EDGE_CASE_TEXTS,
        "x" * 20_000,
        *("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)),
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    timestamps = [at("2024-03-10 02:30:00.000001"), at("0001-01-01"), None]
    rows = [
        (text, 2**63 - 1 - n, n * 1e7 + 0.1, timestamps[n % 3], text)
        for n, text in enumerate(generate_edge_case_texts(400))
    ]
    source_df = table(
        spark,
        "lead string, id bigint, amount double, at timestamp_ntz, `la.st` string",
        *rows,
    )
    path = str(tmp_path / "table.csv")
    write_csv(table(spark, "older string", ("copy",)), path)
    write_csv(source_df, path)
    result_df = read_csv(spark, path, dict(source_df.dtypes))
    assert result_df.dtypes == source_df.dtypes
    assert rows_of(result_df) == rows_of(source_df.replace("", None))
    assert rows_of(
        read_written_csv(spark, path, source_df.columns, dict(source_df.dtypes))
    ) == rows_of(result_df)


def test_readers_agree_on_single_column_with_special_characters_in_name(
    spark, tmp_path
):
    column_name = 'a\r"b",\n'
    path = str(tmp_path / "table.csv")
    texts = [*generate_edge_case_texts(200), "\0", "\ufeff", "\uffff"]
    write_csv(table(spark, "text string", *zip(texts)).toDF(column_name), path)
    expected = sort_rows((text or None,) for text in texts)
    assert (
        rows_of(read_csv(spark, path))
        == rows_of(read_written_csv(spark, path, [column_name], {}))
        == expected
    )


def test_written_files_are_plain_csv(spark, tmp_path):
    df = table(
        spark,
        "id bigint, note string, at timestamp_ntz",
        (None, 'a "b", c', at("2024-01-01 10:00")),
    )
    write_csv(df.coalesce(1), str(tmp_path / "table.csv"))
    [part_file] = (tmp_path / "table.csv").glob("part-*")
    assert part_file.read_text() == 'id,note,at\n,"a ""b"", c",2024-01-01 10:00:00\n'


def test_single_column_null_rows_are_preserved(spark, tmp_path):
    write_csv(table(spark, "name string", ("a",), (None,)), str(tmp_path / "table.csv"))
    assert rows_of(read_csv(spark, str(tmp_path / "table.csv"))) == [("a",), (None,)]


def test_types_apply_by_column_name_and_default_to_string(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        "﻿postal,id,country\r\n0100,9007199254740993.0,NA\r\n,-7,\r\n1, 1.7e1 ,x\r\n",
    )
    result_df = read_csv(spark, path, {"id": "bigint", "absent": "double"})
    assert result_df.dtypes == [
        ("postal", "string"),
        ("id", "bigint"),
        ("country", "string"),
    ]
    assert rows_of(result_df) == [
        ("0100", 2**53 + 1, "NA"),
        ("1", 17, "x"),
        (None, -7, None),
    ]


@pytest.mark.parametrize(
    "record",
    ["1.5,a", "1e-1,a", "seven,a", "9223372036854775808,a", "1,a,surplus", "1"],
)
def test_read_fails_on_malformed_record(spark, tmp_path, record):
    with pytest.raises(READ_ERRORS):
        read_csv(
            spark,
            write_csv_file(tmp_path, f"id,name\n1,a\n{record}\n"),
            {"id": "bigint"},
        ).collect()


def test_read_fails_on_mismatched_part_file_headers(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "one.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "two.csv")
    with pytest.raises(READ_ERRORS):
        read_csv(spark, str(tmp_path)).collect()


def test_rows_are_numbered_by_filename_then_line(spark, tmp_path):
    for filename, first_id, row_count in (
        ("a b.csv", 1, 3),
        ("a!.csv", 4, 500),
        ("b+.csv", 504, 0),
        ("c.csv", 504, 40),
    ):
        write_csv_file(
            tmp_path,
            "id\n" + "".join(f"{first_id + n}\n" for n in range(row_count)),
            filename,
        )
    assert rows_of(read_csv(spark, str(tmp_path), {"id": "bigint"}, "row_no")) == [
        (n, n) for n in range(1, 544)
    ]


@pytest.mark.parametrize(
    "notes",
    [["plain", 'with "quotes", and a comma'], generate_edge_case_texts(300)],
    ids=["lines", "breaks"],
)
def test_split_read_of_large_file_preserves_rows(at_scale, tmp_path, notes):
    rows = [(row_id, notes[row_id % len(notes)] or None) for row_id in range(1, 1500)]
    with open(tmp_path / "table.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    with settings(at_scale, {"spark.sql.files.maxPartitionBytes": "6000"}):
        result_df = read_csv(
            at_scale,
            str(tmp_path / "table.csv"),
            {"id": "bigint"},
            "row_no",
            SPLIT_READ_OPTIONS,
        )
    assert rows_of(result_df) == [(row_id, row_id, note) for row_id, note in rows]


def test_edge_case_files_match_across_whole_file_split_and_directory_reads(
    spark, tmp_path
):
    def check_case(case):
        case_index, options = case
        content, columns, rows = EDGE_CASE_FILES[case_index]
        # Alternate between a single file and a directory containing two copies of it.
        num_copies = 1 + (case_index + bool(options.whole_file_bytes)) % 2
        case_dir = tmp_path / f"{case_index}-{options.whole_file_bytes}"
        paths = [
            write_csv_file(case_dir, content, f"{i}.csv") for i in range(num_copies)
        ]
        result_df = read_csv(
            spark,
            str(case_dir) if num_copies > 1 else paths[0],
            position="n",
            options=options,
        )
        assert result_df.columns == ["n", *columns]
        assert rows_of(result_df) == [
            (n, *row) for n, row in enumerate(rows * num_copies, 1)
        ]

    run_in_parallel(
        spark,
        check_case,
        itertools.product(
            range(len(EDGE_CASE_FILES)), [CsvOptions(), SPLIT_READ_OPTIONS]
        ),
    )


def test_part_files_with_unescaped_quotes_and_newlines_are_splittable(spark, tmp_path):
    rng = random.Random(1)
    fields = ['5" nail', 'x""', "plain", '"a,"', '"\n"', '",""\n"",b\n,"', '"\n""""\n"']
    file_contents = [
        "a,b\n" + "".join(",".join(rng.choices(fields, k=2)) + "\n" for _ in range(400))
        for _ in range(2)
    ]
    for i, content in enumerate(file_contents):
        write_csv_file(tmp_path, content, f"{i}.csv")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        result_df = read_csv(
            spark, str(tmp_path), position="n", options=SPLIT_READ_OPTIONS
        )
    expected = [
        record
        for content in file_contents
        for record in list(csv.reader(io.StringIO(content, newline="")))[1:]
    ]
    assert rows_of(result_df) == [(n, *record) for n, record in enumerate(expected, 1)]
    file_counts_by_dir = Counter(
        path.rpartition("/")[0] for path in result_df.inputFiles()
    )
    assert max(file_counts_by_dir.values()) >= 8


@pytest.mark.parametrize("options", [CsvOptions(), SPLIT_READ_OPTIONS])
def test_read_fails_on_unclosed_quote(spark, tmp_path, options):
    with pytest.raises((*READ_ERRORS, UnclosedQuoteError), match="never closed"):
        read_csv(
            spark, write_csv_file(tmp_path, 'id,note\n1,"a\n2,b\n'), options=options
        ).collect()


def test_blank_and_duplicate_header_names_are_made_unique(spark, tmp_path):
    path = write_csv_file(tmp_path, ",id,ID\n0,1,2\n")
    assert read_csv(spark, path).first().asDict() == {"_0": "0", "id": "1", "ID_2": "2"}


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    columns = {
        "code": ([" 007 ", "+5", ""], "bigint"),
        "huge": (["1", "2", "9223372036854775808"], "double"),
        "amount": (["1.", "-.5e3", "2"], "double"),
        "blank": (["", "", ""], "double"),
        "spaces": (["1", " ", "2"], "string"),
        "day": (["2024-01-01", "", ""], "string"),
        "word": (["1", "NaN", "1d"], "string"),
    }
    records = [columns, *zip(*(values for values, _ in columns.values()))]
    path = write_csv_file(
        tmp_path, "".join(",".join(record) + "\n" for record in records)
    )
    expected = sorted(
        (name, values.count(""), dtype) for name, (values, dtype) in columns.items()
    )
    assert rows_of(infer_types(read_csv(spark, path))) == expected
    assert rows_of(read_csv_inferred(spark, path).select("code", "amount")) == [
        (5, -500.0),
        (7, 1.0),
        (None, 2.0),
    ]


def test_snapshot_round_trip_preserves_fields_and_row_order(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    snapshot_dir = tmp_path / "snapshot"
    restored_dir = tmp_path / "restored"
    notes_csv = 'src_pos,code,note\n2,007," two\nlines "\n1,1.0,\n1,1.0,\n'
    write_csv_file(raw_dir, notes_csv, "notes.csv")
    write_csv_file(raw_dir, "id\n", "empty.csv")
    write_csv_file(raw_dir, "not a table", "readme.txt")
    for filename, row_ids in (
        ("a.csv", range(9, 6, -1)),
        ("b.csv", range(900, 10, -1)),
    ):
        write_csv_file(
            raw_dir / "parts.csv",
            "id\n" + "".join(f"{row_id}\n" for row_id in row_ids),
            filename,
        )

    report = rows_of(archive_layer(spark, str(raw_dir), str(snapshot_dir)))
    assert [row[:4] for row in report] == [
        ("empty", 0, 1, 0),
        ("notes", 3, 3, 2),
        ("parts", 893, 1, 0),
    ]
    assert all(row[4] > 0 for row in report)
    assert [
        gzip.decompress(part_file.read_bytes()).decode()
        for part_file in snapshot_dir.glob("*/notes.csv/part-*")
    ] == [notes_csv]
    assert (raw_dir / "notes.csv").read_text() == notes_csv

    assert restore_layer(spark, str(snapshot_dir), str(restored_dir)) == [
        "empty",
        "notes",
        "parts",
    ]
    original_df, restored_df = (
        read_csv(spark, str(directory / "parts.csv"), position="row_no")
        for directory in (raw_dir, restored_dir)
    )
    assert rows_of(restored_df) == rows_of(original_df)


def test_small_files_are_archived_and_restored_individually_in_filename_order(
    spark, tmp_path, monkeypatch
):
    file_contents = {
        "a b.csv": "id,t\n1,x\n",
        "a!.csv": "id,t\n" + '2,"y\nz"\n' * 90,
        "b+.csv": "id,t\n",
        "c.csv": "id,t\n3\n",
    }
    for filename, content in file_contents.items():
        write_csv_file(tmp_path / "raw/table.csv", content, filename)
    archive_layer(spark, str(tmp_path / "raw"), str(tmp_path / "snapshot"))
    monkeypatch.setattr("starloom.sources.csv_records.COMPRESSION_RATIO", 2**30)
    restore_layer(spark, str(tmp_path / "snapshot"), str(tmp_path / "restored"))
    assert [
        part_file.read_text()
        for part_file in sorted(tmp_path.glob("restored/table.csv/[!.]*"))
    ] == list(file_contents.values())


def test_large_files_are_archived_and_restored_in_order(spark, tmp_path, monkeypatch):
    content = 'id,t\n9,"a\nb"\n1\n5,c\n'
    write_csv_file(tmp_path / "raw", content)
    monkeypatch.setattr(
        "starloom.sources.csv_records.CsvTable.has_file_over", lambda *_: True
    )
    archive_layer(spark, str(tmp_path / "raw"), str(tmp_path / "snapshot"))
    restore_layer(spark, str(tmp_path / "snapshot"), str(tmp_path / "restored"))
    assert [
        part_file.read_text()
        for part_file in tmp_path.glob("restored/table.csv/part-*")
    ] == [content]


def test_new_snapshot_supersedes_previous_snapshot(spark, tmp_path):
    write_csv_file(tmp_path / "old", "src_pos,id\n1,1\n", "gone.csv")
    write_csv_file(tmp_path / "new", "src_pos,id\n1,2\n", "kept.csv")
    for source in ("old", "new"):
        archive_layer(spark, str(tmp_path / source), str(tmp_path / "snapshot"))
    assert restore_layer(
        spark, str(tmp_path / "snapshot"), str(tmp_path / "restored")
    ) == ["kept"]
    previous_snapshot, current_snapshot = sorted((tmp_path / "snapshot").iterdir())
    assert [path.name for path in current_snapshot.glob("*.csv")] == ["kept.csv"]
    assert list_superseded_snapshots(spark, str(tmp_path / "snapshot")) == [
        str(previous_snapshot)
    ]


def test_irregular_headers_and_ragged_records_are_restored_byte_for_byte(
    spark, tmp_path
):
    content = ',name,Name,"t\nu"\r\n1,a\r\n2,a,"",5" nail\n3,b,,"x\r\ny",surplus\n'
    write_csv_file(tmp_path / "raw", content)
    archive_layer(spark, str(tmp_path / "raw"), str(tmp_path / "snapshot"))
    restore_layer(spark, str(tmp_path / "snapshot"), str(tmp_path / "restored"))
    assert [
        part_file.read_bytes()
        for part_file in tmp_path.glob("restored/table.csv/part-*.csv")
    ] == [content.encode()]
    assert [
        row[1:] for row in rows_of(describe_fields(spark, str(tmp_path / "restored")))
    ] == [
        (1, "", 3, 3, 3),
        (2, "name", 3, 3, 2),
        (3, "Name", 2, 0, 0),
        (4, "t\nu", 2, 2, 2),
    ]


def test_archive_skips_empty_layer_and_rejects_invalid_paths(spark, tmp_path):
    assert archive_layer(spark, str(tmp_path), str(tmp_path / "snapshot")).isEmpty()
    assert not (tmp_path / "snapshot").exists()
    with pytest.raises(MissingLayerError):
        archive_layer(spark, str(tmp_path / "absent"), str(tmp_path / "snapshot"))
    with pytest.raises(StarloomError, match="onto itself"):
        archive_layer(spark, str(tmp_path), f"file://{tmp_path}/")
