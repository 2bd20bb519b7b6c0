"""Test stored tables and the incremental loads that merge new exports into them."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starloom.errors import MissingTableError, StarloomError, VersionOrderError
from starloom.incremental.history import remap_keys, build_scd2_dimension
from starloom.incremental.loads import append_fact, merge_updates, upsert_dimension
from starloom.incremental.merges import prune_lookups
from starloom.sources import scratch, stored
from starloom.sources.stored import StoredTable
from tests.support import at, make_export_df, rows_of, stop_before_commit, table

ID_VALUE_SCHEMA = "id bigint, value string"


def test_later_commits_upsert_or_delete_by_key(spark, tmp_path):
    with pytest.raises(MissingTableError):
        StoredTable(spark, tmp_path)
    keyed_table = StoredTable(spark, tmp_path, ID_VALUE_SCHEMA, ["id"])
    assert rows_of(keyed_table.read()) == []
    keyed_table.commit(
        0, table(spark, ID_VALUE_SCHEMA, (1, "a"), (2, "b"), (3, "c"), (None, "d"))
    )
    keyed_table.commit(
        5,
        table(spark, ID_VALUE_SCHEMA, (1, None), (2, "gone"), (None, "e")),
        removed="id <=> 2",
    )

    reopened_table = StoredTable(spark, tmp_path)
    assert rows_of(reopened_table.read()) == [(1, None), (3, "c"), (None, "e")]
    assert rows_of(
        reopened_table.read(table(spark, "id bigint", (1,), (2,)), before=5)
    ) == [(1, "a"), (2, "b")]


def test_commit_is_idempotent_and_rejects_out_of_order_versions(spark, tmp_path):
    append_table = StoredTable(spark, tmp_path, ID_VALUE_SCHEMA)
    append_table.commit(2, table(spark, ID_VALUE_SCHEMA, (1, "first try")))
    assert (
        rows_of(
            append_table.commit(2, table(spark, ID_VALUE_SCHEMA, (1, "second try")))
        )
        == rows_of(append_table.read())
        == [(1, "first try")]
    )
    with pytest.raises(VersionOrderError):
        append_table.commit(1, table(spark, ID_VALUE_SCHEMA, (9, "late")))


def test_compaction_preserves_rows_and_limits_part_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PARTS", 3)
    monkeypatch.setattr(stored, "PRUNE_FROM_ROWS", 0)
    keyed_table = StoredTable(spark, tmp_path / "full", ID_VALUE_SCHEMA, ["id"])
    expected = {row_id: "old" for row_id in range(8)}
    keyed_table.commit(0, table(spark, ID_VALUE_SCHEMA, *expected.items()))
    for version in range(1, 8):
        keyed_table.commit(
            version,
            table(spark, ID_VALUE_SCHEMA, (version, "gone"), (version + 10, "new")),
            removed="value = 'gone'",
        )
        del expected[version]
        expected[version + 10] = "new"
        assert rows_of(keyed_table.read()) == sorted(expected.items())

    unused_folders = [Path(folder).name for folder in keyed_table.unused_folders()]
    shutil.copytree(
        tmp_path / "full",
        tmp_path / "lean",
        ignore=shutil.ignore_patterns(*unused_folders),
    )
    assert len(list((tmp_path / "lean/parts").iterdir())) <= 5
    ids_df = table(spark, "id bigint", (0,), (1,), (17,), (None,))
    assert rows_of(StoredTable(spark, tmp_path / "lean").read(ids_df)) == [
        (0, "old"),
        (17, "new"),
    ]


def test_pruning_preserves_timestamp_ntz_values(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "PRUNE_FROM_ROWS", 0)
    schema = "hour timestamp_ntz"
    hours = [(at(f"2024-03-10 0{hour}:00"),) for hour in range(9)]
    append_table = StoredTable(spark, tmp_path, schema)
    append_table.commit(0, table(spark, schema, *hours))
    assert rows_of(append_table.read(table(spark, schema, *hours[2:4]))) == hours[2:4]
    assert rows_of(append_table.read(table(spark, schema))) == []


def test_batch_with_late_arriving_id_reads_only_matching_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "PRUNE_FROM_ROWS", 0)
    ids = [partition << stored.ID_RUN_BITS for partition in range(10)]
    append_table = StoredTable(spark, tmp_path, "id bigint")
    append_table.commit(0, table(spark, "id bigint", *zip(ids)))
    pruned_files = list(tmp_path.glob("parts/*/_slot=[1-8]/*.parquet"))
    for path in pruned_files:
        path.write_text("made unreadable for the test")
    assert len(pruned_files) == 8
    assert rows_of(
        append_table.read(table(spark, "id bigint", (ids[0],), (ids[-1],)))
    ) == [(ids[0],), (ids[-1],)]


def test_large_lookup_is_pruned_to_batch_ids(spark):
    dimension_df = spark.range(2_000_000).selectExpr("id", "id + 1 AS key")
    lookups = prune_lookups(
        table(spark, "id bigint", (5,), (5,), (None,), (-1,)),
        {"id": dimension_df, "absent": dimension_df},
    )
    assert {name: rows_of(df) for name, df in lookups.items()} == {"id": [(5, 6)]}


def test_upsert_overwrites_attributes_and_preserves_surrogate_keys(spark, tmp_path):
    def upsert(*rows, load_no=2):
        return rows_of(
            upsert_dimension(
                make_export_df(spark, ID_VALUE_SCHEMA, *rows),
                str(tmp_path),
                "thing",
                "id",
                load_no,
            )
        )

    initial_rows = [(1, 7, "a"), (2, 5, "b"), (3, 6, None)]
    for _ in range(2):
        assert upsert((7, "a"), (5, "b"), (7, "ignored"), (6, None), load_no=1) == [
            (*row, "inserted") for row in initial_rows
        ]

    updates = [(9, "x"), (5, "changed"), (8, "y"), (9, "z"), (5, None), (6, None)]
    with stop_before_commit(1):
        upsert(*updates)
    with pytest.raises((PySparkException, Py4JJavaError), match="null id"):
        upsert((None, "nobody"))
    assert rows_of(StoredTable(spark, tmp_path).read()) == initial_rows

    merged_rows = [(1, 7, "a"), (2, 5, None), (3, 6, None), (4, 9, "z"), (5, 8, "y")]
    actions = ["kept", "updated", "kept", "inserted", "inserted"]
    assert upsert(*updates) == [
        (*row, action) for row, action in zip(merged_rows, actions)
    ]
    assert upsert(*updates, load_no=3) == [(*row, "kept") for row in merged_rows]


def test_append_fact_continues_key_sequence_and_is_idempotent(spark, tmp_path):
    def append(load_no, *rows):
        return rows_of(
            append_fact(
                make_export_df(spark, "nps_id bigint, score bigint", *rows),
                str(tmp_path),
                "fact_nps",
                load_no,
                {},
            )
        )

    append(1, (30, 9), (10, 8))
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    second_batch = [(20, 7), (30, 6), (None, 5), (20, 4)]
    with stop_before_commit(2):
        append(2, *second_batch)
    expected = [(1, 6, 2), (1, 9, 1), (2, 8, 1), (3, 4, 2), (3, 7, 2), (None, 5, 2)]
    assert append(2, *second_batch) == append(2, *second_batch) == expected
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}


def test_merge_updates_is_order_independent_and_quarantines_null_ids_once(
    spark, tmp_path
):
    schema = f"src_pos bigint, {ID_VALUE_SCHEMA}"
    older_df = table(
        spark, schema, (1, 1, "pending"), (2, 2, "pending"), (3, None, "lost")
    )
    newer_df = table(spark, schema, (4, 1, "paid"), (5, 1, None))
    for batch_df in (newer_df, older_df, older_df):
        current_df = merge_updates(
            batch_df, str(tmp_path / "current"), str(tmp_path / "quarantine"), "id"
        )
    assert rows_of(current_df) == [(1, None, 5), (2, "pending", 2)]
    assert rows_of(StoredTable(spark, tmp_path / "quarantine").read()) == [
        (3, None, "lost")
    ]


def test_scd2_creates_new_version_when_value_reverts(spark):
    days = [at(f"2024-01-0{day}") for day in range(1, 5)]
    changes = [
        (None, days[0]),
        ("overruled", days[1]),
        (None, days[1]),
        ("b", days[2]),
        (None, days[3]),
        ("x", None),
    ]
    changes_df = make_export_df(
        spark,
        f"{ID_VALUE_SCHEMA}, since timestamp_ntz",
        *((1, *change) for change in changes),
    )
    assert rows_of(build_scd2_dimension(changes_df, "id", "since", ["value"])) == [
        (1, 1, None, days[0], days[2], False),
        (1, 2, "b", days[2], days[3], False),
        (1, 3, None, days[3], None, True),
    ]


def test_keys_are_remapped_between_builds(spark):
    previous_df, current_df = (
        make_export_df(spark, "id bigint", *zip(ids)) for ids in ([1, 2, 3], [1, 4, 2])
    )
    expected = [
        (1, 1, 1, "same"),
        (2, 2, 3, "moved"),
        (3, 3, None, "dropped"),
        (4, None, 2, "added"),
    ]
    assert rows_of(remap_keys(previous_df, current_df, "id")) == expected


def test_scratch_folder_uses_configured_dir_and_requires_shared_storage_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "test.checkpoint.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    session = spark.newSession()
    with pytest.raises(StarloomError, match="all executors share"):
        scratch.create_scratch_folder(session)
    session.conf.set("test.checkpoint.dir", str(tmp_path))
    assert Path(scratch.create_scratch_folder(session)).parent == tmp_path
