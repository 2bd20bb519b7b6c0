"""Test incremental refreshes and customer merges on a stored warehouse."""

import duckdb
import pytest
from starloom.incremental.refresh import read_refreshed_tables, refresh_warehouse
from starloom.plans import warehouse_sql
from starloom.session import run_in_parallel
from tests.support import assert_same_rows, rows_of, run_sql, table
from tests.test_builds import (
    SESSION_FILES,
    simulate_csv_round_trip,
    create_layer_folders,
)


def assert_warehouse_matches_exports(spark, warehouse_dir, exports_dir):
    def assert_table_matches(item):
        table_name, df = item
        columns, expected = run_sql(
            getattr(warehouse_sql, table_name.upper()), exports_dir
        )
        assert df.columns == [column for column, _ in columns]
        assert_same_rows(rows_of(df), simulate_csv_round_trip(expected))

    run_in_parallel(
        spark, assert_table_matches, read_refreshed_tables(spark, warehouse_dir).items()
    )


def test_large_batch_is_written_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.sources.stored.PRUNE_FROM_ROWS", 1)
    batch_dir, _, warehouse_dir = create_layer_folders(tmp_path, **SESSION_FILES)
    refresh_warehouse(spark, batch_dir, 1, warehouse_dir)
    assert {
        len(list(parts_dir.iterdir()))
        for parts_dir in tmp_path.glob("warehouse/*/*/parts")
    } == {1}
    sessions_df = read_refreshed_tables(spark, warehouse_dir)[
        "fact_web_sessions"
    ].select("session_key", "customer_key")
    assert rows_of(sessions_df) == [(1, 1), (1, 1), (2, None), (3, None)]
