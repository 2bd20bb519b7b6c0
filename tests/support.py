"""Helpers for building small DataFrames and for comparing a Spark result with DuckDB's."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators import running, skew
from starloom.plans import staging
from starloom.sources import files

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "decimal(38,0)": "DECIMAL(38,0)",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


@contextmanager
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-scale query plans by disabling automatic broadcast joins and small-table optimizations."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        mock.patch.object(running, "LEVEL_FROM_BYTES", (0, 0)),
        mock.patch.object(skew, "CHECK_FROM_BYTES", 0),
        mock.patch.object(staging, "PLAINLY_SMALL_BYTES", 0),
    ):
        yield


@contextmanager
def stop_before_commit(commit_number: int) -> Iterator[None]:
    """Inject and expect a failure at the given commit (1-based), after rows are written but before they are committed."""
    write_json = files.write_json
    commit_counter = itertools.count(1)

    def write_or_fail(*args: object) -> None:
        if next(commit_counter) == commit_number:
            raise InterruptedError("stopped on purpose")
        write_json(*args)

    with mock.patch.object(files, "write_json", write_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def at(timestamp: str) -> dt.datetime:
    """Parse an ISO 8601 timestamp into a datetime."""
    return dt.datetime.fromisoformat(timestamp)


def table(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame from a DDL schema and rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_export_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a small DataFrame with a leading `src_pos` column set to 10, 20, ... in input order."""
    return table(
        spark,
        f"src_pos bigint, {schema}",
        *((10 * row_number, *row) for row_number, row in enumerate(rows, 1)),
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values and then by floats, with nulls last."""

    def sort_key(row: tuple) -> list:
        non_float_keys = [
            (1, 0) if value is None or isinstance(value, float) else (0, value)
            for value in row
        ]
        return non_float_keys + [
            (0, value) if isinstance(value, float) else (1, 0) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(
    sql: str, export_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet exports in a directory and return its schema and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        result = connection.sql(sql)
        return list(zip(result.columns, map(str, result.types))), sort_rows(
            result.fetchall()
        )


def assert_same_rows(actual: list[tuple], expected: Iterable[Sequence]) -> None:
    """Assert that rows match within float tolerance. `actual` must be sorted; `expected` may be in any order."""
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for ours, theirs in zip(actual, expected):
        assert ours == theirs or all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"


def assert_matches_sql(df: DataFrame, sql: str, export_dir: str | Path) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected_schema, expected_rows = run_sql(sql, export_dir)
    assert [
        (name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(rows_of(df), expected_rows)


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-6)
    return ours == theirs
