"""Compressed snapshots of a CSV layer. Headers and records are copied verbatim and in order.

Each snapshot is a full copy in a new subdirectory of the snapshot path. It supersedes the previous
snapshot only after its last table is written, so a failed run never destroys the only backup.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import MissingLayerError, StarloomError
from starloom.functions.numbers import total
from starloom.operators.rows import union_by_name
from starloom.session import run_in_parallel
from starloom.sources import files
from starloom.sources.csv_files import require_utf8, write_record_chunks, write_records
from starloom.sources.csv_records import SPLIT_FIELDS_SQL, CsvTable
from starloom.sources.layers import Layer
from starloom.sources.scratch import job_scratch
from starloom.sources.tables import literal_table

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, row_count bigint, column_count int, empty_fields bigint, archive_bytes bigint"
_SNAPSHOT_NUMBER_DIGITS = 10
_ANY_NUMBER = "[0-9]" * _SNAPSHOT_NUMBER_DIGITS
_CONTENTS = "_contents.json"
# Lists the snapshot's tables whose part files are all small enough to decompress in memory.
_SMALL_FILES_MANIFEST = "_in_small_files.json"


def archive_layer(spark: SparkSession, source_dir: str, snapshot_dir: str) -> DataFrame:
    """Copy every CSV table in a directory into a gzip snapshot, which supersedes any older one.

    Returns one row of statistics per table, computed by reading the snapshot back. If there are no
    CSV tables, the result is empty and no snapshot is created.
    """
    if files.is_same_path(spark, source_dir, snapshot_dir):
        raise StarloomError(f"{source_dir} cannot be copied onto itself")
    tables = _load_csv_tables(spark, source_dir)
    empty_report = literal_table(spark, [], _REPORT_SCHEMA)
    if not tables:
        log.warning("there are no CSV tables in %s", source_dir)
        return empty_report
    require_utf8(spark, [table.path for table in tables.values()])
    latest_path = (
        files.find_last_match(spark, files.join_path(snapshot_dir, _ANY_NUMBER)) or "0"
    )
    snapshot = Layer(
        spark,
        files.join_path(
            snapshot_dir,
            str(int(latest_path[-_SNAPSHOT_NUMBER_DIGITS:]) + 1).zfill(
                _SNAPSHOT_NUMBER_DIGITS
            ),
        ),
    )
    copies = _copy(tables, snapshot, "gzip")
    files.write_json(
        spark,
        files.join_path(snapshot.folder, _SMALL_FILES_MANIFEST),
        [name for name in copies if copies[name].in_small_files],
    )
    files.write_json(spark, files.join_path(snapshot.folder, _CONTENTS), list(tables))
    return union_by_name(
        [
            empty_report,
            *run_in_parallel(
                spark, lambda name: _summarize_table(name, copies[name]), tables
            ),
        ]
    )


def restore_layer(spark: SparkSession, snapshot_dir: str, target_dir: str) -> list[str]:
    """Restore the current snapshot into a directory with no existing CSV tables, and return the table names."""
    snapshot_path = _get_current_snapshot(spark, snapshot_dir)
    target = Layer(spark, target_dir)
    small_file_tables = (
        files.read_json(spark, files.join_path(snapshot_path, _SMALL_FILES_MANIFEST))
        or []
    )
    tables = {
        name: replace(table, in_small_files=name in small_file_tables)
        for name, table in _load_csv_tables(spark, snapshot_path).items()
    }
    if files.exists(spark, target_dir) and target.names():
        raise StarloomError(f"{target_dir} already holds tables")
    _copy(tables, target, "none")
    return list(tables)


def list_superseded_snapshots(spark: SparkSession, snapshot_dir: str) -> list[str]:
    """Return the paths of snapshots older than the current one, for a retention job to remove."""
    current_version = _get_current_snapshot(spark, snapshot_dir)[
        -_SNAPSHOT_NUMBER_DIGITS:
    ]
    versions = [
        name
        for name in files.list_names(spark, snapshot_dir)
        if name.isdigit() and len(name) == len(current_version)
    ]
    return [
        files.join_path(snapshot_dir, version)
        for version in versions
        if version < current_version
    ]


def describe_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Count the present, non-empty and distinct non-empty values in each column of each CSV table.

    Fields are treated as raw strings, so the result can be used to validate a restore against its source.
    """
    tables = _load_csv_tables(spark, folder)
    # Encode table and column as a single integer key, since it is shuffled with every distinct value.
    headers = [
        (name, col_idx + 1, header, col_idx * len(tables) + table_idx)
        for table_idx, (name, table) in enumerate(tables.items())
        for col_idx, header in enumerate(table.names)
    ]
    headers_df = literal_table(
        spark, headers, "table_name string, column_no int, header string, field int"
    )
    exploded_dfs = [
        table.records().selectExpr(f"posexplode({SPLIT_FIELDS_SQL}) AS (place, text)")
        for table in tables.values()
    ]
    field_dfs = [
        df.selectExpr(f"place * {len(tables)} + {table_idx} AS field", "text")
        for table_idx, df in enumerate(exploded_dfs)
    ]
    value_counts = (
        union_by_name([literal_table(spark, [], "field int, text string"), *field_dfs])
        .groupBy("field", "text")
        .count()
    )
    stats = value_counts.groupBy("field").agg(
        F.expr("sum(count) AS present_fields"),
        F.expr("sum(IF(text = '', 0, count)) AS filled_fields"),
        F.expr("count_if(text != '') AS distinct_fields"),
    )
    return headers_df.join(stats, "field", "left").drop("field").fillna(0)


def _get_current_snapshot(spark: SparkSession, snapshot_dir: str) -> str:
    manifest_path = files.find_last_match(
        spark, files.join_path(snapshot_dir, _ANY_NUMBER, _CONTENTS)
    )
    if not manifest_path:
        raise MissingLayerError(f"there is no complete snapshot in {snapshot_dir}")
    return manifest_path.rpartition("/")[0]


def _load_csv_tables(spark: SparkSession, folder: str) -> dict[str, CsvTable]:
    layer = Layer(spark, folder)
    layer.require_complete()
    names = layer.names()
    tables = run_in_parallel(
        spark, lambda name: CsvTable.at(spark, layer.path(name)), names
    )
    return {name: table for name, table in zip(names, tables) if table.header}


def _copy(
    tables: Mapping[str, CsvTable], target: Layer, compression: str
) -> dict[str, CsvTable]:
    """Copy tables file by file, or repartition those with large files, and return the copies read from `target`."""

    def copy_table(name: str) -> CsvTable:
        table, path = tables[name], target.path(name)
        all_files_small = not table.has_file_over()
        if all_files_small:
            write_record_chunks(table.file_bodies(), table.header, path, compression)
        else:
            write_records(table.records_by_line(), table.header, path, compression)
        return replace(CsvTable.at(target.spark, path), in_small_files=all_files_small)

    with target.building(), job_scratch(target.spark):
        return dict(zip(tables, run_in_parallel(target.spark, copy_table, tables)))


def _summarize_table(name: str, table: CsvTable) -> DataFrame:
    return table.records().agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(table.names)).alias("column_count"),
        total(F.expr(f"size(filter({SPLIT_FIELDS_SQL}, text -> text = ''))")).alias(
            "empty_fields"
        ),
        F.lit(files.get_size_bytes(table.spark, table.path))
        .cast("bigint")
        .alias("archive_bytes"),
    )
