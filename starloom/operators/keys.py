"""Gapless surrogate keys in order of first appearance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import POSITION_COLUMN, drop_null_rows, project, quoted
from starloom.operators.dedupe import keep_first
from starloom.operators.running import RunningAggregate, with_running_by_integer


def with_row_number(
    df: DataFrame, output_column: str, order: str = POSITION_COLUMN, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start` as `output_column`, ordered by the unique integer column `order`."""
    counted = with_running_by_integer(
        df, [], order, **{output_column: RunningAggregate("sum", "1L")}
    )
    return counted.withColumn(
        output_column, F.expr(f"coalesce({quoted(output_column)}, 0) + {start}")
    )


def get_first_positions(df: DataFrame, id_column: str) -> DataFrame:
    """Return each distinct non-null id with the position at which it first appears."""
    return keep_first(
        drop_null_rows(project(df, [id_column, POSITION_COLUMN]), id_column), id_column
    )


def build_key_map(
    df: DataFrame, id_column: str, key_column: str, start: int = 1
) -> DataFrame:
    """Map the distinct non-null ids to the surrogate keys `start`, `start + 1`, ... by first appearance."""
    return with_row_number(
        get_first_positions(df, id_column), key_column, start=start
    ).drop(POSITION_COLUMN)
