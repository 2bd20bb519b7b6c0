"""Deduplicate to one complete row per id, chosen by source order.

These functions use aggregations rather than windows: each input partition shuffles at most one row
per id, so an id with millions of duplicates causes no skew. With a single order column, columns that
the caller never uses are pruned at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import (
    POSITION_COLUMN,
    drop_null_rows,
    project,
    quoted,
    require_columns,
)


def keep_first(
    rows: DataFrame, *id_columns: str, order: Sequence[str] = (POSITION_COLUMN,)
) -> DataFrame:
    """Keep the first row by `order` for each id, including its null values. Null ids form one group.

    `order` must have no ties between distinct rows with the same id.
    """
    return _deduplicate(rows, id_columns, order, "min")


def keep_last(
    rows: DataFrame, *id_columns: str, order: Sequence[str] = (POSITION_COLUMN,)
) -> DataFrame:
    """Like `keep_first`, but keep the last row, including its null values."""
    return _deduplicate(rows, id_columns, order, "max")


def originals(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the first row for each non-null id."""
    return keep_first(drop_null_rows(rows, id_column), id_column)


def latest(rows: DataFrame, id_column: str) -> DataFrame:
    """Return the last row for each non-null id, which is the record's current state."""
    return keep_last(drop_null_rows(rows, id_column), id_column)


def _deduplicate(
    rows: DataFrame, id_columns: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    require_columns(rows, [*id_columns, *order])
    grouped = rows.groupBy(*map(quoted, id_columns))
    value_columns = [quoted(name) for name in rows.columns if name not in id_columns]
    sort_key = ", ".join(map(quoted, order))
    if len(order) > 1:
        # Comparing structs is slow, so it is done once per row rather than once per column.
        deduplicated = grouped.agg(
            F.expr(
                f"{agg_func}_by(struct({', '.join(value_columns)}), struct({sort_key})) AS _row"
            )
        )
        return project(
            deduplicated.select(*map(quoted, id_columns), "_row.*"), rows.columns
        )
    agg_exprs = {
        name: (
            f"{agg_func}({name})"
            if name == sort_key
            else f"{agg_func}_by({name}, {sort_key})"
        )
        for name in value_columns
    }
    return project(
        grouped.agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())),
        rows.columns,
    )
