"""Builders for dimension tables, fact tables and surrogate key lookups."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from starloom.functions.times import parse_timestamp
from starloom.operators.columns import (
    POSITION_COLUMN,
    column,
    select_existing,
    move_keys_first,
    position_columns,
    existing_columns,
    project,
    quoted,
    drop_position_columns,
)
from starloom.operators.dedupe import keep_first, latest
from starloom.operators.joins import lookup
from starloom.operators.keys import with_row_number

# A join function with the same signature and output rows as `lookup`. It may drop the id column.
Lookup = Callable[[DataFrame, DataFrame, str], DataFrame]


def require_non_null_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Add a lazy check that fails any job that reads a null from the id column."""
    checked_id = F.coalesce(
        column(id_column), F.raise_error(f"a dimension row has a null {id_column}")
    )
    return rows.withColumn(id_column, checked_id)


def dimension(rows: DataFrame, name: str, id_column: str) -> DataFrame:
    """Keep the first row per id and assign the surrogate key `<name>_key`, 1..N in order of first appearance.

    The id column is renamed to `<name>_natural_key` in place. A null id fails the job.
    """
    deduplicated_df = keep_first(
        require_non_null_ids(rows, id_column), id_column, order=position_columns(rows)
    )
    return to_dimension_rows(
        with_row_number(deduplicated_df, f"{name}_key"), name, id_column
    )


def dimension_in_place(rows: DataFrame, name: str, id_column: str) -> DataFrame:
    """Like `dimension`, but avoid the deduplication shuffle when the input is already partitioned by id.

    This requires checking ids after deduplication, so a null id only fails a job that reads the natural key.
    """
    deduplicated_df = require_non_null_ids(
        keep_first(rows, id_column, order=position_columns(rows)), id_column
    )
    return to_dimension_rows(
        with_row_number(deduplicated_df, f"{name}_key"), name, id_column
    )


def to_dimension_rows(keyed_df: DataFrame, name: str, id_column: str) -> DataFrame:
    """Rename the id to `<name>_natural_key`, drop position columns and move `<name>_key` first."""
    return move_keys_first(
        drop_position_columns(
            keyed_df.withColumnRenamed(id_column, f"{name}_natural_key")
        ),
        [f"{name}_key"],
    )


def extract_date(
    rows: DataFrame, timestamp_column: str, formats: Sequence[str] = ()
) -> Column:
    """Convert a date, timestamp or string column to a date; strings matching neither ISO nor `formats` become null."""
    if isinstance(rows.schema[timestamp_column].dataType, (DateType, TimestampNTZType)):
        return column(timestamp_column).cast("date")
    return parse_timestamp(column(timestamp_column).cast("string"), *formats).cast(
        "date"
    )


def build_date_dimension(
    rows: DataFrame, timestamp_column: str, formats: Sequence[str] = ()
) -> DataFrame:
    """Return a column's distinct parseable dates as `date`, with `date_key` 1..N in ascending order."""
    dates_df = rows.select(
        extract_date(rows, timestamp_column, formats).alias("date")
    ).distinct()
    # The unpartitioned window stays small, with one row per calendar date. Nulls are dropped after it
    # because an earlier filter would be pushed down to the scan and parse every timestamp twice.
    date_key = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("date"))).cast("bigint")
    )
    return dates_df.select(date_key.alias("date_key"), "date").filter(
        F.col("date").isNotNull()
    )


def with_date_key(
    rows: DataFrame,
    timestamp_column: str,
    dates_df: DataFrame,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Add the parsed `date` and its `date_key` from a date dimension; both are null if parsing fails."""
    dated_df = rows.withColumn("date", extract_date(rows, timestamp_column, formats))
    return project(
        dated_df.join(dates_df, "date", "left"), [*dated_df.columns, "date_key"]
    )


def fact(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    measures: Sequence[str],
    join_fn: Lookup = lookup,
) -> DataFrame:
    """Replace natural ids with surrogate keys, keeping every row.

    `lookups` maps each id column to a lookup table of that id and its surrogate keys. The result has those
    keys, in the order given, followed by the measures. Ids and measures missing from the input are skipped.
    """
    id_columns = existing_columns(rows, lookups)
    fact_df = select_existing(
        rows, dict.fromkeys([POSITION_COLUMN, *id_columns, *measures])
    )
    if (
        id_columns
        and POSITION_COLUMN in fact_df.columns
        and POSITION_COLUMN not in measures
    ):
        # The position is only used here to salt null join keys, so it can be nulled out on all other rows.
        has_null_id = " OR ".join(f"{quoted(name)} IS NULL" for name in id_columns)
        fact_df = fact_df.withColumn(
            POSITION_COLUMN, F.expr(f"IF({has_null_id}, {POSITION_COLUMN}, NULL)")
        )
    for id_column in id_columns:
        fact_df = join_fn(fact_df, lookups[id_column], id_column)
    key_columns = [
        name
        for id_column in id_columns
        for name in lookups[id_column].columns
        if name != id_column
    ]
    return project(fact_df, key_columns + existing_columns(rows, measures))


def build_bridge_lookup(
    parent_df: DataFrame,
    id_column: str,
    lookups: Mapping[str, DataFrame],
    join_fn: Lookup = lookup,
) -> DataFrame:
    """Map each parent id to the surrogate keys of its last row, which its child rows inherit."""
    return move_keys_first(
        fact(latest(parent_df, id_column), lookups, [id_column], join_fn), [id_column]
    )
