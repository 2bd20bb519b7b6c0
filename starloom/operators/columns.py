"""Column helpers and projections that adapt to a DataFrame's schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import MissingColumnError

# A record's position in its export. It determines the first and last row for each id.
POSITION_COLUMN = "src_pos"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, so it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.expr(quoted(name))


def drop_null_rows(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any of the named columns."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def build_prefix_mapping(names: Iterable[str], prefix: str) -> dict[str, str]:
    """Map each name to `prefix + name`, even if it already has a prefix."""
    return {name: prefix + name for name in names}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name = "_" + name
    return name


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise `MissingColumnError` unless `df` has all the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"no column {', '.join(missing)} among {', '.join(df.columns)}"
        )


def project(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, raising `MissingColumnError` if any is missing."""
    names = list(names)
    require_columns(df, names)
    return df if names == df.columns else df.selectExpr(*map(quoted, names))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in `df`, in the order given."""
    return [name for name in names if name in df.columns]


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns that exist, in the order given."""
    return project(df, existing_columns(df, names))


def first_existing_column(df: DataFrame, names: Iterable[str]) -> str | None:
    """Return the first name that exists in `df`, or None. This is a schema check, not a per-row coalesce."""
    return next(iter(existing_columns(df, names)), None)


def move_keys_first(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Move existing key columns to the front, preserving the order of the other columns."""
    key_columns = existing_columns(df, keys)
    return project(
        df, key_columns + [name for name in df.columns if name not in key_columns]
    )


def is_position(name: str) -> bool:
    """Return whether `name` is a source position column, including a prefixed one from a joined parent."""
    return name == POSITION_COLUMN or name.endswith("_" + POSITION_COLUMN)


def position_columns(df: DataFrame) -> list[str]:
    """Return the columns that define source order: the row's own position, then those of joined parents."""
    return sorted(
        filter(is_position, df.columns), key=lambda name: name != POSITION_COLUMN
    )


def drop_position_columns(df: DataFrame) -> DataFrame:
    """Drop the position columns."""
    return df.drop(*position_columns(df))
