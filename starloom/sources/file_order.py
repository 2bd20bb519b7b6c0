"""Recover the source row order of files that have no position column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import quoted
from starloom.sources.scratch import materialize

FILE = "_file"


def file_order() -> Column:
    """Return the sort key that orders `FILE` by name."""
    # Paths are percent-encoded, which would sort a space after an exclamation mark.
    return F.url_decode(F.replace(FILE, F.lit("+"), F.lit("%2B")))


def number_in_file_order(scan_df: DataFrame, output_column: str) -> DataFrame:
    """Add each row's `FILE` and a 1-based row number, ordered by file name and then position in the file.

    `scan_df` must come directly from a file reader. A row's number is its position within its split plus
    the row count of all earlier splits, so only the per-split counts need sorting.
    """
    split_columns = [FILE, "_offset"]
    metadata_exprs = (
        f"_metadata.file_path AS {FILE}",
        "_metadata.file_block_start AS _offset",
    )
    # Materialize once, because two scans of the same files may produce different splits.
    df = materialize(
        scan_df.selectExpr(
            *metadata_exprs, "monotonically_increasing_id() AS _serial", "*"
        )
    )
    return number_across_splits(df, split_columns, "_serial").selectExpr(
        FILE, f"_serial AS {quoted(output_column)}", *map(quoted, scan_df.columns)
    )


def number_across_splits(
    df: DataFrame, split_columns: list[str], sequence_column: str
) -> DataFrame:
    """Convert `sequence_column`, which must be consecutive within each split, to a global 1-based row number.

    `split_columns` is `FILE`, followed by any columns that order the splits of a file.
    """
    split_stats_df = df.groupBy(*split_columns).agg(
        F.count("*").alias("_rows"), F.max(sequence_column).alias("_last_serial")
    )
    window = Window.orderBy(file_order(), *split_columns[1:])
    # Materialize so Spark knows this table's actual size and broadcasts it instead of shuffling `df`.
    offsets_df = materialize(
        split_stats_df.select(
            *split_columns,
            (F.sum("_rows").over(window) - F.col("_last_serial")).alias("_shift"),
        )
    )
    return (
        df.join(offsets_df, split_columns)
        .withColumn(sequence_column, F.col(sequence_column) + F.col("_shift"))
        .drop("_shift")
    )
