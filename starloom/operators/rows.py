"""Helpers for size estimation, unions, repartitioning, row replication and date gap filling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import quoted

_REPEAT_CHUNK_SIZE = 65_536


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast decisions. It is very large if the size is unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. It does not affect sums, but ensures a cube over empty input has a grand total."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).select()])


def repartition_across_cores(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition to the default parallelism, ahead of a step that greatly expands its input.

    Spark sizes tasks by their input, so it would otherwise give such a step too few tasks.
    """
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_columns
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its value in `count_column`, which must be at least 1, and drop that column."""
    count = quoted(count_column)
    # Explode in two steps, so that a large count never creates a large array.
    chunks = df.selectExpr(
        "*", f"explode(sequence(1, {count}, {_REPEAT_CHUNK_SIZE})) AS _from"
    )
    repeated = chunks.selectExpr(
        "*",
        f"explode(sequence(_from, least(_from + {_REPEAT_CHUNK_SIZE - 1}, {count}))) AS _copy",
    )
    return repeated.drop(count_column, "_from", "_copy")


def fill_missing_dates(
    daily_df: DataFrame, date_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add rows for missing dates between each group's first and last date, with 0 in every measure column.

    `daily_df` has one row per group and date, so the date range bounds the size of a window partition.
    """
    next_date = F.lead(date_column).over(
        Window.partitionBy(*group_columns).orderBy(date_column)
    )
    date_ranges = daily_df.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), date_column)
    )
    all_dates = date_ranges.withColumn(
        "_day", F.explode(F.sequence(date_column, "_until"))
    )
    measure_columns = [
        quoted(name)
        for name in daily_df.columns
        if name != date_column and name not in group_columns
    ]
    return all_dates.selectExpr(
        *map(quoted, group_columns),
        f"_day AS {quoted(date_column)}",
        *(
            f"IF(_day = {quoted(date_column)}, {name}, 0) AS {name}"
            for name in measure_columns
        ),
    )
