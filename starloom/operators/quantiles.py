"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import column, drop_null_rows
from starloom.operators.running import RunningAggregate, with_running_by_integer


def exact_quantiles(
    counts: DataFrame,
    group_columns: Sequence[str],
    value: str,
    **probabilities: Fraction,
) -> DataFrame:
    """Return each group's value at ascending rank `ceil(probability * n)`, for each named probability.

    `counts` is `df.groupBy(*group_columns, value).count()` for an integer `value`; nulls are ignored.
    Spark's `percentile_disc` would collect all of a group's values in one task's memory.
    """
    running_counts = with_running_by_integer(
        drop_null_rows(counts, value),
        group_columns,
        value,
        below=RunningAggregate("sum", "count"),
        above=RunningAggregate("sum", "count", ahead=True),
    )
    cumulative_count = F.expr("coalesce(below, 0) + count")
    total_count = cumulative_count + F.expr("coalesce(above, 0)")

    def build_quantile_expr(probability: Fraction) -> Column:
        return F.min(
            F.when(
                cumulative_count * probability.denominator
                >= total_count * probability.numerator,
                column(value),
            )
        )

    return running_counts.groupBy(*group_columns).agg(
        *(
            build_quantile_expr(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
