"""Running sums, minima and maxima that avoid sorting a whole group in one task.

Spark processes each window partition in a single task. That does not scale to a global ordering or
to a skewed group, such as a walk-in customer who accounts for a third of a table. This module splits
the sort key into ranges called *slots* instead. Rows are first aggregated per slot. Applying the same
running aggregate to those few totals gives each slot's carry-over from the other slots, which is
prepended to the slot as one extra row. Windows over the full data are then partitioned by group and
slot.

A slot is a pure function of the row, so results do not depend on partitioning or task retries, and
no action runs while the plan is built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_seconds
from starloom.operators.columns import quoted
from starloom.operators.rows import estimate_size_bytes

# Slots span 2^18 integers and are grouped 2^23 at a time. That leaves 23 bits of a 64-bit integer for
# the last level, so no window partition exceeds 2^23 rows, however the values are distributed.
INTEGER_SLOT_BITS = (18, 23)
# Minimum input size in bytes at which each level is worth its two shuffles. A small lookup table
# needs none, and the slot totals of a table that one task could read need no further grouping.
LEVEL_FROM_BYTES = (64 * 2**10, 128 * 2**20)
# Slots span 2^12 seconds, a little over an hour, so a group has at most 7,700 slots per year.
TIME_SLOT_BITS = (12,)


@dataclass(frozen=True)
class RunningAggregate:
    """The sum, minimum or maximum of the SQL expression `value` over all preceding rows.

    With `ahead`, the following rows are aggregated instead. The current row is always excluded, and
    the result is null if there are no values to aggregate.
    """

    combine: Literal["sum", "min", "max"]
    value: str
    ahead: bool = False


def with_running_by_integer(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by an integer column, which must be non-null and unique within its group."""
    size_bytes = estimate_size_bytes(rows)
    slot_bits = [
        bits
        for bits, threshold in zip(INTEGER_SLOT_BITS, LEVEL_FROM_BYTES)
        if size_bytes >= threshold
    ]
    return _with_running_aggregates(
        rows,
        group_columns,
        F.expr(f"CAST({quoted(order)} AS BIGINT)"),
        [order],
        aggregates,
        slot_bits,
    )


def with_running_by_time(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates ordered by `order`: a non-null timestamp column followed by any tiebreakers."""
    return _with_running_aggregates(
        rows, group_columns, epoch_seconds(order[0]), order, aggregates, TIME_SLOT_BITS
    )


def _with_running_aggregates(
    rows: DataFrame,
    group_columns: Sequence[str],
    ordinal: Column,
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slot_bits: Sequence[int],
) -> DataFrame:
    inputs = rows.withColumns(
        {
            "_ordinal": ordinal,
            **{name: F.expr(agg.value) for name, agg in aggregates.items()},
        }
    )
    group_columns, order = [quoted(name) for name in group_columns], [
        quoted(name) for name in order
    ]
    return _aggregate_by_slots(
        inputs, group_columns, "_ordinal", order, aggregates, slot_bits
    ).drop("_ordinal")


def _aggregate_by_slots(
    rows: DataFrame,
    group_columns: list[str],
    ordinal: str,
    order: list[str],
    aggregates: Mapping[str, RunningAggregate],
    slot_bits: Sequence[int],
) -> DataFrame:
    if not slot_bits:
        return _aggregate_over_window(rows, group_columns, [], order, aggregates)
    slot = f"_slot_{len(slot_bits)}"
    slotted = rows.selectExpr("*", f"shiftright({ordinal}, {slot_bits[0]}) AS {slot}")
    slot_totals = slotted.groupBy(*group_columns, slot).agg(
        *(
            F.expr(f"{agg.combine}({quoted(name)}) AS {quoted(name)}")
            for name, agg in aggregates.items()
        )
    )
    carry_over = _aggregate_by_slots(
        slot_totals, group_columns, slot, [slot], aggregates, slot_bits[1:]
    ).selectExpr("*", "true AS _inherited")
    combined = slotted.unionByName(carry_over, allowMissingColumns=True)
    result = _aggregate_over_window(
        combined, [*group_columns, slot], ["_inherited NULLS LAST"], order, aggregates
    )
    return result.filter("_inherited IS NULL").drop(slot, "_inherited")


def _aggregate_over_window(
    rows: DataFrame,
    group_columns: list[str],
    order_prefix: list[str],
    order: list[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    partition_clause = (
        f"PARTITION BY {', '.join(group_columns)}" if group_columns else ""
    )

    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        ordering = ", ".join(
            order_prefix + [f"{term} DESC" if agg.ahead else term for term in order]
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return F.expr(
            f"{agg.combine}({quoted(name)}) OVER ({partition_clause} ORDER BY {ordering} {frame})"
        )

    return rows.withColumns(
        {name: build_window_expr(name, agg) for name, agg in aggregates.items()}
    )
