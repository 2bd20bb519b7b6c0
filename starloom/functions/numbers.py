"""Column expressions for monetary amounts and sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount_column: str) -> Column:
    """Convert an amount column to integer cents, rounding half away from zero."""
    scaled = F.col(amount_column) * 100
    # Decimal arithmetic is slow and only affects the result near a half-cent tie.
    is_far_from_tie = F.abs(scaled - F.rint(scaled)) < 0.49
    return F.rint(
        F.when(is_far_from_tie, scaled).otherwise(F.round(amount_column, 2) * 100)
    ).cast("bigint")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
