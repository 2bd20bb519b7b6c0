"""Schema inference for CSV exports without a declared schema, based on a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.columns import quoted
from starloom.sources.csv_files import read_csv, cast_columns

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# 0 for a 64-bit integer, 1 for any other number, 2 for other text, and null for an empty field.
_TYPE_RANK_SQL = f"""CASE
    WHEN {{text}} RLIKE r'{_INTEGER}' AND try_cast({{text}} AS BIGINT) IS NOT NULL THEN 0
    WHEN {{text}} RLIKE r'{_DECIMAL}' THEN 1
    WHEN {{text}} IS NOT NULL THEN 2
END"""


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Return one row per string column with its null count and the narrowest type that fits its values.

    The types are `bigint`, `double` and `string`; an all-null column is inferred as `double`.
    All columns are scanned in a single pass, and one nonconforming value is enough to widen the type.
    """
    column_profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count_if({quoted(name)} IS NULL) AS empty_fields"),
            F.expr(
                f"array('bigint', 'double', 'string')[coalesce(max({_TYPE_RANK_SQL.format(text=quoted(name))}), 1)]"
            ).alias("inferred_type"),
        )
        for name in raw_df.columns
    ]
    return raw_df.agg(F.array(*column_profiles).alias("verdicts")).selectExpr(
        "inline(verdicts)"
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table with inferred types. Numeric codes lose their leading zeros, so prefer declared types."""
    raw_df = read_csv(spark, path)
    return cast_columns(
        raw_df,
        {row.column_name: row.inferred_type for row in infer_types(raw_df).collect()},
    )
