"""Data skew detection: find the few values that dominate a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import project
from starloom.operators.rows import estimate_size_bytes

HOT_PERCENT = 1
HASH_BUCKETS = 4096
# Skip the skew check for id columns smaller than this, as they fit in one task regardless of skew.
CHECK_FROM_BYTES = 2**20


def find_hot_values(rows: DataFrame, name: str) -> DataFrame:
    """Return each `value` of a column, including null, whose `count` is at least `HOT_PERCENT`% of `table_rows`.

    The first pass counts rows per hash bucket. A hot value must be in a hot bucket, and there are
    at most 100 of those, so the second pass counts only the few values that fall into them.
    """
    values = (
        project(rows, [name])
        .toDF("value")
        .withColumn("bucket", F.pmod(F.xxhash64("value"), HASH_BUCKETS))
    )
    is_hot = f"count * 100 >= table_rows * {HOT_PERCENT}"
    bucket_counts = (
        values.groupBy("bucket")
        .count()
        .selectExpr("*", "sum(count) OVER () AS table_rows")
    )
    candidates = values.join(
        F.broadcast(bucket_counts.filter(is_hot).drop("count")), "bucket"
    )
    return candidates.groupBy("value", "table_rows").count().filter(is_hot)


def find_skewed_ids(rows: DataFrame, id_column: str) -> list:
    """Return up to 100 ids with too many rows for one task. For large tables, this scans the id column."""
    if estimate_size_bytes(project(rows, [id_column])) < CHECK_FROM_BYTES:
        return []
    return [
        row.value
        for row in find_hot_values(rows, id_column).filter("count > 1").collect()
    ]
