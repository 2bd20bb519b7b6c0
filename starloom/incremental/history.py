"""History that a full rebuild discards: SCD Type 2 customer versions and surrogate keys from earlier builds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import start_of_day
from starloom.operators.asof import asof_join
from starloom.operators.columns import POSITION_COLUMN, drop_null_rows
from starloom.operators.dedupe import keep_last
from starloom.operators.keys import build_key_map
from starloom.operators.running import RunningAggregate, with_running_by_time
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize

TRACKED_CUSTOMER_ATTRIBUTES = ("full_name", "email", "phone", "status")


def build_scd2_dimension(
    df: DataFrame, id_column: str, effective_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per id and period of unchanged attributes.

    Ties on effective time are resolved by keeping the last exported row. `valid_to` is exclusive and
    null for the current version, so an id's validity periods have no overlaps or gaps.
    """
    changes = drop_null_rows(df, effective_column).select(
        POSITION_COLUMN,
        id_column,
        F.col(effective_column).alias("valid_from"),
        F.struct(*attributes).alias("state"),
    )
    deduplicated = keep_last(changes, id_column, "valid_from")
    with_previous = with_running_by_time(
        deduplicated,
        [id_column],
        ["valid_from"],
        earlier=RunningAggregate("max", "struct(valid_from, state)"),
    )
    version_starts = with_previous.filter("NOT (state <=> earlier.state)").drop(
        "earlier"
    )
    versions = with_running_by_time(
        version_starts,
        [id_column],
        ["valid_from"],
        earlier_versions=RunningAggregate("sum", "1L"),
        valid_to=RunningAggregate("min", "valid_from", ahead=True),
    )
    return versions.selectExpr(
        id_column,
        "CAST(coalesce(earlier_versions, 0) + 1 AS INT) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def remap_keys(
    previous_df: DataFrame, current_df: DataFrame, id_column: str
) -> DataFrame:
    """Map each id's surrogate key from a previous build to the current one, for re-keying old extracts.

    `key_change` is 'added', 'dropped', 'same' or 'moved'.
    """
    old_keys = build_key_map(previous_df, id_column, "old_key")
    new_keys = build_key_map(current_df, id_column, "new_key")
    return old_keys.join(new_keys, id_column, "full").selectExpr(
        "*",
        """CASE WHEN old_key IS NULL THEN 'added' WHEN new_key IS NULL THEN 'dropped'
            WHEN old_key = new_key THEN 'same' ELSE 'moved' END AS key_change""",
    )


def dim_customer_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return every version of each customer with its validity period."""
    customers = Exports(spark, raw_dir)["customer"]
    return build_scd2_dimension(
        customers, "customer_id", "updated_at", TRACKED_CUSTOMER_ATTRIBUTES
    )


def orders_with_customer_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Join each order to its customer's version and status as of the order date.

    The unversioned dimension would attribute every order to the customer's first status. Both columns
    are null if the customer is unknown, the order date is null, or the order predates the first version.
    """
    orders = Exports(spark, raw_dir).current("sales_order")
    versions = dim_customer_history(spark, raw_dir).select(
        "customer_id", "valid_from", "version_no", "status"
    )
    joined = asof_join(
        orders, materialize(versions), "customer_id", "order_date", "valid_from", "held"
    )
    return joined.selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "held.version_no",
        "held.status AS customer_status",
    )


def key_remap_between_builds(
    spark: SparkSession, raw_dir: str, cutoff_date: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Map surrogate keys from a build of the orders placed before `cutoff_date` to their current keys."""
    orders = Exports(spark, raw_dir)["sales_order"]
    return remap_keys(
        orders.filter(F.col("order_date") < start_of_day(cutoff_date)),
        orders,
        "order_id",
    )
