"""Approximate aggregations using fixed-size sketches, for cases where an exact result would shuffle every ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import truncate_to_date
from starloom.operators.columns import drop_null_rows
from starloom.operators.rows import union_by_name
from starloom.operators.skew import find_hot_values
from starloom.reports.sales import get_dated_orders
from starloom.sources.exports import Exports

# A theta sketch retains 2^14 hashes: it is exact below that cardinality, with a standard error of 0.8% above it.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

JOIN_KEYS = (
    ("sales_order_item", "product_id"),
    ("sales_order", "customer_id"),
    ("sales_order", "store_id"),
    ("web_session", "customer_id"),
)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct web customers per day, per month and overall.

    Sessions are scanned once to build daily sketches, which are merged for the monthly and overall counts.
    """
    sessions = drop_null_rows(
        Exports(spark, folder)["web_session"], "customer_id", "started_at"
    )
    daily_sketches = sessions.groupBy(truncate_to_date("started_at").alias("day")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (grain, period)",
    )
    return (
        period_sketches.groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "approx_customers"
            ),
        )
        .drop("period")
    )


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month and channel."""
    return (
        drop_null_rows(get_dated_orders(Exports(spark, folder)), "total_amount")
        .groupBy("order_month", "channel_id")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx(
                "total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
            ).alias("cuts"),
        )
        .selectExpr(
            "order_month",
            "channel_id",
            "order_count",
            "cuts[0] AS p50",
            "cuts[1] AS p90",
            "cuts[2] AS p99",
        )
    )


def approx_hot_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find skewed join keys in at least 1% of a large export's rows, e.g. a best seller, a walk-in account or null."""
    exports = Exports(spark, folder)
    return union_by_name(
        find_hot_values(exports[table], column).selectExpr(
            f"'raw_{table}' AS table_name",
            f"'{column}' AS column_name",
            "value AS id_value",
            "count AS approx_rows",
            "table_rows",
        )
        for table, column in JOIN_KEYS
    )
