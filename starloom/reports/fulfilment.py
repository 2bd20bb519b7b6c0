"""Order fulfilment reports: milestones, shipment backlog and transit times."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import MICROS_PER_HOUR, hours_between, micros_between
from starloom.operators.columns import drop_null_rows
from starloom.operators.joins import lookup, merge
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.rows import fill_missing_dates
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize


def order_fulfilment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its milestones. An order is delivered only once all its shipments are."""
    exports = Exports(spark, folder)
    paid_payments = exports.current("payment").filter("status = 'PAID'")
    payments = paid_payments.groupBy("order_id").agg(
        F.min("paid_at").alias("first_paid_at")
    )
    shipments = (
        exports.current("shipment")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS shipment_count"),
            F.expr("min(shipped_at) AS first_shipped_at"),
            F.expr(
                "IF(count(delivered_at) = count(*), max(delivered_at), NULL) AS delivered_at"
            ),
        )
    )
    stage = F.expr(
        """CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN shipment_count > 0 THEN 'shipped'
            WHEN first_paid_at IS NOT NULL THEN 'paid' ELSE 'placed' END"""
    )
    return (
        exports.current("sales_order")
        .select("order_id", "order_date")
        .join(payments, "order_id", "left")
        .join(shipments, "order_id", "left")
        .fillna({"shipment_count": 0})
        .withColumns(
            {
                "stage": stage,
                "hours_to_deliver": hours_between("order_date", "delivered_at"),
            }
        )
    )


def daily_shipment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of shipments sent, delivered and still in transit at end of day."""
    shipments = drop_null_rows(Exports(spark, folder).current("shipment"), "shipped_at")
    events = shipments.filter(
        "delivered_at IS NULL OR delivered_at >= shipped_at"
    ).selectExpr(
        "stack(2, CAST(shipped_at AS DATE), true, CAST(delivered_at AS DATE), false) AS (report_day, is_sent)"
    )
    daily_counts = (
        drop_null_rows(events, "report_day")
        .groupBy("report_day")
        .agg(
            F.expr("count_if(is_sent) AS shipped_count"),
            F.expr("count_if(NOT is_sent) AS delivered_count"),
        )
    )
    return fill_missing_dates(daily_counts, "report_day").selectExpr(
        "*",
        "sum(shipped_count - delivered_count) OVER (ORDER BY report_day) AS in_transit",
    )


def delivery_times_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of transit hours per destination province.

    Transit time is only computed for shipments with both timestamps and `delivered_at >= shipped_at`.
    """
    exports = Exports(spark, folder)
    destinations = lookup(
        exports.current("sales_order"),
        exports.original("address"),
        "shipping_address_id",
        "address_id",
        province_id="province_id",
    )
    shipments = lookup(
        exports.current("shipment"), destinations, "order_id", province_id="province_id"
    )
    transit_micros = F.when(
        F.expr("delivered_at >= shipped_at"),
        micros_between("shipped_at", "delivered_at"),
    )
    counts = materialize(
        shipments.groupBy("province_id", transit_micros.alias("transit")).count()
    )
    totals = counts.groupBy("province_id").agg(
        F.expr("sum(count) AS shipment_count"),
        F.expr("sum(IF(transit IS NULL, 0, count)) AS timed_count"),
        F.expr(f"sum(transit / {MICROS_PER_HOUR} * count) AS total_hours"),
    )
    quantiles = exact_quantiles(
        counts, ["province_id"], "transit", median=Fraction(1, 2), p90=Fraction(9, 10)
    )
    stats = merge(totals, quantiles, "province_id")
    return lookup(
        stats, exports.original("province"), "province_id", province_name="name"
    ).selectExpr(
        "province_id",
        "province_name",
        "shipment_count",
        "timed_count",
        "try_divide(total_hours, timed_count) AS mean_hours",
        f"median / {MICROS_PER_HOUR} AS median_hours",
        f"p90 / {MICROS_PER_HOUR} AS p90_hours",
    )
