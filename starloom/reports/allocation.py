"""Allocate payments to order items so that collected revenue can be reported by product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import to_cents
from starloom.operators.columns import drop_null_rows
from starloom.operators.joins import lookup
from starloom.operators.rows import union_by_name
from starloom.operators.running import RunningAggregate, with_running_by_integer
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize


def allocate_payments(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each order's paid total to its items in whole cents using the largest-remainder method.

    The paid total is the sum of the PAID payments. Items with a positive quantity and price get pro rata
    shares by value, rounded down. Leftover cents go to the largest remainders, with ties going to the
    lower ID. An order with no eligible items gets one row with a null item ID, so an order's
    `allocated_cents` always sum to its paid total.
    """
    payments_by_order = (
        drop_null_rows(payments, "order_id")
        .filter("status = 'PAID'")
        .groupBy("order_id")
    )
    paid_totals = payments_by_order.agg(
        F.sum(to_cents("amount")).alias("takings")
    ).filter("takings != 0")
    eligible_items = items.withColumn("price", to_cents("unit_price")).filter(
        "quantity > 0 AND price > 0"
    )
    weighted_items = eligible_items.selectExpr(
        "order_id", "order_item_id", "product_id", "quantity * price AS weight"
    )
    orders = materialize(
        lookup(
            paid_totals,
            weighted_items.groupBy("order_id").agg(F.sum("weight").alias("whole")),
            "order_id",
        )
    )

    numerator_sql = "CAST(abs(takings) AS DECIMAL(19, 0)) * weight"
    shares = drop_null_rows(
        lookup(weighted_items, orders, "order_id"), "takings"
    ).selectExpr(
        "*",
        f"{numerator_sql} DIV whole AS rounded",
        f"bigint({numerator_sql} % whole) AS remainder",
    )
    allocated = _with_extra_cent(materialize(shares)).selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "IF(takings < 0, -1, 1) * (rounded + int(extra)) AS allocated_cents",
    )
    return union_by_name(
        [
            allocated,
            orders.filter("whole IS NULL").selectExpr(
                "order_id", "takings AS allocated_cents"
            ),
        ]
    )


def allocate_payments_to_items(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments across its items in whole cents."""
    exports = Exports(spark, folder)
    return allocate_payments(
        exports.current("payment"), exports.current("sales_order_item")
    )


def _with_extra_cent(shares: DataFrame) -> DataFrame:
    """Flag the items that get an `extra` cent, without sorting all of an order's items in a single partition.

    Items with equal remainders are ranked as a group. Item IDs break ties only in the group where the
    leftover cents run out.
    """
    leftover_cents = shares.groupBy("order_id").agg(
        F.expr("abs(first(takings)) - sum(rounded) AS leftover")
    )
    tie_groups = shares.groupBy("order_id", "remainder").agg(F.count("*").alias("tied"))
    ranked = with_running_by_integer(
        materialize(tie_groups),
        ["order_id"],
        "remainder",
        larger=RunningAggregate("sum", "tied", ahead=True),
    )
    available_cents = lookup(ranked, leftover_cents, "order_id").selectExpr(
        "order_id", "remainder", "tied", "leftover - coalesce(larger, 0) AS spare"
    )
    items = materialize(shares.join(available_cents, ["order_id", "remainder"]))
    needs_tiebreak = F.expr("spare BETWEEN 1 AND tied - 1")
    ranked_ties = with_running_by_integer(
        items.filter(needs_tiebreak),
        ["order_id"],
        "order_item_id",
        ahead=RunningAggregate("sum", "1L"),
    )
    return union_by_name([items.filter(~needs_tiebreak), ranked_ties]).withColumn(
        "extra", F.expr("coalesce(ahead, 0) < spare")
    )
