"""Reconcile row counts and amounts across layers and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import to_cents, total
from starloom.operators.rows import union_by_name
from starloom.plans.fanout import STAGED_ROWS, FanoutCounter
from starloom.plans.warehouse import FACTS
from starloom.sources.exports import Exports

AMOUNT_EXPR_BY_FACT = {
    "fact_sales_order": "total_amount",
    "fact_payments": "amount",
    "fact_sales_order_item": "quantity * unit_price",
}


def reconcile_raw_with_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare row counts and amounts of three exports with their fact tables, which duplicate parent keys inflate."""
    fanout = FanoutCounter(Exports(spark, folder))
    return union_by_name(
        fanout.counted(FACTS[fact].source).selectExpr(
            f"'{fact}' AS fact_name",
            "count(*) AS raw_rows",
            f"coalesce(sum({STAGED_ROWS}), 0) AS fact_rows",
            f"count_if({STAGED_ROWS} > 1) AS multiplied_rows",
            f"coalesce(sum({amount_expr}), 0) AS raw_amount",
            f"coalesce(sum({amount_expr} * {STAGED_ROWS}), 0) AS fact_amount",
        )
        for fact, amount_expr in AMOUNT_EXPR_BY_FACT.items()
    )


def reconcile_order_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose total in cents differs from the sum of their items or of their PAID payments."""
    exports = Exports(spark, folder)
    order_totals = exports.current("sales_order").select(
        "order_id", to_cents("total_amount").alias("total_cents")
    )
    item_cents = F.col("quantity") * to_cents("unit_price")
    item_totals = (
        exports.current("sales_order_item")
        .groupBy("order_id")
        .agg(total(item_cents).alias("item_cents"))
    )
    settled_payments = exports.current("payment").filter("status = 'PAID'")
    paid_totals = settled_payments.groupBy("order_id").agg(
        total(to_cents("amount")).alias("paid_cents")
    )
    return (
        order_totals.join(item_totals, "order_id", "left")
        .join(paid_totals, "order_id", "left")
        .fillna(0, ["item_cents", "paid_cents"])
        .selectExpr(
            "*",
            "total_cents <=> item_cents AS items_match",
            "total_cents <=> paid_cents AS paid_match",
        )
        .filter("NOT (items_match AND paid_match)")
    )
