"""Product, category and market basket reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import to_cents, total
from starloom.operators.baskets import find_frequent_pairs
from starloom.operators.columns import drop_null_rows, move_keys_first, position_columns
from starloom.operators.dedupe import keep_first
from starloom.operators.graphs import find_ancestors
from starloom.operators.joins import lookup
from starloom.operators.rows import append_null_row
from starloom.plans.staging import Staging
from starloom.reports.sales import get_dated_orders
from starloom.sources.exports import Exports


def monthly_top_products(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return each month's top products by revenue in cents, breaking ties by lowest product id."""
    exports = Exports(spark, folder)
    items = drop_null_rows(
        exports.current("sales_order_item"), "product_id", "quantity", "unit_price"
    )
    dated_items = drop_null_rows(
        lookup(items, get_dated_orders(exports), "order_id", order_month="order_month"),
        "order_month",
    )
    sales = dated_items.groupBy("order_month", "product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * to_cents("unit_price")).alias("revenue_cents"),
    )
    rank = F.expr(
        "row_number() OVER (PARTITION BY order_month ORDER BY revenue_cents DESC, product_id)"
    )
    top_products = sales.withColumn("sales_rank", rank).filter(
        F.col("sales_rank") <= top
    )
    enriched = lookup(
        top_products, exports.original("product"), "product_id", product_name="name"
    )
    return move_keys_first(
        enriched, ["order_month", "sales_rank", "product_id", "product_name"]
    )


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up item sales by category (`total_level` 0), parent category (1) and grand total (2).

    Categories come from the product dimension and are grouped by name.
    """
    exports = Exports(spark, folder)
    staged = Staging(exports)["product"]
    products = keep_first(staged, "product_id", order=position_columns(staged))
    rollup = (
        append_null_row(
            lookup(_aggregate_sales_by_product(exports), products, "product_id")
        )
        .rollup("parent_category_name", "category_name")
        .agg(
            F.bit_count(F.grouping_id()).alias("total_level"),
            *(total(name).alias(name) for name in ("item_count", "units", "revenue")),
        )
    )
    return move_keys_first(
        rollup.filter("item_count > 0 OR total_level = 2"), ["total_level"]
    )


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Build a closure table pairing each category with itself and its ancestors at any depth."""
    categories = Exports(spark, folder).original("product_category")
    closure = lookup(
        find_ancestors(categories, "category_id", "parent_id"),
        categories,
        "ancestor",
        "category_id",
    )
    return closure.selectExpr(
        "node AS category_id",
        "ancestor AS ancestor_id",
        "distance",
        "name AS ancestor_name",
        "parent_id IS NULL AS is_root",
    )


def category_subtree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's direct sales and its total sales including all descendants."""
    exports = Exports(spark, folder)
    category_sales = (
        lookup(
            _aggregate_sales_by_product(exports),
            exports.original("product"),
            "product_id",
            node="category_id",
        )
        .groupBy("node")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    closure = find_ancestors(
        exports.original("product_category"), "category_id", "parent_id"
    )
    return (
        lookup(closure, category_sales, "node")
        .groupBy(F.col("ancestor").alias("category_id"))
        .agg(
            F.count("*").alias("subtree_size"),
            total(F.expr("IF(distance = 0, units, NULL)")).alias("own_units"),
            total("units").alias("subtree_units"),
            total("revenue").alias("subtree_revenue"),
        )
    )


def products_bought_together(
    spark: SparkSession, folder: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift, for cross-selling."""
    pairs = find_frequent_pairs(
        Exports(spark, folder)["sales_order_item"], "order_id", "product_id", min_orders
    )
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )


def _aggregate_sales_by_product(exports: Exports) -> DataFrame:
    return (
        exports.current("sales_order_item")
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("sum(quantity) AS units"),
            F.expr("sum(quantity * unit_price) AS revenue"),
        )
    )
