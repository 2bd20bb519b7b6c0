"""Sales reports by period, channel, store and province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import to_cents, total
from starloom.functions.text import upper_label
from starloom.functions.times import truncate_to_date, truncate_to_month
from starloom.operators.columns import drop_null_rows, move_keys_first
from starloom.operators.joins import lookup
from starloom.operators.rows import fill_missing_dates, append_null_row
from starloom.plans.fanout import STAGED_ROWS, FanoutCounter
from starloom.sources.exports import Exports


def star_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the order fact table by year, channel and store, with all subtotals.

    Row counts and amounts match the warehouse, including duplicates. `total_level` is a bitmask of the
    rolled-up dimensions (year = 4, channel = 2, store = 1) that distinguishes subtotals from null values.
    """
    exports = Exports(spark, folder)
    orders = (
        FanoutCounter(exports)
        .counted("sales_order")
        .withColumn("order_year", F.year("order_date"))
    )
    orders = lookup(
        orders, exports.original("channel"), "channel_id", channel_code="code"
    )
    orders = lookup(orders, exports.original("store"), "store_id", store_name="name")
    dimensions = ["order_year", "channel_code", "store_name"]
    order_totals = orders.groupBy(*dimensions, "order_id").agg(
        F.expr(f"sum({STAGED_ROWS}) AS fact_rows"),
        F.expr(f"sum(total_amount * {STAGED_ROWS}) AS amount"),
    )
    # Only orders whose revisions span multiple cells need their id for the distinct count in
    # subtotals. Pre-aggregate the rest so the cube does not expand each of them into eight rows.
    multi_cell_order_id = F.expr(
        "IF(count(*) OVER (PARTITION BY order_id) > 1, order_id, NULL)"
    )
    cells = (
        order_totals.withColumn("straddler", multi_cell_order_id)
        .groupBy(*dimensions, "straddler")
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("count(order_id) FILTER (WHERE straddler IS NULL) AS plain_orders"),
            F.expr("sum(amount) AS amount"),
        )
    )
    cube = (
        append_null_row(cells)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            total("fact_rows").alias("fact_rows"),
            (total("plain_orders") + F.count_distinct("straddler")).alias(
                "order_count"
            ),
            total("amount").alias("amount"),
        )
    )
    return move_keys_first(
        cube.filter("fact_rows > 0 OR total_level = 7"), ["total_level"]
    )


def monthly_sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, customers, revenue, average order value and prior-month revenue per month and channel."""
    exports = Exports(spark, folder)
    monthly_sales = (
        get_dated_orders(exports)
        .groupBy("order_month", "channel_id")
        .agg(
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT customer_id) AS customer_count"),
            total("total_amount").alias("revenue"),
            F.expr("avg(total_amount) AS avg_ticket"),
        )
    )
    prev_month_window = """PARTITION BY channel_id ORDER BY year(order_month) * 12 + month(order_month)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    with_prev_revenue = monthly_sales.selectExpr(
        "*", f"max(revenue) OVER ({prev_month_window}) AS previous_revenue"
    )
    enriched = lookup(
        with_prev_revenue,
        exports.original("channel"),
        "channel_id",
        channel_code="code",
    )
    return move_keys_first(enriched, ["order_month", "channel_id", "channel_code"])


def monthly_sales_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly sales by province and address role (billing, shipping and store)."""
    exports = Exports(spark, folder)
    orders = lookup(
        get_dated_orders(exports),
        exports.original("store"),
        "store_id",
        store_address_id="address_id",
    )
    order_addresses = orders.selectExpr(
        "order_month",
        "total_amount",
        """stack(3, 'billing', billing_address_id, 'shipping', shipping_address_id, 'store', store_address_id)
            AS (address_role, address_id)""",
    )
    # Pre-aggregate to avoid skew in the address join, where nulls and store addresses would be hot keys.
    address_sales = order_addresses.groupBy(
        "order_month", "address_role", "address_id"
    ).agg(F.expr("count(*) AS orders"), F.expr("sum(total_amount) AS revenue"))
    province_sales = (
        lookup(
            address_sales,
            exports.original("address"),
            "address_id",
            province_id="province_id",
        )
        .groupBy("order_month", "address_role", "province_id")
        .agg(F.expr("sum(orders) AS order_count"), total("revenue").alias("revenue"))
    )
    enriched = lookup(
        province_sales,
        exports.original("province"),
        "province_id",
        province_name="name",
    )
    return move_keys_first(
        enriched, ["order_month", "address_role", "province_id", "province_name"]
    )


def store_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily sales per store, with rolling 7-day and month-to-date totals, in cents."""
    orders = drop_null_rows(
        Exports(spark, folder).current("sales_order"), "store_id", "order_date"
    )
    daily_sales = orders.groupBy(
        "store_id", truncate_to_date("order_date").alias("order_day")
    ).agg(
        F.expr("count(*) AS order_count"),
        total(to_cents("total_amount")).alias("revenue_cents"),
    )
    return fill_missing_dates(daily_sales, "order_day", ["store_id"]).selectExpr(
        "*",
        "sum(revenue_cents) OVER (PARTITION BY store_id ORDER BY order_day ROWS 6 PRECEDING) AS week_cents",
        """sum(revenue_cents) OVER (PARTITION BY store_id, trunc(order_day, 'month') ORDER BY order_day)
            AS month_to_date_cents""",
    )


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize payments, failures, refunds and amount paid by payment method and order channel."""
    exports = Exports(spark, folder)
    payments = lookup(
        exports.current("payment"),
        exports.current("sales_order"),
        "order_id",
        channel_id="channel_id",
    )
    mix = payments.groupBy("channel_id", upper_label("method").alias("method")).agg(
        F.expr("count(*) AS payment_count"),
        F.expr("count_if(status = 'PAID') AS paid_count"),
        F.expr("count_if(status = 'FAILED') AS failed_count"),
        F.expr("count_if(status = 'REFUNDED') AS refunded_count"),
        total(F.expr("IF(status = 'PAID', amount, NULL)")).alias("paid_amount"),
    )
    return mix.selectExpr(
        "*",
        "try_divide(paid_count, sum(paid_count) OVER (PARTITION BY channel_id)) AS paid_share",
    )


def get_dated_orders(exports: Exports) -> DataFrame:
    """Return current orders with a non-null date, adding the first day of the month as `order_month`."""
    return drop_null_rows(exports.current("sales_order"), "order_date").withColumn(
        "order_month", truncate_to_month("order_date")
    )
