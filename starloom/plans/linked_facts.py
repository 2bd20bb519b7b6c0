"""Facts that reference surrogate keys the base warehouse assigns but never uses as foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import star
from starloom.operators.columns import POSITION_COLUMN, move_keys_first
from starloom.operators.keys import build_key_map
from starloom.plans.warehouse import DATE_DIMENSION, ORDERS, Warehouse
from starloom.sources.exports import Exports


def fact_items_with_date_and_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line once, with the order, date, billing and shipping keys of its order's last row."""
    exports = Exports(spark, folder)
    warehouse = Warehouse(exports)
    orders_df = exports[ORDERS]
    address_keys_df = warehouse.keys_of("address")
    lookups = {
        "order_id": build_key_map(orders_df, "order_id", "order_key"),
        "day_no": warehouse.table(DATE_DIMENSION).select(
            F.unix_date("date").alias("day_no"), "date_key"
        ),
        "billing_address_id": address_keys_df.toDF(
            "billing_address_id", "billing_address_key"
        ),
        "shipping_address_id": address_keys_df.toDF(
            "shipping_address_id", "shipping_address_key"
        ),
    }
    dated_orders_df = orders_df.withColumn(
        "day_no", F.unix_date(star.extract_date(orders_df, warehouse.date_column()))
    )
    order_keys_df = star.build_bridge_lookup(dated_orders_df, "order_id", lookups)
    items_df = star.fact(
        exports["sales_order_item"],
        {"order_id": order_keys_df},
        [POSITION_COLUMN, "quantity", "unit_price"],
    )
    return move_keys_first(items_df, [POSITION_COLUMN])
