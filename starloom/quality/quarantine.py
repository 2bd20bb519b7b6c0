"""Quarantine order items that fail validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.columns import POSITION_COLUMN, quoted
from starloom.operators.joins import lookup
from starloom.sources.exports import Exports
from starloom.sources.layers import Layer
from starloom.sources.scratch import create_scratch_folder

# Rejection reasons and their failure conditions, in reporting order.
VALIDATION_RULES = {
    "null_id": "order_item_id IS NULL",
    "repeated_id": f"{POSITION_COLUMN} > first_pos",
    "no_order": "known_order IS NULL",
    "no_product": "known_product IS NULL",
    "null_measure": "quantity IS NULL OR unit_price IS NULL",
}


def find_invalid_items(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return invalid order items, with all failed rules in a comma-separated `reasons` column."""
    items = raw_tables["sales_order_item"]
    key_counts = items.groupBy("order_item_id").agg(
        F.min(POSITION_COLUMN).alias("first_pos"), F.count("*").alias("rows")
    )
    enriched = lookup(items, key_counts.filter("rows > 1"), "order_item_id")
    enriched = lookup(
        enriched,
        raw_tables["sales_order"].select("order_id").distinct(),
        "order_id",
        known_order="order_id",
    )
    enriched = lookup(
        enriched,
        raw_tables["product"].select("product_id").distinct(),
        "product_id",
        known_product="product_id",
    )
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in VALIDATION_RULES.items()
    )
    flagged = enriched.selectExpr(
        *map(quoted, items.columns), f"concat_ws(',', {reasons_sql}) AS reasons"
    )
    return flagged.filter("reasons != ''")


def split_order_items(raw_tables: Mapping[str, DataFrame], target: Layer) -> None:
    """Write every order item to either `accepted_order_items` or `quarantined_order_items`."""
    rejected = find_invalid_items(raw_tables)
    target.write("quarantined_order_items", rejected)
    positions = target.read("quarantined_order_items", dict(rejected.dtypes)).select(
        POSITION_COLUMN
    )
    target.write(
        "accepted_order_items",
        raw_tables["sales_order_item"].join(positions, POSITION_COLUMN, "left_anti"),
    )


def quarantine_order_items(
    spark: SparkSession, folder: str, target_dir: str | None = None
) -> DataFrame:
    """Split order items into accepted and quarantined Parquet tables and return the quarantined rows.

    Without `target_dir`, the tables are temporary and last only as long as the Spark application.
    """
    target = Layer(
        spark, target_dir or create_scratch_folder(spark, "quarantine"), "parquet"
    )
    split_order_items(Exports(spark, folder), target)
    return target.read("quarantined_order_items")
