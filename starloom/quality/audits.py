"""Primary and foreign key audits that show which source rows a load will drop, duplicate or leave without a key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.columns import (
    POSITION_COLUMN,
    drop_null_rows,
    quoted,
    drop_position_columns,
)
from starloom.operators.joins import lookup
from starloom.operators.rows import union_by_name
from starloom.plans.fanout import STAGED_ROWS, FanoutCounter, factor_column
from starloom.plans.staging import LINKS
from starloom.sources.exports import NATURAL_IDS, Exports
from starloom.sources.tables import literal_table

INHERITED_IDS = ("customer_id", "channel_id", "store_id")


def compute_natural_key_metrics(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count null keys, duplicate keys and keys with conflicting rows in each source table."""
    key_counts = union_by_name(
        _count_rows_per_id(table, df) for table, df in raw_tables.items()
    )
    metrics = key_counts.groupBy("table_name").agg(
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(rows) FILTER (WHERE NOT has_id) AS null_ids"),
        F.expr("count_if(has_id) AS distinct_ids"),
        F.expr("count_if(has_id AND rows > 1) AS repeated_ids"),
        F.expr("count_if(has_id AND differs) AS conflicting_ids"),
        F.expr("max(rows) FILTER (WHERE has_id) AS max_rows_per_id"),
    )
    return (
        literal_table(spark, zip(raw_tables), "table_name string")
        .join(metrics, "table_name", "left")
        .fillna(0)
    )


def _count_rows_per_id(table: str, df: DataFrame) -> DataFrame:
    id_column = NATURAL_IDS[table]
    payload_sql = f"struct({', '.join(map(quoted, drop_position_columns(df).drop(id_column).columns))})"
    grouped = df.groupBy(id_column).agg(
        F.expr("count(*) AS rows"),
        F.expr(f"min({payload_sql}) != max({payload_sql}) AS differs"),
    )
    return grouped.selectExpr(
        f"'{table}' AS table_name",
        f"{id_column} IS NOT NULL AS has_id",
        "rows",
        "differs",
    )


def compute_foreign_key_metrics(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count child rows that match no parent row or multiple parent rows, for each foreign key used in staging.

    Both sides of every relationship are counted by key in a single aggregation, so each table is scanned
    once and no joins between source tables are needed.
    """
    links = [(table, link) for table in raw_tables for link in LINKS[table]]

    def unpivot_keys(table: str) -> DataFrame:
        child_keys = [
            (index, link.column, 1, 0)
            for index, (child, link) in enumerate(links)
            if child == table
        ]
        parent_keys = [
            (index, link.parent_id, 0, 1)
            for index, (_, link) in enumerate(links)
            if link.parent == table
        ]
        key_specs = child_keys + parent_keys
        stack_args = ", ".join(str(value) for spec in key_specs for value in spec)
        return raw_tables[table].selectExpr(
            f"stack({len(key_specs)}, {stack_args}) AS (link, id, children, parents)"
        )

    linked_tables = [
        table
        for table in raw_tables
        if any(table in (child, link.parent) for child, link in links)
    ]
    key_counts = (
        union_by_name(map(unpivot_keys, linked_tables))
        .groupBy("link", "id")
        .agg(F.expr("sum(children) AS children"), F.expr("sum(parents) AS parents"))
    )
    metrics = key_counts.groupBy("link").agg(
        F.expr("sum(children) AS row_count"),
        F.expr("sum(children) FILTER (WHERE id IS NULL) AS null_rows"),
        F.expr(
            "sum(children) FILTER (WHERE id IS NOT NULL AND parents = 0) AS unknown_rows"
        ),
        F.expr("count(id) FILTER (WHERE parents = 0) AS unknown_ids"),
        F.expr(
            "sum(children) FILTER (WHERE id IS NOT NULL AND parents > 1) AS ambiguous_rows"
        ),
    )
    link_rows = [
        (index, child, link.column) for index, (child, link) in enumerate(links)
    ]
    links_df = literal_table(
        spark, link_rows, "link int, child_table string, child_column string"
    )
    return links_df.join(metrics, "link", "left").drop("link").fillna(0)


def audit_natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report null, duplicate and conflicting natural keys in each of the thirteen source tables."""
    return compute_natural_key_metrics(spark, Exports(spark, folder))


def audit_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report null, orphaned and ambiguous values in each of the sixteen foreign keys."""
    return compute_foreign_key_metrics(spark, Exports(spark, folder))


def audit_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return order rows duplicated by staging joins, with each join's fan-out factor and the overcounted amount."""
    orders = FanoutCounter(Exports(spark, folder)).counted("sales_order")
    return orders.filter(f"{STAGED_ROWS} > 1").selectExpr(
        POSITION_COLUMN,
        "order_id",
        *map(factor_column, LINKS["sales_order"]),
        STAGED_ROWS,
        f"total_amount * ({STAGED_ROWS} - 1) AS excess_amount",
    )


def audit_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report order rows whose customer, channel or store differs from the one the order's child rows inherit."""
    orders = Exports(spark, folder)["sales_order"]
    latest_orders = (
        drop_null_rows(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"max({POSITION_COLUMN}) AS inherited_pos"),
            *(
                F.expr(f"max_by({column}, {POSITION_COLUMN}) AS last_{column}")
                for column in INHERITED_IDS
            ),
        )
    )
    superseded = lookup(orders, latest_orders.filter("rows > 1"), "order_id").filter(
        f"{POSITION_COLUMN} < inherited_pos"
    )
    stack_args = ", ".join(
        f"'{column}', {column}, last_{column}" for column in INHERITED_IDS
    )
    comparisons = superseded.selectExpr(
        POSITION_COLUMN,
        "order_id",
        f"stack({len(INHERITED_IDS)}, {stack_args}) AS (column_name, own_id, inherited_id)",
        "inherited_pos",
    )
    return comparisons.filter("own_id IS DISTINCT FROM inherited_id")
