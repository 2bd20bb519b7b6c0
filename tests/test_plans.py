"""Check physical plan properties that only matter at scale, using small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.operators.asof import asof_join
from starloom.operators.joins import lookup, merge, filter_by_ids
from starloom.operators.keys import build_key_map
from starloom.plans import staging, warehouse
from starloom.reports import sales, web
from starloom.sources.exports import Exports
from tests.support import settings

ROWS = 120_000
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def largest_task_share(df):
    partition_sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    )
    return max(size for _, size, _ in partition_sizes) / sum(
        size for _, size, _ in partition_sizes
    )


def make_skewed_df(spark, hot_key):
    """Build a DataFrame with one row per minute, where a third of the rows share `hot_key`."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "id * 1000 AS src_pos",
        f"IF(id % 3 = 0, {hot_key}, id) AS key",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' + id * INTERVAL 1 MINUTE AS at",
    )


@pytest.mark.parametrize("join", [lookup, merge])
@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_join_to_aggregate_splits_skewed_key(at_scale, join, hot):
    parent_df = at_scale.range(ROWS).groupBy(F.col("id").alias("key")).count()
    with settings(at_scale, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert (
            largest_task_share(join(make_skewed_df(at_scale, hot), parent_df, "key"))
            < 0.15
        )


def test_lookup_distributes_null_keys_without_src_pos_or_aqe_skew_join(at_scale):
    joined_df = lookup(
        make_skewed_df(at_scale, "NULL").drop("src_pos"),
        at_scale.range(ROWS).toDF("key"),
        "key",
    )
    with settings(
        at_scale,
        {
            **AGGRESSIVE_SKEW_JOIN_SETTINGS,
            "spark.sql.adaptive.skewJoin.enabled": "false",
        },
    ):
        assert largest_task_share(joined_df) < 0.15


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_merge_splits_skewed_parent_key(at_scale, hot):
    child_df = at_scale.range(20).selectExpr("id AS src_pos", "nullif(id, 0) AS key")
    with settings(at_scale, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined_df = merge(child_df, make_skewed_df(at_scale, hot), "key")
        assert largest_task_share(joined_df) < 0.15
        assert joined_df.count() == ROWS // 3 + (20 if hot == "7" else 19)


def test_filter_by_ids_splits_key_skewed_on_both_sides(at_scale):
    skewed_df = make_skewed_df(at_scale, "7")
    with settings(at_scale, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert (
            largest_task_share(filter_by_ids(skewed_df, skewed_df.select("key"))) < 0.15
        )


def test_asof_join_distributes_skewed_key(at_scale):
    df = make_skewed_df(at_scale, "7")
    with settings(at_scale, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert (
            largest_task_share(
                asof_join(
                    df, df.toDF("number", "key", "seen"), "key", "at", "seen", "match"
                )
            )
            < 0.1
        )


def test_surrogate_key_assignment_is_distributed_across_tasks(spark):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert (
            largest_task_share(
                build_key_map(make_skewed_df(spark, "7"), "key", "number")
            )
            < 0.1
        )


@pytest.mark.parametrize(
    "query",
    [
        staging.stg_sales_order_item,
        warehouse.fact_sales_order_item,
        sales.star_sales_cube,
        web.last_touch_attribution,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    at_scale, small_exports, capsys, query
):
    plan = get_query_plan(query(at_scale, small_exports), capsys)
    assert not [
        node
        for node in ("Python", "Cartesian", "NestedLoop", "Broadcast")
        if node in plan
    ]


def test_fact_scans_prune_unused_columns(spark, small_exports, capsys):
    plan = get_query_plan(warehouse.fact_sales_order_item(spark, small_exports), capsys)
    read_schemas = " ".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "unit_price" in read_schemas
    assert not [
        name
        for name in ("full_name", "line2", "total_amount", "sku")
        if name in read_schemas
    ]


@pytest.mark.parametrize(
    ("query", "measure"),
    [
        (warehouse.fact_sales_order_item, "unit_price"),
        (warehouse.fact_payments, "transaction_ref"),
        (warehouse.fact_shipments, "delivered_at"),
    ],
)
def test_order_child_tables_are_shuffled_by_order_id_once(
    at_scale, small_exports, capsys, query, measure
):
    nodes = get_query_plan(query(at_scale, small_exports), capsys).split("\n\n")
    assert (
        sum(
            measure in node and "hashpartitioning(coalesce(order_id#" in node
            for node in nodes
        )
        == 1
    )


def test_addresses_are_semi_joined_to_stores_before_shuffle(
    spark, small_exports, capsys
):
    addresses_df = spark.range(10**6).selectExpr(
        "id AS src_pos", "id AS address_id", "id % 9 AS province_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        staging.Staging({**Exports(spark, small_exports), "address": addresses_df})[
            "store"
        ].explain()
    pre_shuffle_plan = (
        capsys.readouterr()
        .out.partition("Range (")[0]
        .rpartition("Exchange hashpartitioning")[2]
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_small_derived_parent_of_large_table_is_broadcast_in_initial_plan(
    spark, small_exports, capsys
):
    items_df = spark.range(10**9).selectExpr(
        "id AS src_pos", "id AS order_id", "id AS product_id"
    )
    raw_tables = {**Exports(spark, small_exports), "sales_order_item": items_df}
    plan = get_query_plan(staging.Staging(raw_tables)["sales_order_item"], capsys)
    assert "hashpartitioning(product_id" not in plan
    assert "hashpartitioning(order_id" in plan
