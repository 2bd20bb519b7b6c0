"""Test the batch jobs end to end, from CSV input to CSV output."""

import datetime as dt
import gzip
import logging

import pyarrow.parquet as pq
import pytest

from starloom import cli
from starloom.plans.staging import Staging
from starloom.plans.warehouse import SOURCES, Warehouse
from tests.support import make_export_df, rows_of

# Single-file exports without a position column. The customer data is synthetic.
SESSION_FILES = {
    "customer": "customer_id,nickname\n7,first\n5,other\n7,second\n",
    "web_session": "session_id,customer_id,source\n30,7.0,search\n10,,direct\n20,99,social\n",
}


def create_layer_folders(root, **tables):
    """Write the given raw CSV files and return the raw, staging and warehouse paths under `root`."""
    (root / "raw").mkdir(exist_ok=True)
    for name, csv_text in tables.items():
        (root / "raw" / f"{name}.csv").write_text(csv_text)
    return [str(root / layer) for layer in ("raw", "staging", "warehouse")]


def written(reports):
    return {
        report.table_name: report.row_count
        for report in reports
        if report.status == "written"
    }


def read_gzip_parts(table_dir):
    """Return the distinct headers and sorted records from a table's part files, which must all be gzipped."""
    parts = [
        gzip.decompress(part.read_bytes()).decode().splitlines()
        for part in table_dir.glob("part-*")
    ]
    return {lines[0] for lines in parts}, sorted(
        line for lines in parts for line in lines[1:]
    )


def simulate_csv_round_trip(rows):
    """Replace empty strings with nulls, since a CSV round trip cannot distinguish them."""
    return [[None if value == "" else value for value in row] for row in rows]


def test_cli_builds_warehouse_and_reports_results(spark, tmp_path, capsys):
    layer_dirs = create_layer_folders(
        tmp_path, channel="channel_id,code,name\n4,WEB,Online\n"
    )
    assert cli.main(["rebuild", *layer_dirs, "--format", "parquet"]) == 0
    assert cli.main(["totals", layer_dirs[2], "--format", "parquet"]) == 0
    assert "channel_key" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "stage",
                *create_layer_folders(tmp_path, store="store_id,address_id\n1,1\n")[:2],
            ]
        )
        == cli.EXIT_FAILED
    )


def test_address_staging_skips_missing_province_table_and_left_joins_empty_one(spark):
    raw_tables = {
        "address": make_export_df(
            spark, "address_id bigint, province_id bigint", (1, 2)
        )
    }
    assert rows_of(Staging(raw_tables)["address"]) == [(10, 1, 2)]
    raw_tables["province"] = make_export_df(spark, "province_id bigint, name string")
    assert rows_of(
        Staging(raw_tables)["address"].select("province_id", "province_name")
    ) == [(2, None)]


def test_conflicting_column_is_suffixed_and_excluded_from_dimension(spark):
    raw_tables = {
        "product": make_export_df(
            spark,
            "product_id bigint, category_id bigint, category_name string",
            (1, 2, "own"),
        ),
        "product_category": make_export_df(
            spark,
            "category_id bigint, name string, parent_id bigint",
            (2, "joined", None),
        ),
    }
    staged_tables = Staging(raw_tables)
    assert rows_of(
        staged_tables["product"].select("category_name_x", "category_name_y")
    ) == [("own", "joined")]
    dimension_df = Warehouse(staged_tables).table("dim_product")
    assert dimension_df.columns == [
        "product_key",
        "product_natural_key",
        "parent_category_name",
    ]


def test_schemas_adapt_to_available_tables_and_columns(spark):
    warehouse = Warehouse(
        {
            "customer": make_export_df(spark, "customer_id bigint", (7,)),
            "channel": make_export_df(spark, "code string", ("WEB",), ("WEB",)),
            "product": make_export_df(
                spark, "sku string, name string", ("a", "Mug"), ("a", "Mug")
            ),
            "sales_order": make_export_df(
                spark,
                "order_id bigint, customer_id bigint, store_id bigint, created string",
                (1, 7, 3, "2024-05-06"),
            ),
            "sales_order_item": make_export_df(
                spark, "order_id bigint, product_id bigint, quantity bigint", (1, 1, 2)
            ),
        }
    )
    columns_by_table = {
        name: df.columns
        for name in SOURCES
        if (df := warehouse.table(name)) is not None
    }
    assert columns_by_table == {
        "dim_customer": ["customer_key", "customer_natural_key"],
        "dim_product": ["name"],
        "dim_channel": ["code"],
        "dim_date": ["date_key", "date"],
        "fact_sales_order": ["order_key", "customer_key"],
        "fact_sales_order_item": ["customer_key", "quantity"],
    }
    assert warehouse.date_column() == "created"
    assert rows_of(warehouse.table("dim_product")) == [("Mug",), ("Mug",)]
    assert rows_of(warehouse.table("fact_sales_order_item")) == [(1, 2)]


def test_date_dimension_uses_only_preferred_date_column(spark):
    orders_df = make_export_df(
        spark, "order_date string, created_at string", ("2024-01-01", None)
    )
    assert Warehouse({"sales_order": orders_df}).table("dim_date").isEmpty()
    assert (
        Warehouse({"sales_order": orders_df.drop("order_date", "created_at")}).table(
            "dim_date"
        )
        is None
    )
