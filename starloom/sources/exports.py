"""Natural keys, schemas and the export reader for the retailer's thirteen source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.columns import POSITION_COLUMN, project
from starloom.operators.dedupe import latest, originals
from starloom.operators.rows import union_by_name
from starloom.sources.csv_files import read_csv
from starloom.sources.files import exists, join_path
from starloom.sources.tables import LazyTables, literal_table

INTEGER = "bigint"
TEXT = "string"
MONEY = "double"
TIME = "timestamp_ntz"

# The first column of each table is its natural key. Parent tables come before their children.
COLUMN_TYPES: dict[str, dict[str, str]] = {
    "channel": {"channel_id": INTEGER, "code": TEXT, "name": TEXT},
    "province": {"province_id": INTEGER, "name": TEXT, "code": TEXT},
    "product_category": {"category_id": INTEGER, "name": TEXT, "parent_id": INTEGER},
    "customer": {
        "customer_id": INTEGER,
        "full_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "status": TEXT,
        "created_at": TIME,
        "updated_at": TIME,
    },
    "address": {
        "address_id": INTEGER,
        "line1": TEXT,
        "line2": TEXT,
        "city": TEXT,
        "province_id": INTEGER,
        "postal_code": TEXT,
        "country_code": TEXT,
        "created_at": TIME,
    },
    "store": {"store_id": INTEGER, "name": TEXT, "address_id": INTEGER},
    "product": {
        "product_id": INTEGER,
        "sku": TEXT,
        "name": TEXT,
        "category_id": INTEGER,
        "list_price": MONEY,
        "status": TEXT,
        "created_at": TIME,
    },
    "sales_order": {
        "order_id": INTEGER,
        "customer_id": INTEGER,
        "channel_id": INTEGER,
        "store_id": INTEGER,
        "order_date": TIME,
        "billing_address_id": INTEGER,
        "shipping_address_id": INTEGER,
        "total_amount": MONEY,
        "created_at": TEXT,
    },
    "sales_order_item": {
        "order_item_id": INTEGER,
        "order_id": INTEGER,
        "product_id": INTEGER,
        "quantity": INTEGER,
        "unit_price": MONEY,
    },
    "payment": {
        "payment_id": INTEGER,
        "order_id": INTEGER,
        "amount": MONEY,
        "created_at": TIME,
        "method": TEXT,
        "status": TEXT,
        "paid_at": TIME,
        "transaction_ref": TEXT,
    },
    "shipment": {
        "shipment_id": INTEGER,
        "order_id": INTEGER,
        "shipped_at": TIME,
        "delivered_at": TIME,
    },
    "web_session": {
        "session_id": INTEGER,
        "customer_id": INTEGER,
        "started_at": TIME,
        "ended_at": TIME,
        "source": TEXT,
        "device": TEXT,
    },
    "nps_response": {
        "nps_id": INTEGER,
        "customer_id": INTEGER,
        "channel_id": INTEGER,
        "score": INTEGER,
        "comment_text": TEXT,
        "responded_at": TIME,
    },
}

TABLES = tuple(COLUMN_TYPES)
NATURAL_IDS = {table: next(iter(types)) for table, types in COLUMN_TYPES.items()}

# Channels and provinces are exported together, as two code lists in one table.
_CODE_LISTS = ("channel", "province")
_CODE_LIST_SCHEMA = f"{POSITION_COLUMN} bigint, list_name string, code_id bigint, code string, name string"


def declared_types(table: str) -> dict[str, str]:
    """Return a source table's column types by name, starting with the position column."""
    return {POSITION_COLUMN: INTEGER, **COLUMN_TYPES[table]}


def declared_schema(table: str) -> str:
    """Return a source table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in declared_types(table).items())


class Exports(LazyTables):
    """A folder of exports, exposed as a mapping from table name to a DataFrame with the declared schema.

    Each table is read from `<table>.csv` or `raw_<table>.parquet`; missing columns are filled with nulls.
    An export is a change log: a record may reappear, unchanged or updated, at a later position.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(TABLES, self._table)
        self._spark = spark
        self._folder = folder

    def current(self, table: str) -> DataFrame:
        """Return the latest row per natural key, as used for events such as orders and payments."""
        return latest(self[table], NATURAL_IDS[table])

    def original(self, table: str) -> DataFrame:
        """Return the earliest row per natural key, as used for dimension attributes."""
        return originals(self[table], NATURAL_IDS[table])

    def _table(self, table: str) -> DataFrame:
        csv_path = join_path(self._folder, f"{table}.csv")
        if exists(self._spark, csv_path):
            df = read_csv(self._spark, csv_path, declared_types(table), POSITION_COLUMN)
            return project(
                union_by_name(
                    [df, literal_table(self._spark, [], declared_schema(table))]
                ),
                declared_types(table),
            )
        if table not in _CODE_LISTS:
            return self._read(table, declared_schema(table))
        codes_df = self._read("code_list", _CODE_LIST_SCHEMA).filter(
            f"list_name = '{table}'"
        )
        return project(
            codes_df.withColumnRenamed("code_id", NATURAL_IDS[table]),
            declared_types(table),
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            join_path(self._folder, f"raw_{name}.parquet")
        )
