"""Generators for small synthetic exports with a high rate of edge cases.

Ids are sampled from narrow ranges to produce duplicates, conflicts and orphaned foreign keys.
Nullable columns often contain nulls. Timestamps lie on a coarse grid around a daylight-saving gap
to produce ties and exact interval boundaries, and source positions span the whole 64-bit range.
All names, contact details and malformed strings are synthetic.
"""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.exports import COLUMN_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_CODE_LIST_TYPES = {
    "list_name": "string",
    "code_id": "bigint",
    "code": "string",
    "name": "string",
}
_ROW_COUNTS = {
    "code_list": 10,
    "product_category": 14,
    "product": 12,
    "store": 5,
    "customer": 30,
    "address": 14,
    "sales_order": 90,
    "sales_order_item": 260,
    "payment": 130,
    "shipment": 90,
    "web_session": 260,
    "nps_response": 80,
}
_NEVER_NULL = {
    ("code_list", "list_name"),
    ("code_list", "code_id"),
    ("product", "product_id"),
    ("store", "store_id"),
    ("customer", "customer_id"),
    ("address", "address_id"),
}
_NULL_RATE = 0.07

EDGE_CASE_TEXTS = (
    "NA",
    "null",
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "back\\slash\\",
    "Ñandú 🌿",
    "007",
    "#tag",
    "",
)
_TIMES = [
    start + dt.timedelta(hours=hours, microseconds=micros)
    for start in (
        dt.datetime(2023, 11, 5, 1, 30),
        dt.datetime(2023, 12, 31),
        dt.datetime(2024, 3, 9, 2, 30),
    )
    for hours in (0, 0.5, 1, 24, 24.5, 72, 168, 600)
    for micros in (0, 0, 1)
]
_VALUES: dict[str, Sequence] = {
    "list_name": ("channel", "province"),
    "code_id": range(4),
    "channel_id": range(5),
    "province_id": range(5),
    "category_id": range(11),
    "parent_id": range(11),
    "product_id": range(11),
    "store_id": range(5),
    "customer_id": range(-2, 18),
    "address_id": range(16),
    "billing_address_id": range(16),
    "shipping_address_id": range(16),
    "order_id": range(70),
    "order_item_id": range(2**53, 2**53 + 400),
    "payment_id": range(150),
    "shipment_id": range(110),
    "session_id": range(400),
    "nps_id": range(100),
    "quantity": (-2, 0, 1, 1, 3),
    "score": (-1, 0, 3, 6, 7, 8, 9, 10, 11),
    "status": ("PAID", "PAID", "PAID", "FAILED", "REFUNDED", "paid"),
    "method": ("CARD", " card ", "Cash", "", " "),
    "source": ("search", " Search", "social", "direct", ""),
    "device": ("mobile", "MOBILE ", "desktop"),
    "email": [
        *(f"user{n}@shop.example" for n in range(25)),
        " USER1@SHOP.EXAMPLE",
        "no address",
    ],
    "phone": [*(f"+999 000-{n:04d}" for n in range(25)), "9990000001", "n/a", "12345"],
    "string": EDGE_CASE_TEXTS,
    "double": (0.0, 0.125, -0.125, 19.99, -5.5, 1234.56, 12345678.9),
    "timestamp_ntz": _TIMES,
}
_ORDER_TIMESTAMPS = (
    "2024-03-10 02:30:00",
    "2024-03-10T23:59:59.5-03:00",
    " 2024-02-29 ",
    "0001-01-01 00:00:00Z",
    "9999-12-31 23:59:59.999999",
    "1582-10-10",
    "2023-02-29",
    "0000-01-01",
    "2024-01-01 24:00:00",
    "2024-01-02 10:00",
    "2024-01-03Z",
    "2024-01-04\n",
    "05/01/2024 10:00",
    "soon",
)


def arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the export's declared schema, filling missing columns with nulls."""
    column_types = {"src_pos": "bigint", **COLUMN_TYPES.get(table, _CODE_LIST_TYPES)}
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def write_exports(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write one Parquet file per export, with rows in source order. Omitted tables are written empty."""
    for table in _ROW_COUNTS:
        rows = [
            {"src_pos": position, **row}
            for position, row in enumerate(tables.get(table, []))
        ]
        pq.write_table(arrow_table(table, rows), output_dir / f"raw_{table}.parquet")
    return str(output_dir)


def write_edge_case_exports(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case exports to a directory."""
    return write_exports(
        output_dir,
        **{table: generate_edge_case_rows(table, seed) for table in _ROW_COUNTS},
    )


def generate_edge_case_rows(table: str, seed: int = 7) -> list[dict]:
    """Generate the edge-case rows for one export, in no particular order."""
    rng = random.Random(f"{seed} {table}")

    def sample_value(name: str, dtype: str) -> object:
        if (table, name) not in _NEVER_NULL and rng.random() < _NULL_RATE:
            return None
        if (table, name) == ("sales_order", "created_at"):
            return rng.choice(_ORDER_TIMESTAMPS)
        return rng.choice(_VALUES.get(name) or _VALUES[dtype])

    positions = [
        rng.choice((-(2**62), 0, 2**20, 2**45, 2**62)) + 3001 * index
        for index in range(_ROW_COUNTS[table])
    ]
    column_types = COLUMN_TYPES.get(table, _CODE_LIST_TYPES)
    return [
        {
            "src_pos": position,
            **{name: sample_value(name, dtype) for name, dtype in column_types.items()},
        }
        for position in positions
    ]
