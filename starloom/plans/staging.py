"""Staging layer: denormalize each source table by joining in the columns of its parents.

No data is cleaned or filtered here. Joins are null-safe left joins, so unmatched rows are kept with
nulls and a duplicate parent id fans out the rows that reference it; `starloom.quality` measures that.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import MissingColumnError, MissingTableError
from starloom.operators.buckets import BucketedStore
from starloom.operators.columns import (
    position_columns,
    build_prefix_mapping,
    project,
    drop_position_columns,
)
from starloom.operators.joins import attach, prune_parent
from starloom.operators.rows import estimate_size_bytes
from starloom.operators.skew import find_skewed_ids
from starloom.sources.exports import NATURAL_IDS, TABLES, Exports, declared_types
from starloom.sources.scratch import PLAINLY_SMALL_BYTES, materialize_for_join
from starloom.sources.tables import LazyTables


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key that staging joins on, and the parent columns that the join adds.

    Parent columns are prefixed with `prefix`. If `attributes` is given, only those columns are selected,
    renamed according to the mapping. An `optional` foreign key is skipped when the parent table is missing.
    """

    column: str
    parent: str
    prefix: str
    attributes: Mapping[str, str] = field(default_factory=dict)
    keeps_parent_id: bool = True
    optional: bool = False

    @property
    def parent_id(self) -> str:
        return NATURAL_IDS[self.parent]

    def names(self, parent_columns: list[str]) -> dict[str, str]:
        """Map the selected parent columns to their names in the child table."""
        selected_columns = [
            name
            for name in parent_columns
            if self.keeps_parent_id or name != self.parent_id
        ]
        return dict(self.attributes) or build_prefix_mapping(
            selected_columns, self.prefix
        )


def _address_foreign_key(role: str) -> ForeignKey:
    location_columns = {
        name: f"{role}_{name}" for name in ("city", "province_id", "province_name")
    }
    return ForeignKey(f"{role}_address_id", "address", f"{role}_", location_columns)


_CHANNEL = ForeignKey("channel_id", "channel", "channel_")
_CUSTOMER = ForeignKey("customer_id", "customer", "cust_")
_ORDER = ForeignKey("order_id", "sales_order", "ord_")
_CATEGORY_NAMES = {"name": "category_name", "parent_name": "parent_category_name"}

# The foreign keys of each source table, in the order in which their columns appear in staging.
LINKS: dict[str, tuple[ForeignKey, ...]] = {
    "channel": (),
    "province": (),
    "customer": (),
    "product_category": (ForeignKey("parent_id", "product_category", "parent_"),),
    "address": (
        ForeignKey(
            "province_id", "province", "province_", keeps_parent_id=False, optional=True
        ),
    ),
    "store": (ForeignKey("address_id", "address", "addr_"),),
    "product": (
        ForeignKey("category_id", "product_category", "category_", _CATEGORY_NAMES),
    ),
    "sales_order": (
        _CHANNEL,
        _CUSTOMER,
        ForeignKey("store_id", "store", "store_"),
        _address_foreign_key("billing"),
        _address_foreign_key("shipping"),
    ),
    "sales_order_item": (ForeignKey("product_id", "product", "prod_"), _ORDER),
    "payment": (_ORDER,),
    "shipment": (_ORDER,),
    "web_session": (_CUSTOMER,),
    "nps_response": (_CHANNEL, _CUSTOMER),
}

# Dimensions use the first match of each join, so these tables also keep their parents' position columns.
_ORDERED_BY_PARENTS = ("address", "store", "product_category", "product")
# Parent tables that grow with business volume, ordered by the width they add to a child. Each has several children.
_GROWING_PARENTS = ("address", "customer", "sales_order")
# Child tables that stay small as those parents grow.
_FEW_ROWS = ("store",)
# Stores and products are small, but until they are materialized Spark cannot tell and shuffles their wide children.
_SHARED_PARENTS = (*_GROWING_PARENTS, "store", "product")


class Staging(LazyTables):
    """Lazily builds a staging table, with position columns, for each source table in `raw_tables`.

    `share` is applied to each large or denormalized parent table. A job that writes several
    tables passes `materialize`, so that a parent is computed once rather than once per child.
    With `buckets`, growing parents are stored as bucketed tables instead, so no child join shuffles them.
    """

    def __init__(
        self,
        raw_tables: Mapping[str, DataFrame],
        share: Callable[[DataFrame], DataFrame] | None = None,
        buckets: BucketedStore | None = None,
    ):
        super().__init__(
            [table for table in TABLES if table in raw_tables], self._stage
        )
        self._raw = raw_tables
        self._share = share
        self._buckets = buckets
        self._bucketed = LazyTables(
            _GROWING_PARENTS if buckets else (),
            lambda table: buckets.store(self[table], NATURAL_IDS[table]),
        )
        self._crowded_ids = cache(self._find_crowded_ids)

    def _stage(self, table: str) -> DataFrame:
        validate_foreign_keys(self._raw, table)
        df = self._raw[table]
        links = [link for link in LINKS[table] if link.parent in self]
        source_column_indices = range(len(df.columns))
        parent_column_indices = {}
        for link in sorted(links, key=_join_priority):
            joined_df = self._follow(table, link, df)
            parent_column_indices[link.column], df = (
                range(len(df.columns), len(joined_df.columns)),
                joined_df,
            )
        declared_order = chain(
            source_column_indices,
            *(parent_column_indices[link.column] for link in links),
        )
        df = project(df, [df.columns[index] for index in declared_order])
        is_shared = table in _SHARED_PARENTS and table not in self._bucketed
        return self._share(df) if self._share and is_shared else df

    def _as_parent(self, table: str) -> DataFrame:
        return self._bucketed[table] if table in self._bucketed else self[table]

    def _follow(self, table: str, link: ForeignKey, rows: DataFrame) -> DataFrame:
        parent_df = (
            self._raw[table] if link.parent == table else self._as_parent(link.parent)
        )
        if link.parent not in _GROWING_PARENTS:
            parent_df = materialize_for_join(parent_df, joined_to=self._raw[table])
        elif (
            table in _FEW_ROWS
            and estimate_size_bytes(self._raw[link.parent]) > PLAINLY_SMALL_BYTES
        ):
            parent_df = prune_parent(
                parent_df,
                link.parent_id,
                materialize_for_join(self._raw[table], parent_df),
                link.column,
            )
        parent_position_columns = position_columns(parent_df)
        column_mapping = link.names(
            [name for name in parent_df.columns if name not in parent_position_columns]
        )
        if table in _ORDERED_BY_PARENTS:
            column_mapping |= build_prefix_mapping(parent_position_columns, link.prefix)
        join_fn = attach
        if link.parent in self._bucketed and table not in _FEW_ROWS:
            join_fn = self._buckets.attach
            rows = self._buckets.store(rows, link.column)
        return join_fn(
            rows,
            parent_df,
            link.column,
            link.parent_id,
            column_mapping,
            self._crowded_ids(link.parent),
        )

    def _find_crowded_ids(self, parent: str) -> list:
        if parent not in _GROWING_PARENTS:
            return []
        # The raw and staged tables have the same ids, so detect skew on whichever is cheaper to scan.
        return find_skewed_ids(
            self._as_parent(parent) if self._share else self._raw[parent],
            NATURAL_IDS[parent],
        )


def validate_foreign_keys(raw_tables: Mapping[str, DataFrame], table: str) -> None:
    """Raise if a table or any of its ancestors is missing a required parent table or a join column."""
    for link in LINKS[table]:
        if link.parent not in raw_tables:
            if link.optional:
                continue
            raise MissingTableError(f"{table} cannot be staged without {link.parent}")
        for join_table, join_column in (
            (table, link.column),
            (link.parent, link.parent_id),
        ):
            if join_column not in raw_tables[join_table].columns:
                raise MissingColumnError(
                    f"{table} cannot be joined to {link.parent}: {join_table} has no column {join_column}"
                )
        if link.parent != table:
            validate_foreign_keys(raw_tables, link.parent)


def staged_types(table: str) -> dict[str, str]:
    """Return the declared type of every column that a staging table can have."""
    column_types = declared_types(table)
    for link in LINKS[table]:
        parent_types = (
            declared_types(table) if link.parent == table else staged_types(link.parent)
        )
        column_mapping = build_prefix_mapping(parent_types, link.prefix) | dict(
            link.attributes
        )
        column_types = {
            column_mapping[name]: data_type for name, data_type in parent_types.items()
        } | column_types
    return column_types


def _join_priority(link: ForeignKey) -> int:
    """Return a sort key that puts shuffle joins first, while rows are still narrow. Spark never reorders outer joins."""
    return (
        _GROWING_PARENTS.index(link.parent)
        if link.parent in _GROWING_PARENTS
        else len(_GROWING_PARENTS)
    )


def _build_from_exports(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return drop_position_columns(Staging(Exports(spark, folder))[table])


def stg_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Stage sales channels as exported."""
    return _build_from_exports(spark, folder, "channel")


def stg_province(spark: SparkSession, folder: str) -> DataFrame:
    """Stage provinces as exported."""
    return _build_from_exports(spark, folder, "province")


def stg_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Stage customers as exported, keeping every version of each record."""
    return _build_from_exports(spark, folder, "customer")


def stg_address(spark: SparkSession, folder: str) -> DataFrame:
    """Stage addresses with their province name and code."""
    return _build_from_exports(spark, folder, "address")


def stg_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stage stores with their staged address as `addr_*`."""
    return _build_from_exports(spark, folder, "store")


def stg_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Stage categories with their immediate parent as `parent_*`."""
    return _build_from_exports(spark, folder, "product_category")


def stg_product(spark: SparkSession, folder: str) -> DataFrame:
    """Stage products with their category and parent category names."""
    return _build_from_exports(spark, folder, "product")


def stg_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Stage orders with their channel, customer, staged store, and billing and shipping locations."""
    return _build_from_exports(spark, folder, "sales_order")


def stg_sales_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Stage order lines with their staged product as `prod_*` and their staged order as `ord_*`."""
    return _build_from_exports(spark, folder, "sales_order_item")


def stg_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Stage payments with their staged order as `ord_*`."""
    return _build_from_exports(spark, folder, "payment")


def stg_shipment(spark: SparkSession, folder: str) -> DataFrame:
    """Stage shipments with their staged order as `ord_*`."""
    return _build_from_exports(spark, folder, "shipment")


def stg_web_session(spark: SparkSession, folder: str) -> DataFrame:
    """Stage web sessions, including anonymous ones, with their customer as `cust_*`."""
    return _build_from_exports(spark, folder, "web_session")


def stg_nps_response(spark: SparkSession, folder: str) -> DataFrame:
    """Stage NPS responses with their channel as `channel_*` and their customer as `cust_*`."""
    return _build_from_exports(spark, folder, "nps_response")
