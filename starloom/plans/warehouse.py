"""The star schema: six dimensions and six facts with gapless surrogate keys.

Duplicate ids are handled in three ways. A dimension keeps the *first* row per id. The items,
payments and shipments of an order inherit the keys of its *last* row. A fact keeps *all* its staged
rows, and rows with the same id share a surrogate key.

Schemas adapt to the input: keys of unavailable dimensions and attributes missing from staging are
omitted. Every build regenerates the keys, so dimensions and facts must come from the same build.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import star
from starloom.operators.buckets import BucketedStore
from starloom.operators.columns import (
    POSITION_COLUMN,
    first_existing_column,
    select_existing,
    drop_position_columns,
)
from starloom.operators.joins import lookup
from starloom.operators.keys import build_key_map
from starloom.operators.rows import repeat_rows
from starloom.plans.fanout import STAGED_ROWS, FanoutCounter, aggregate_fanout_by_id
from starloom.plans.staging import Staging
from starloom.sources.exports import NATURAL_IDS, TABLES, Exports
from starloom.sources.tables import LazyTables


@dataclass(frozen=True)
class Dimension:
    """Spec for a dimension built from the staging table `source`. Keeps all columns unless `attributes` is set."""

    source: str
    attributes: tuple[str, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)

    def shaped(self, keyed_df: DataFrame) -> DataFrame:
        """Select and rename this dimension's columns from rows that already have surrogate keys."""
        if self.attributes:
            keyed_df = select_existing(
                keyed_df,
                [f"{self.source}_key", f"{self.source}_natural_key", *self.attributes],
            )
        return keyed_df.withColumnsRenamed(dict(self.renames))


@dataclass(frozen=True)
class Fact:
    """Spec for a fact built from the staging table `source`: its own key, foreign keys from `parents`, and measures."""

    source: str
    key: str
    parents: tuple[str, ...]
    measures: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """All columns that the fact can have, in output order."""
        dimensions = [
            name
            for parent in self.parents
            for name in (_ORDER_PARENTS if parent == ORDERS else [parent])
        ]
        return [self.key, *(f"{name}_key" for name in dimensions), *self.measures]


ORDERS = "sales_order"
DATE_DIMENSION = "dim_date"
# Candidate order columns for the date dimension, in priority order.
DATE_COLUMNS = ("created_at", "order_date", "ord_created_at", "created")

# The dimensions, with their attributes in output order.
DIMENSIONS = {
    "dim_customer": Dimension("customer"),
    "dim_product": Dimension(
        "product",
        ("name", "category_name", "parent_category_name"),
        {"name": "product_name"},
    ),
    "dim_channel": Dimension("channel"),
    "dim_store": Dimension("store"),
    "dim_address": Dimension(
        "address",
        (
            "line1",
            "line2",
            "city",
            "province_id",
            "province_name",
            "postal_code",
            "country_code",
        ),
    ),
}

_ORDER_PARENTS = ("customer", "channel", "store")
# Join keys of the lookup tables that grow with business volume.
_HIGH_CARDINALITY_IDS = (NATURAL_IDS["customer"], NATURAL_IDS[ORDERS])

# The facts, with their parents and measures in output order.
FACTS = {
    "fact_sales_order": Fact(
        ORDERS,
        "order_key",
        _ORDER_PARENTS,
        ("total_amount", "ord_created_at", "created_at", "order_date"),
    ),
    "fact_payments": Fact(
        "payment",
        "payment_key",
        (ORDERS,),
        ("amount", "created_at", "method", "status", "paid_at", "transaction_ref"),
    ),
    "fact_sales_order_item": Fact(
        "sales_order_item",
        "order_item_key",
        (ORDERS, "product"),
        ("quantity", "unit_price"),
    ),
    "fact_shipments": Fact(
        "shipment", "shipment_key", (ORDERS,), ("shipped_at", "delivered_at")
    ),
    "fact_web_sessions": Fact(
        "web_session",
        "session_key",
        ("customer",),
        ("started_at", "ended_at", "source", "device"),
    ),
    "fact_nps": Fact(
        "nps_response", "nps_key", ("customer", "channel"), ("score", "responded_at")
    ),
}

# Maps each warehouse table to its source staging table.
SOURCES = {
    **{name: spec.source for name, spec in DIMENSIONS.items()},
    DATE_DIMENSION: ORDERS,
    **{name: spec.source for name, spec in FACTS.items()},
}


def select_required_columns(
    source: str, staged_df: DataFrame, available_tables: Container[str] = TABLES
) -> DataFrame:
    """Prune a staging table to the columns that the warehouse needs, which for a fact is a small subset.

    The id of a parent that is not in `available_tables` cannot be resolved to a surrogate key, so it is dropped.
    """
    for spec in FACTS.values():
        if spec.source == source:
            id_columns = [
                NATURAL_IDS[table]
                for table in (source, *spec.parents)
                if table in available_tables
            ]
            date_columns = DATE_COLUMNS if source == ORDERS else ()
            return select_existing(
                staged_df,
                dict.fromkeys(
                    [POSITION_COLUMN, *id_columns, *spec.measures, *date_columns]
                ),
            )
    return staged_df


class Warehouse:
    """Builds warehouse tables from the given staging tables, which are named without the `stg_` prefix.

    `share` is applied to the lookups that several facts use. A job that writes several tables
    passes `materialize`, so that each lookup is computed once. `date_formats` lists the formats,
    besides ISO, that the date dimension parses.

    With `buckets`, facts use bucketed joins for their large lookups. These joins avoid shuffles, provided
    that the facts' staging tables are already bucketed by their own ids.
    """

    def __init__(
        self,
        staging_tables: Mapping[str, DataFrame],
        share: Callable[[DataFrame], DataFrame] | None = None,
        date_formats: Sequence[str] = (),
        buckets: BucketedStore | None = None,
    ):
        self._staged = staging_tables
        self._share = share
        self._date_formats = date_formats
        self._buckets = buckets
        self._lookups = LazyTables(staging_tables, self._lookup)

    def table(self, name: str) -> DataFrame | None:
        """Return the named dimension or fact, or None if its source table is missing or has no usable columns."""
        if SOURCES[name] not in self._staged:
            return None
        if name == DATE_DIMENSION:
            timestamp_column = self.date_column()
            return (
                star.build_date_dimension(
                    self._staged[ORDERS], timestamp_column, self._date_formats
                )
                if timestamp_column
                else None
            )
        df = self.dimension(name) if name in DIMENSIONS else self.fact(name)
        return df if df.columns else None

    def date_column(self) -> str | None:
        """Return the order column used to build the date dimension, if any."""
        return (
            first_existing_column(self._staged[ORDERS], DATE_COLUMNS)
            if ORDERS in self._staged
            else None
        )

    def dimension(self, name: str) -> DataFrame:
        """Build a dimension. If its id column is missing, skip key assignment and deduplication."""
        spec = DIMENSIONS[name]
        staged_df = self._staged[spec.source]
        if not self._has_ids(spec.source):
            return (
                select_existing(staged_df, spec.attributes)
                if spec.attributes
                else drop_position_columns(staged_df)
            )
        build_dimension = star.dimension_in_place if self._buckets else star.dimension
        return spec.shaped(
            build_dimension(staged_df, spec.source, NATURAL_IDS[spec.source])
        )

    def fact(self, name: str) -> DataFrame:
        """Build a fact with the surrogate keys whose id columns and dimensions are available."""
        spec = FACTS[name]
        lookups = self.parent_lookups(name)
        if self._has_ids(spec.source):
            id_column = NATURAL_IDS[spec.source]
            lookups = {
                id_column: build_key_map(
                    self._staged[spec.source], id_column, spec.key
                ),
                **lookups,
            }
        return star.fact(
            self._staged[spec.source],
            lookups,
            spec.measures,
            partial(self._join, spec.source),
        )

    def parent_lookups(self, name: str) -> dict[str, DataFrame]:
        """Return a fact's parent lookups, keyed by id column. They are the only inputs shared with other facts."""
        return {
            NATURAL_IDS[parent]: self._lookups[parent]
            for parent in FACTS[name].parents
            if self._has_ids(parent)
        }

    def keys_of(self, source: str) -> DataFrame:
        """Return the surrogate key lookup for ids of `source`: a key map or, for orders, the bridge table."""
        return self._lookups[source]

    def _lookup(self, source: str) -> DataFrame:
        staged_df = self._staged[source]
        id_column = NATURAL_IDS[source]
        if source == ORDERS:
            parent_lookups = {
                NATURAL_IDS[parent]: self._lookups[parent]
                for parent in _ORDER_PARENTS
                if self._has_ids(parent)
            }
            lookup_df = star.build_bridge_lookup(
                staged_df, id_column, parent_lookups, partial(self._join, source)
            )
        else:
            lookup_df = build_key_map(staged_df, id_column, f"{source}_key")
        if self._buckets and id_column in _HIGH_CARDINALITY_IDS:
            return self._buckets.store(lookup_df, id_column)
        return self._share(lookup_df) if self._share else lookup_df

    def _join(
        self, source: str, df: DataFrame, lookup_df: DataFrame, id_column: str
    ) -> DataFrame:
        if self._buckets and id_column == NATURAL_IDS[source]:
            lookup_df = self._buckets.store(lookup_df, id_column)
        elif self._buckets and id_column in _HIGH_CARDINALITY_IDS:
            df = self._buckets.store(df, id_column)
        else:
            return lookup(df, lookup_df, id_column)
        return self._buckets.lookup(df, lookup_df, id_column).drop(id_column)

    def _has_ids(self, source: str) -> bool:
        return (
            source in self._staged
            and NATURAL_IDS[source] in self._staged[source].columns
        )


def build_warehouse_from_raw(
    raw_tables: Mapping[str, DataFrame],
    share: Callable[[DataFrame], DataFrame] | None = None,
) -> Mapping[str, DataFrame]:
    """Build the warehouse directly from a complete set of source tables, with the same result as via staging.

    Staging preserves every source row and its position, so surrogate keys can be assigned on the raw tables.
    Its only effect on a fact is join fan-out, which is counted here and applied after the last shuffle.
    """
    staged_warehouse = Warehouse(Staging(raw_tables))
    raw_warehouse = Warehouse(raw_tables, share)
    fanout_counter = FanoutCounter(raw_tables)

    def get_dimension_lookups(parents: Iterable[str]) -> dict[str, DataFrame]:
        return {
            NATURAL_IDS[parent]: raw_warehouse.keys_of(parent)
            for parent in parents
            if parent != ORDERS
        }

    @cache
    def build_order_bridge() -> DataFrame:
        """Build the order bridge with each order's fan-out, so that child tables are shuffled by order id only once."""
        lookups = get_dimension_lookups(_ORDER_PARENTS)
        id_column = NATURAL_IDS[ORDERS]
        bridge_df = star.fact(
            aggregate_fanout_by_id(
                fanout_counter.counted(ORDERS), id_column, list(lookups)
            ),
            lookups,
            [id_column, STAGED_ROWS],
        )
        return share(bridge_df) if share else bridge_df

    def build_fact(spec: Fact) -> DataFrame:
        fanout_df = fanout_counter.counted(
            spec.source,
            **({ORDERS: build_order_bridge()} if ORDERS in spec.parents else {}),
        )
        id_column = NATURAL_IDS[spec.source]
        lookups = {
            id_column: build_key_map(raw_tables[spec.source], id_column, spec.key),
            **get_dimension_lookups(spec.parents),
        }
        columns = [*spec.columns, STAGED_ROWS]
        return repeat_rows(
            select_existing(star.fact(fanout_df, lookups, columns), columns),
            STAGED_ROWS,
        )

    def build_table(name: str) -> DataFrame:
        if name in FACTS:
            return build_fact(FACTS[name])
        return (
            staged_warehouse.dimension(name)
            if name in DIMENSIONS
            else raw_warehouse.table(name)
        )

    return LazyTables(SOURCES, build_table)


def _build_from_exports(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build_warehouse_from_raw(Exports(spark, folder))[name]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, keeping the first exported version."""
    return _build_from_exports(spark, folder, "dim_customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product, with its category and parent category names."""
    return _build_from_exports(spark, folder, "dim_product")


def dim_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sales channel."""
    return _build_from_exports(spark, folder, "dim_channel")


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per store, with its full address and province."""
    return _build_from_exports(spark, folder, "dim_store")


def dim_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per address, with its province name."""
    return _build_from_exports(spark, folder, "dim_address")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per date on which an order was recorded. Gaps between dates are not filled."""
    return _build_from_exports(spark, folder, DATE_DIMENSION)


def fact_sales_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged order's amount and dates, with its own customer, channel and store keys."""
    return _build_from_exports(spark, folder, "fact_sales_order")


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged payments with the customer, channel and store keys of their order."""
    return _build_from_exports(spark, folder, "fact_payments")


def fact_sales_order_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged order lines with a product key and the customer, channel and store keys of their order."""
    return _build_from_exports(spark, folder, "fact_sales_order_item")


def fact_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged shipments with the customer, channel and store keys of their order."""
    return _build_from_exports(spark, folder, "fact_shipments")


def fact_web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged web sessions with session and customer keys."""
    return _build_from_exports(spark, folder, "fact_web_sessions")


def fact_nps(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged NPS responses with response, customer and channel keys."""
    return _build_from_exports(spark, folder, "fact_nps")


def order_key_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Map each order id to the customer, channel and store keys that its child rows inherit."""
    return Warehouse(Exports(spark, folder)).keys_of(ORDERS)
