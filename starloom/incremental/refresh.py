"""Incrementally refresh a stored warehouse from a delivery of new raw rows, matching the result of a full rebuild.

An id is *touched* if it appears in the delivery or belongs to an existing row that references a touched id:
a late-arriving parent resolves that row's foreign key, a duplicate parent causes join fan-out, and an updated
order changes its inherited keys. Tables are processed parents first, and only new and touched rows are written.

Each source table has up to three stored tables: its rows, its key map, and a per-id lookup for its child
tables. Each fact row is stored once, with the fan-out factor that the staging joins would produce.
Touched rows are scattered throughout these tables, so the tables are not bucketed (`in_slots=False`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import IncompleteBuildError
from starloom.incremental.merges import insert_distinct_rows, extend_key_map
from starloom.operators import star
from starloom.operators.columns import (
    POSITION_COLUMN,
    select_existing,
    position_columns,
    project,
)
from starloom.operators.dedupe import keep_first
from starloom.operators.joins import attach, lookup
from starloom.operators.rows import repeat_rows
from starloom.plans.fanout import (
    STAGED_ROWS,
    with_fanout_factors,
    aggregate_fanout_by_id,
)
from starloom.plans.staging import LINKS, Staging
from starloom.plans.warehouse import (
    DATE_COLUMNS,
    DATE_DIMENSION,
    DIMENSIONS,
    FACTS,
    ORDERS,
    SOURCES,
    Dimension,
)
from starloom.session import run_in_parallel
from starloom.sources import files
from starloom.sources.csv_files import require_utf8
from starloom.sources.exports import (
    NATURAL_IDS,
    TABLES,
    Exports,
    declared_schema,
    declared_types,
)
from starloom.sources.layers import Layer
from starloom.sources.scratch import job_scratch, materialize, releasing_shuffles
from starloom.sources.stored import StoredTable
from starloom.sources.tables import LazyTables, literal_table

_DIMENSION_BY_SOURCE = {spec.source: spec for spec in DIMENSIONS.values()}
_FACT_BY_SOURCE = {spec.source: spec for spec in FACTS.values()}
_DIMENSION_KEYS = [f"{source}_key" for source in _DIMENSION_BY_SOURCE]
_LOADS = "loads"


def refresh_warehouse(
    spark: SparkSession, delivery_dir: str, load_no: int, warehouse_dir: str
) -> None:
    """Apply a delivery of raw CSV tables to the stored warehouse, creating the warehouse if needed.

    Each table needs a `src_pos` column that increases across deliveries; a missing table is treated as
    having no new rows. Load numbers must also increase. Rerunning a completed or interrupted load
    never loses or duplicates rows. An interrupted load must be rerun before the next one can start.
    """
    delivery = Layer(spark, delivery_dir)
    delivery.require_complete()
    require_utf8(
        spark, [delivery.path(table) for table in TABLES if delivery.has(table)]
    )
    last_started, last_completed = (
        _get_last_load_no(spark, warehouse_dir, state) for state in ("begun", "ended")
    )
    if last_started not in (last_completed, load_no):
        raise IncompleteBuildError(
            f"load {last_started} of {warehouse_dir} did not finish; run it again"
        )
    marker_prefix = files.join_path(warehouse_dir, _LOADS, f"{load_no:020d}")
    if files.exists(spark, f"{marker_prefix}-ended"):
        return
    if last_started != load_no:
        files.write_json(spark, f"{marker_prefix}-begun", {"delivery": delivery_dir})
    with job_scratch(spark), releasing_shuffles(spark):
        load = _IncrementalLoad(delivery, load_no, warehouse_dir)
        run_in_parallel(spark, lambda table: load.touched[table], TABLES)
    files.write_json(spark, f"{marker_prefix}-ended", {"delivery": delivery_dir})


def read_refreshed_tables(
    spark: SparkSession, warehouse_dir: str
) -> dict[str, DataFrame]:
    """Read the dimension and fact tables as of the last completed load."""
    last_completed = _get_last_load_no(spark, warehouse_dir, "ended")
    if last_completed is None:
        raise IncompleteBuildError(f"no load of {warehouse_dir} has finished")

    def read_table(name: str) -> DataFrame:
        kind = "rows" if name in FACTS else "ids" if name in DIMENSIONS else "dates"
        df = StoredTable(
            spark, files.join_path(warehouse_dir, SOURCES[name], kind)
        ).read(before=last_completed + 1)
        if name == DATE_DIMENSION:
            return star.build_date_dimension(df, "date")
        if name in DIMENSIONS:
            return df.drop(STAGED_ROWS)
        return select_existing(repeat_rows(df, STAGED_ROWS), FACTS[name].columns)

    return dict(zip(SOURCES, run_in_parallel(spark, read_table, SOURCES)))


def _get_last_load_no(
    spark: SparkSession, warehouse_dir: str, state: str
) -> int | None:
    marker_path = files.find_last_match(
        spark, files.join_path(warehouse_dir, _LOADS, f"[0-9]*-{state}")
    )
    return (
        int(marker_path.rpartition("/")[2].partition("-")[0]) if marker_path else None
    )


class _IncrementalLoad:
    """Lazy load of one delivery. Accessing `touched[table]` loads that table after its parents and returns its touched ids."""

    def __init__(self, delivery: Layer, load_no: int, warehouse_dir: str):
        self._spark = delivery.spark
        self._delivery = delivery
        self._load_no = load_no
        self._folder = warehouse_dir
        self.touched = LazyTables(TABLES, self._apply)

    def _apply(self, table: str) -> DataFrame:
        if self._delivery.has(table):
            incoming = materialize(Exports(self._spark, self._delivery.folder)[table])
        else:
            incoming = literal_table(self._spark, [], declared_schema(table))
        changes = (
            incoming.union(materialize(self._affected(table, incoming)))
            if LINKS[table]
            else incoming
        )
        touched_ids = materialize(changes.select(NATURAL_IDS[table]).distinct())
        if table in _FACT_BY_SOURCE:
            self._store_fact(table, changes)
        else:
            self._commit(
                table,
                "rows",
                project(
                    incoming, dict.fromkeys([NATURAL_IDS[table], *incoming.columns])
                ),
            )
        if table in _DIMENSION_BY_SOURCE:
            self._store_dimension(_DIMENSION_BY_SOURCE[table], touched_ids)
        elif table == ORDERS:
            self._store_orders(incoming, touched_ids)
        return touched_ids

    def _affected(self, table: str, incoming: DataFrame) -> DataFrame:
        """Return existing rows whose foreign keys reference a touched id."""
        existing = self._table(table, "rows", declared_schema(table)).read(
            before=self._load_no
        )
        for link in LINKS[table]:
            parent_ids = (
                incoming.select(link.parent_id).distinct()
                if link.parent == table
                else self.touched[link.parent]
            )
            existing = _flag_matching_ids(
                existing, link.column, parent_ids, f"_hits_{link.column}"
            )
        is_affected = F.coalesce(*(f"_hits_{link.column}" for link in LINKS[table]))
        return project(existing.filter(is_affected), declared_types(table))

    def _store_fact(self, table: str, df: DataFrame) -> None:
        spec = _FACT_BY_SOURCE[table]
        id_column = NATURAL_IDS[table]
        parent_lookups = {}
        for link in LINKS[table]:
            dimension_keys = _DIMENSION_KEYS if link.parent in spec.parents else []
            parent_df = self._table(link.parent, "ids").read()
            renamed = parent_df.withColumnRenamed(
                f"{link.parent}_natural_key", link.parent_id
            )
            parent_lookups[link.parent] = select_existing(
                renamed, [link.parent_id, STAGED_ROWS, *dimension_keys]
            )
        keyed = lookup(
            with_fanout_factors(table, df, parent_lookups),
            self._keys(table, df, spec.key),
            id_column,
        )
        fact_df = select_existing(
            keyed, dict.fromkeys([id_column, *df.columns, *spec.columns, STAGED_ROWS])
        )
        self._commit(table, "rows", fact_df, key=[POSITION_COLUMN])

    def _store_dimension(self, spec: Dimension, touched_ids: DataFrame) -> None:
        table = spec.source
        id_column = NATURAL_IDS[spec.source]
        source_df = self._rows_of(table, touched_ids)
        raw_tables = LazyTables(
            TABLES, lambda name: source_df if name == table else self._rows_of(name)
        )
        staged = materialize(
            star.require_non_null_ids(Staging(raw_tables)[table], id_column)
        )
        deduplicated = keep_first(staged, id_column, order=position_columns(staged))
        dimension_df = spec.shaped(
            star.to_dimension_rows(
                lookup(deduplicated, self._keys(table, staged), id_column),
                table,
                id_column,
            )
        )
        row_counts = staged.groupBy(id_column).agg(F.count("*").alias(STAGED_ROWS))
        natural_key = f"{table}_natural_key"
        self._commit(
            table,
            "ids",
            lookup(dimension_df, row_counts, natural_key, id_column),
            key=[natural_key],
        )

    def _store_orders(self, incoming: DataFrame, touched_ids: DataFrame) -> None:
        [id_column] = touched_ids.columns
        orders = _flag_matching_ids(
            self._table(ORDERS, "rows").read(), id_column, touched_ids, "_touched"
        ).filter("_touched")
        inherited_keys = [f"{parent}_key" for parent in _FACT_BY_SOURCE[ORDERS].parents]
        self._commit(
            ORDERS,
            "ids",
            aggregate_fanout_by_id(orders, id_column, inherited_keys),
            key=[id_column],
        )
        dates = incoming.select(
            star.extract_date(incoming, DATE_COLUMNS[0]).alias("date")
        )
        insert_distinct_rows(
            self._table(ORDERS, "dates", "date date"), self._load_no, dates
        )

    def _rows_of(self, table: str, ids: DataFrame | None = None) -> DataFrame:
        """Read all source rows loaded so far, optionally filtered to `ids`."""
        df = self._table(table, "rows").read()
        if ids is not None:
            df = _flag_matching_ids(df, NATURAL_IDS[table], ids, "_touched").filter(
                "_touched"
            )
        return project(df, declared_types(table))

    def _keys(self, table: str, df: DataFrame, key: str | None = None) -> DataFrame:
        table_dir = files.join_path(self._folder, table, "keys")
        return extend_key_map(
            table_dir,
            self._load_no,
            df,
            NATURAL_IDS[table],
            key or f"{table}_key",
            in_slots=False,
        )

    def _commit(
        self, table: str, kind: str, df: DataFrame, key: Sequence[str] = ()
    ) -> None:
        table_dir = files.join_path(self._folder, table, kind)
        StoredTable(self._spark, table_dir, df.schema, key).commit(
            self._load_no, df, in_slots=False
        )

    def _table(self, table: str, kind: str, schema: str | None = None) -> StoredTable:
        return StoredTable(
            self._spark, files.join_path(self._folder, table, kind), schema
        )


def _flag_matching_ids(
    df: DataFrame, on: str, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`: true where `on` has a null-safe match in the distinct `ids`, otherwise null."""
    return attach(
        df,
        ids.withColumn(flag_column, F.lit(True)),
        on,
        ids.columns[0],
        {flag_column: flag_column},
    )
