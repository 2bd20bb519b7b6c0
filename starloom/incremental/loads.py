"""Incrementally load exports into stored tables, keeping surrogate keys stable."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.incremental.merges import CurrentStateTable, extend_key_map, prune_lookups
from starloom.operators import star
from starloom.operators.columns import (
    POSITION_COLUMN,
    position_columns,
    quoted,
    drop_position_columns,
)
from starloom.operators.dedupe import keep_last
from starloom.operators.joins import lookup
from starloom.operators.keys import get_first_positions, with_row_number
from starloom.plans.warehouse import FACTS
from starloom.sources.exports import NATURAL_IDS
from starloom.sources.files import join_path
from starloom.sources.scratch import materialize
from starloom.sources.stored import StoredTable


def upsert_dimension(
    source_df: DataFrame, table_dir: str, name: str, id_column: str, load_no: int
) -> DataFrame:
    """Upsert an export into the dimension stored in `table_dir`, creating the dimension if needed.

    The initial load keeps the first row per id, matching a full rebuild. In later loads, the last row
    per id overwrites all attributes; existing ids keep their surrogate key and new ids get the next keys.
    Returns the full dimension with an `action` per row: 'inserted', 'updated' or 'kept'. Load numbers
    must increase; rerunning a load is idempotent.
    """
    initial_load = star.dimension(source_df, name, id_column)
    surrogate_key = f"{name}_key"
    natural_key = f"{name}_natural_key"
    table = StoredTable(
        source_df.sparkSession, table_dir, initial_load.schema, [natural_key]
    )
    max_key = table.highest(surrogate_key, before=load_no) or 0
    if table.next_version:
        validated = star.require_non_null_ids(source_df, id_column).withColumnRenamed(
            id_column, natural_key
        )
        changes = _detect_dimension_changes(
            table, validated, surrogate_key, natural_key, max_key
        )
    else:
        changes = initial_load
    actions = table.commit(load_no, changes).selectExpr(
        natural_key, f"IF({surrogate_key} > {max_key}, 'inserted', 'updated') AS action"
    )
    return lookup(table.read(), actions, natural_key).fillna({"action": "kept"})


def _detect_dimension_changes(
    table: StoredTable,
    source_df: DataFrame,
    surrogate_key: str,
    natural_key: str,
    max_key: int,
) -> DataFrame:
    existing = materialize(table.read(source_df.select(natural_key)))
    new_ids = get_first_positions(source_df, natural_key).join(
        existing, natural_key, "left_anti"
    )
    new_keys = with_row_number(new_ids, surrogate_key, start=max_key + 1).drop(
        POSITION_COLUMN
    )
    incoming = drop_position_columns(
        keep_last(source_df, natural_key, order=position_columns(source_df))
    )
    attributes_expr = f"struct({', '.join(map(quoted, incoming.columns))})"
    existing_keys = existing.selectExpr(
        natural_key, surrogate_key, f"{attributes_expr} AS _stored"
    )
    keyed = lookup(
        incoming,
        existing_keys.unionByName(new_keys, allowMissingColumns=True),
        natural_key,
    )
    return keyed.filter(f"NOT ({attributes_expr} <=> _stored)")


def append_fact(
    batch: DataFrame,
    base_dir: str,
    name: str,
    load_no: int,
    lookups: Mapping[str, DataFrame],
) -> DataFrame:
    """Append a batch to the named fact table in `base_dir` and return the full table, including `load_no`.

    Existing ids keep their surrogate key and new ids continue the sequence. `lookups` provides the
    dimension keys, as in `star.fact`. Load numbers must increase; rerunning a load is idempotent.
    """
    spec = FACTS[name]
    id_column = NATURAL_IDS[spec.source]
    key_map = extend_key_map(
        join_path(base_dir, "keys"), load_no, batch, id_column, spec.key
    )
    fact_df = star.fact(
        batch, {id_column: key_map, **prune_lookups(batch, lookups)}, spec.measures
    )
    fact_df = fact_df.withColumn("load_no", F.lit(load_no))
    table = StoredTable(batch.sparkSession, join_path(base_dir, name), fact_df.schema)
    table.commit(load_no, fact_df)
    return table.read()


def merge_updates(
    batch: DataFrame, table_dir: str, quarantine_dir: str, id_column: str
) -> DataFrame:
    """Merge a batch into the current-state table and return the updated table.

    The result is independent of batch boundaries, batch order and replays. Rows with a null id cannot
    be merged; they are deduplicated and written to the quarantine table.
    """
    quarantine = StoredTable(
        batch.sparkSession, quarantine_dir, batch.schema, [POSITION_COLUMN]
    )
    quarantine.commit(
        quarantine.next_version, batch.filter(f"{quoted(id_column)} IS NULL").distinct()
    )
    state_table = CurrentStateTable(batch, table_dir, id_column)
    state_table.merge(batch)
    return state_table.read()
