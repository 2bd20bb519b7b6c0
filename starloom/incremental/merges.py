"""Strategies for merging a batch into a stored table.

Each merge reads only the stored rows that the batch references and writes only the changes. Reads use
the table snapshot preceding the batch's version, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.columns import (
    POSITION_COLUMN,
    drop_null_rows,
    existing_columns,
    project,
    quoted,
)
from starloom.operators.dedupe import latest, originals
from starloom.operators.joins import lookup, filter_by_ids
from starloom.operators.keys import get_first_positions, with_row_number
from starloom.operators.rows import estimate_size_bytes
from starloom.sources.stored import StoredTable

REPLACED = "replaced"
SMALL_LOOKUP_BYTES = 8 * 2**20


def prune_lookups(
    batch: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Filter large lookup tables to the batch's ids to avoid shuffling a full dimension for a small batch."""

    def prune(id_column: str, lookup_df: DataFrame) -> DataFrame:
        return (
            lookup_df
            if estimate_size_bytes(lookup_df) <= SMALL_LOOKUP_BYTES
            else filter_by_ids(lookup_df, project(batch, [id_column]))
        )

    return {
        id_column: prune(id_column, lookups[id_column])
        for id_column in existing_columns(batch, lookups)
    }


def extend_key_map(
    table_dir: str,
    version: int,
    batch: DataFrame,
    id_column: str,
    surrogate_key: str,
    in_slots: bool = True,
) -> DataFrame:
    """Assign the next surrogate keys to new ids in first-seen order, and return the keys of all ids in the batch."""
    ids = project(batch, [id_column])
    key_map = StoredTable(
        batch.sparkSession,
        table_dir,
        StructType(list(ids.schema)).add(surrogate_key, "long"),
    )
    new_ids = get_first_positions(batch, id_column).join(
        key_map.read(ids, before=version), id_column, "left_anti"
    )
    existing_count = key_map.rows_added(before=version)
    new_keys = key_map.commit(
        version,
        with_row_number(new_ids, surrogate_key, start=existing_count + 1),
        in_slots=in_slots,
    )
    return key_map.read(ids) if existing_count else new_keys


def insert_distinct_rows(
    table: StoredTable, version: int, batch: DataFrame
) -> DataFrame:
    """Insert and return the distinct rows not already in the table, skipping rows that contain nulls."""
    non_null = drop_null_rows(batch, *batch.columns)
    existing = table.read(project(non_null, non_null.columns[:1]), before=version)
    return table.commit(
        version, non_null.distinct().join(existing, non_null.columns, "left_anti")
    )


class CurrentStateTable:
    """Table holding one row per id: the one with the highest source position, or the lowest if `first_wins` is set.

    The result is independent of batch boundaries, batch order and replays. Rows with a null id
    are ignored.
    """

    def __init__(
        self,
        template_df: DataFrame,
        table_dir: str,
        id_column: str,
        first_wins: bool = False,
    ):
        attributes = [
            name
            for name in template_df.columns
            if name not in (id_column, POSITION_COLUMN)
        ]
        row_schema = project(
            template_df, [id_column, *attributes, POSITION_COLUMN]
        ).schema.toNullable()
        schema = StructType(list(row_schema)).add(REPLACED, row_schema)
        self._table = StoredTable(
            template_df.sparkSession, table_dir, schema, key=[id_column]
        )
        self._id = id_column
        self._first_wins = first_wins

    def read(
        self, ids: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, filtered as in `StoredTable.read`."""
        return self._table.read(ids, before).drop(REPLACED)

    def merge(self, batch: DataFrame, version: int | None = None) -> DataFrame:
        """Merge a batch and return the upserted rows, each with its previous row (if any) in `replaced`."""
        version = self._table.next_version if version is None else version
        deduplicate, comparison_op = (
            (originals, "<") if self._first_wins else (latest, ">")
        )
        existing = self.read(project(batch, [self._id]), before=version)
        previous_rows = existing.selectExpr(
            quoted(self._id), f"struct(*) AS {REPLACED}"
        )
        candidates = lookup(deduplicate(batch, self._id), previous_rows, self._id)
        upserts = candidates.filter(
            f"{REPLACED} IS NULL OR {POSITION_COLUMN} {comparison_op} {REPLACED}.{POSITION_COLUMN}"
        )
        return self._table.commit(version, upserts)


def to_signed_deltas(upserts: DataFrame) -> DataFrame:
    """Convert `CurrentStateTable.merge` output to deltas with a `sign`: 1 for additions, -1 for retractions."""
    additions = upserts.drop(REPLACED).selectExpr("*", "1L AS sign")
    return additions.unionByName(
        drop_null_rows(upserts, REPLACED).selectExpr(f"{REPLACED}.*", "-1L AS sign")
    )


def apply_deltas_to_totals(
    totals: StoredTable,
    version: int,
    deltas: DataFrame,
    group_columns: Sequence[str],
    count_column: str,
) -> None:
    """Add signed deltas to the stored group totals, deleting groups whose `count_column` reaches 0.

    The first grouping column must not be null.
    """
    existing = totals.read(project(deltas, group_columns[:1]), before=version)
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas.columns if name not in group_columns
    ]
    totals.commit(
        version,
        existing.unionByName(deltas).groupBy(*group_columns).agg(*sum_exprs),
        removed=f"{count_column} = 0",
    )
