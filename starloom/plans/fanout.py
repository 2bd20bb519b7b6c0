"""Compute join fan-out, the number of staging rows per source row, without materializing those rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import POSITION_COLUMN
from starloom.operators.joins import attach
from starloom.plans.staging import LINKS, ForeignKey, Staging
from starloom.sources.exports import NATURAL_IDS
from starloom.sources.scratch import materialize_for_join

STAGED_ROWS = "staged_rows"


def factor_column(link: ForeignKey) -> str:
    """Return the name of a foreign key's fan-out factor column, e.g. `customer_factor` or `billing_factor`."""
    return link.column.partition("_")[0] + "_factor"


def with_fanout_factors(
    table: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one fan-out factor per foreign key to a source table, and their product as `staged_rows`.

    Each parent has one row per id with its `staged_rows`; unmatched ids default to a factor of 1.
    Any other parent columns are added in the same join.
    """
    factor_columns = [factor_column(link) for link in LINKS[table]]
    for link, factor in zip(LINKS[table], factor_columns):
        column_mapping = {
            name: name
            for name in parents[link.parent].columns
            if name != link.parent_id
        }
        df = attach(
            df,
            parents[link.parent],
            link.column,
            link.parent_id,
            column_mapping | {STAGED_ROWS: factor},
        )
    df = df.withColumns(
        {factor: F.expr(f"coalesce({factor}, 1)") for factor in factor_columns}
    )
    return df.selectExpr("*", f"{' * '.join(['1L', *factor_columns])} AS {STAGED_ROWS}")


def aggregate_fanout_by_id(
    fanout_df: DataFrame, id_column: str, inherited_columns: Sequence[str]
) -> DataFrame:
    """Sum `staged_rows` per id, including null, and take `inherited_columns` from each id's last row.

    Staging joins are null-safe, but no values are inherited through a null id.
    """
    last_values = [
        F.expr(
            f"IF({id_column} IS NULL, NULL, max_by({name}, {POSITION_COLUMN})) AS {name}"
        )
        for name in inherited_columns
    ]
    return fanout_df.groupBy(id_column).agg(
        F.sum(STAGED_ROWS).alias(STAGED_ROWS), *last_values
    )


class FanoutCounter:
    """Counts the rows that staging would produce from the given source tables."""

    def __init__(self, raw_tables: Mapping[str, DataFrame]):
        self._raw = raw_tables
        self._staging = Staging(raw_tables)
        self._repeated: dict[str, DataFrame] = {}

    def counted(self, table: str, **parent_overrides: DataFrame) -> DataFrame:
        """Apply `with_fanout_factors` to a source table. `parent_overrides` supplies per-id counts by parent name."""
        parents = {link.parent for link in LINKS[table]} - set(parent_overrides)
        return with_fanout_factors(
            table,
            self._raw[table],
            {name: self._repeated_ids(name, table) for name in parents}
            | parent_overrides,
        )

    def _repeated_ids(self, parent: str, child: str) -> DataFrame:
        """Return the parent ids with more than one staged row. Spark broadcasts the result if it is small enough."""
        if parent not in self._repeated:
            if len(LINKS[parent]) > 1:
                parent_df = self.counted(parent)
                count_expr = f"sum({STAGED_ROWS})"
            else:
                parent_df = self._staging[parent]
                count_expr = "count(*)"
            counts_df = parent_df.groupBy(NATURAL_IDS[parent]).agg(
                F.expr(f"{count_expr} AS {STAGED_ROWS}")
            )
            self._repeated[parent] = materialize_for_join(
                counts_df.filter(f"{STAGED_ROWS} > 1"), joined_to=self._raw[child]
            )
        return self._repeated[parent]
