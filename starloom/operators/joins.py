"""Left joins from a child table to a parent, on a numeric or string id.

`attach` and `merge` denormalize with null-safe joins: null matches null, and duplicate parent ids
fan out the child's rows. In `lookup`, null matches nothing and the row count is preserved.

Broadcasts are never forced; Spark chooses one when the measured size allows. For larger tables, rows
are shuffled by a derived join key (`_route`) rather than by the id, so that a skewed id does not end
up in a single task:

* Null foreign keys (guests, orders without a store) are salted across `NULL_SALT_BUCKETS`
  placeholder ids. The salt is a hash of the row's values, so it is deterministic across task retries.
* Other ids are used unchanged. Because the join key is a new column, each side gets its own shuffle
  before the join, even if the parent was just aggregated by its id. Adaptive query execution only
  splits skewed partitions in joins of that shape, so it can split every skewed id here.

That handles skew in the child. Spark cannot split the parent side of a left join, so ids that are
skewed in the parent go through a separate inner join, in which either side can be split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from starloom.operators.columns import (
    POSITION_COLUMN,
    column,
    existing_columns,
    project,
    quoted,
    require_columns,
    unique_column_name,
)
from starloom.operators.rows import estimate_size_bytes
from starloom.operators.skew import find_skewed_ids

NULL_SALT_BUCKETS = 16
SMALL_CHILD_BYTES = 2**18
CHILD_SUFFIX, PARENT_SUFFIX = "_x", "_y"


def attach(
    child: DataFrame,
    parent: DataFrame,
    on: str,
    parent_id: str,
    names: Mapping[str, str],
    crowded: Sequence = (),
) -> DataFrame:
    """Left join the parent columns listed in `names`, renaming them according to that mapping.

    Colliding column names get the suffix `_x` on the child side and `_y` on the parent side.
    `crowded` takes the parent's skewed ids from `find_skewed_ids`; it changes the plan but not the result.
    """
    join = partial(_join, on=on, parent_id=parent_id, names=names)
    if not crowded:
        return join(child, parent, null_routes=NULL_SALT_BUCKETS)
    child_is_skewed, parent_is_skewed = (
        reduce(or_, map(column(name).eqNullSafe, crowded)) for name in (on, parent_id)
    )
    skewed_result = join(
        child.filter(child_is_skewed),
        parent.filter(parent_is_skewed),
        null_routes=1,
        how="inner",
    )
    return join(
        child.filter(~child_is_skewed),
        parent.filter(~parent_is_skewed),
        null_routes=NULL_SALT_BUCKETS,
    ).union(skewed_result)


def attach_unsalted(
    child: DataFrame,
    parent: DataFrame,
    on: str,
    parent_id: str,
    names: Mapping[str, str],
) -> DataFrame:
    """Like `attach`, for ids that are neither null nor skewed. A side already partitioned by its id is not shuffled."""
    require_columns(child, [on])
    require_columns(parent, [parent_id, *names])
    child_names, parent_names = _resolve_name_collisions(child.columns, names)
    join_key = unique_column_name(child, "_route")
    keyed_parent = parent.selectExpr(
        f"{quoted(parent_id)} AS {join_key}",
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in parent_names.items()),
    )
    return (
        child.toDF(*child_names.values())
        .join(keyed_parent, column(child_names[on]) == column(join_key), "left")
        .drop(join_key)
    )


def prune_parent(
    parent: DataFrame, parent_id: str, child: DataFrame, on: str
) -> DataFrame:
    """Drop parent rows that a small child does not reference. If the child is large, return the parent unchanged.

    A left join cannot broadcast its left side, so it would shuffle all of a large parent for a few
    child rows. This semi join lets Spark broadcast the child's ids, subject to its own size check.
    """
    child_ids = project(child, [on]).toDF("_wanted")
    if estimate_size_bytes(child_ids) > SMALL_CHILD_BYTES:
        return parent
    return parent.join(
        child_ids, column(parent_id).eqNullSafe(F.col("_wanted")), "left_semi"
    )


def merge(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Left join the parent's columns under their own names; `on` appears once, at its position in the child."""
    names = {name: name for name in parent.columns if name != on}
    return attach(child, parent, on, on, names, find_skewed_ids(parent, on))


def lookup(
    child: DataFrame,
    lookup_df: DataFrame,
    on: str,
    lookup_id: str | None = None,
    **names: str,
) -> DataFrame:
    """Left join columns from `lookup_df`, which must have one row per id. Null or unmatched ids yield nulls.

    All non-key columns are added, unless specific ones are selected as `new_name="name"`.
    """
    lookup_id = lookup_id or on
    column_mapping = {old: new for new, old in names.items()} or {
        name: name for name in lookup_df.columns if name != lookup_id
    }
    return _join(child, lookup_df, on, lookup_id, column_mapping, null_routes=0)


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose id appears in `ids`, a DataFrame whose only column also exists in `df`."""
    [id_column] = map(quoted, ids.columns)
    join_keys = ids.distinct().selectExpr(f"explode(array({id_column})) AS _route")
    return df.join(join_keys, F.expr(f"{id_column} = _route"), "left_semi")


def _join(
    child: DataFrame,
    parent: DataFrame,
    on: str,
    parent_id: str,
    names: Mapping[str, str],
    null_routes: int,
    how: str = "left",
) -> DataFrame:
    """Join with null-id parent rows replicated across `null_routes` salt buckets; with 0, nulls never match."""
    require_columns(child, [on])
    require_columns(parent, [parent_id, *names])
    id_type = parent.schema[parent_id].dataType.simpleString()
    child_names, parent_names = _resolve_name_collisions(child.columns, names)
    if list(child_names.values()) != child.columns:
        child = child.toDF(*child_names.values())

    parent_key = quoted(parent_id)
    child_key = quoted(child_names[on])
    join_key = unique_column_name(child, "_route")
    is_salted = unique_column_name(child, "_stands_in")
    salt_values = (
        f"CAST(array({', '.join(map(str, range(null_routes)))}) AS ARRAY<{id_type}>)"
    )
    salted_parent = parent.selectExpr(
        f"explode(IF({parent_key} IS NULL, {salt_values}, array({parent_key}))) AS {join_key}",
        f"{parent_key} IS NULL AS {is_salted}",
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in parent_names.items()),
    )
    hash_inputs = ", ".join(map(quoted, _salt_columns(child, child_names[on])))
    salt = f"pmod(hash({hash_inputs or 0}), {null_routes or NULL_SALT_BUCKETS})"
    keys_match = f"coalesce({child_key}, CAST({salt} AS {id_type})) = {join_key}"
    null_flags_match = f"IF({child_key} IS NULL, {is_salted}, NOT {is_salted})"
    return child.join(
        salted_parent, F.expr(f"{keys_match} AND {null_flags_match}"), how
    ).drop(join_key, is_salted)


def _salt_columns(child: DataFrame, on: str) -> list[str]:
    """Choose columns to salt by: the position, or else the first two atomic non-key columns, so others can be pruned."""
    atomic_columns = [
        field.name
        for field in child.schema
        if isinstance(field.dataType, AtomicType) and field.name != on
    ]
    return (
        existing_columns(child, [POSITION_COLUMN, POSITION_COLUMN + CHILD_SUFFIX])
        or atomic_columns[:2]
    )


def _resolve_name_collisions(
    child_columns: list[str], parent_names: Mapping[str, str]
) -> tuple[dict[str, str], dict[str, str]]:
    # Spark resolves names case-insensitively, so names that differ only in case collide too.
    collisions = {name.lower() for name in child_columns} & {
        name.lower() for name in parent_names.values()
    }
    return (
        {
            name: name + CHILD_SUFFIX if name.lower() in collisions else name
            for name in child_columns
        },
        {
            old: new + PARENT_SUFFIX if new.lower() in collisions else new
            for old, new in parent_names.items()
        },
    )
