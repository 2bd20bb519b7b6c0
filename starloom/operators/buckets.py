"""Bucketed joins of large tables, for jobs that need to limit disk usage.

Shuffle files take two to four times the space of Parquet and serve only one action. Tables bucketed
identically by an id can be joined and grouped on it without a shuffle, so a wide parent table is
written once and reused for all its children.

A bucket cannot be split across tasks. Rows with null or skewed ids are therefore excluded from the
bucketed join, repartitioned across all cores, and joined to their few parent rows using
`operators.joins`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import joins
from starloom.operators.columns import (
    column,
    drop_null_rows,
    quoted,
    unique_column_name,
)
from starloom.operators.rows import repartition_across_cores
from starloom.operators.skew import find_skewed_ids
from starloom.sources.scratch import materialize, materialize_bucketed

# Compressed input per bucket, sized so that a task can sort one bucket in about half a gigabyte.
INPUT_BYTES_PER_BUCKET = 96 * 2**20
# Each task writes a file per bucket. Above this many buckets, a shuffle is cheaper than writing those files.
MAX_UNSHUFFLED_BUCKETS = 200


@dataclass(frozen=True)
class BucketedStore:
    """Writes tables into `count` buckets by id, and joins tables that are bucketed by their join keys.

    Joining a table that is not bucketed this way gives the same result but requires a shuffle.
    """

    count: int

    @classmethod
    def for_input(cls, spark: SparkSession, input_bytes: int) -> BucketedStore:
        """Create a store with enough buckets for `input_bytes`, rounded up to a multiple of the core count."""
        cores = spark.sparkContext.defaultParallelism
        return cls(
            cores * max(1, math.ceil(input_bytes / INPUT_BYTES_PER_BUCKET / cores))
        )

    def store(self, df: DataFrame, id_column: str) -> DataFrame:
        """Materialize `df` as a table bucketed by `id_column`."""
        if self.count > MAX_UNSHUFFLED_BUCKETS:
            # Unlike repartition, the rebalance hint splits skewed buckets across tasks.
            bucket_column = unique_column_name(df, "_bucket")
            df = df.withColumn(
                bucket_column, F.pmod(F.hash(column(id_column)), self.count)
            )
            df = df.hint("rebalance", self.count, bucket_column).drop(bucket_column)
        else:
            # Cap partitions at the number the joins below produce, so many small input files do not add tasks.
            df = df.coalesce(
                self.count + df.sparkSession.sparkContext.defaultParallelism
            )
        return materialize_bucketed(df, id_column, self.count)

    def store_for_grouping(self, df: DataFrame, id_column: str) -> DataFrame:
        """Like `store`, but drop the bucketing if an id is skewed, so that many tasks can aggregate that id."""
        bucketed = self.store(df, id_column)
        return (
            materialize(_repartition_by_all_columns(bucketed))
            if _find_non_null_skewed_ids(bucketed, id_column)
            else bucketed
        )

    def attach(
        self,
        child: DataFrame,
        parent: DataFrame,
        on: str,
        parent_id: str,
        names: Mapping[str, str],
        crowded: Sequence = (),
    ) -> DataFrame:
        """Join bucketed tables with the same semantics as `joins.attach`."""
        skew_join = partial(
            joins.attach, on=on, parent_id=parent_id, names=names, crowded=crowded
        )
        return _join(child, parent, on, parent_id, names, crowded, skew_join)

    def lookup(self, child: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
        """Join bucketed tables with the same semantics as `joins.lookup`."""
        names = {name: name for name in lookup_df.columns if name != on}
        return _join(child, lookup_df, on, on, names, (), partial(joins.lookup, on=on))


def _join(
    child: DataFrame,
    parent: DataFrame,
    on: str,
    parent_id: str,
    names: Mapping[str, str],
    crowded: Sequence,
    skew_join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    skewed_ids = dict.fromkeys([None, *_find_non_null_skewed_ids(child, on), *crowded])
    child_is_skewed, parent_is_skewed = (
        reduce(or_, map(column(name).eqNullSafe, skewed_ids))
        for name in (on, parent_id)
    )
    bucketed_result = joins.attach_unsalted(
        child.filter(~child_is_skewed),
        parent.filter(~parent_is_skewed),
        on,
        parent_id,
        names,
    )
    # Materialize the filtered parent so that Spark's size estimate reflects how small it is.
    return bucketed_result.union(
        skew_join(
            _repartition_by_all_columns(child.filter(child_is_skewed)),
            materialize(parent.filter(parent_is_skewed)),
        )
    )


def _repartition_by_all_columns(df: DataFrame) -> DataFrame:
    return repartition_across_cores(df, *map(quoted, df.columns))


def _find_non_null_skewed_ids(df: DataFrame, id_column: str) -> list:
    return find_skewed_ids(drop_null_rows(df, id_column), id_column)
