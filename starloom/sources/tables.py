"""Helpers for lazily built tables and small literal tables."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class LazyTables(Mapping[str, DataFrame]):
    """A thread-safe mapping that calls `build(name)` on first access and caches the result."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._locks = {name: threading.Lock() for name in names}
        self._build = build
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._build(name)
            return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report. Unlike `createDataFrame`, this needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    parsed_records = F.from_json(
        F.lit(json.dumps(records)), ArrayType(struct_type), {"mode": "FAILFAST"}
    )
    df = spark.range(1, numPartitions=1).select(F.inline(parsed_records))
    # A constant false filter tells the optimizer the table is empty, so it can eliminate joins with it.
    return df if records else df.filter("false")
