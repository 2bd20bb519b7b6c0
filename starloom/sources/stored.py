"""Versioned Parquet tables with atomic, crash-safe batch commits.

A batch writes only its own changes to a new part folder, then a small manifest that lists the parts
of the new version. Until the manifest exists, readers see the previous version; once it exists, that
version cannot be written again. Nothing is ever overwritten or deleted. A table supports only one
writer at a time.

Large parts are partitioned by `_slot`, a bucket derived from the table's first column. Lookups on that
column use partition pruning, so a late-arriving id reads one partition rather than all later history.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import MissingTableError, VersionOrderError
from starloom.operators.columns import column, project, quoted
from starloom.operators.dedupe import keep_last
from starloom.operators.joins import filter_by_ids
from starloom.sources import files
from starloom.sources.tables import literal_table

# Above this many parts, the newest are compacted into one to keep reads cheap.
MAX_PARTS = 16
# To avoid tiny files, smaller parts are written to a single default partition that every lookup reads.
PRUNE_FROM_ROWS = 1_000_000
# Ranges of 2^20 ids or 2^6 days share a partition. Ranges are assigned round-robin to bound the partition count.
ID_RUN_BITS, DAY_RUN_BITS, SLOTS = 20, 6, 1024

_COMMON_SLOT = -1


@dataclass(frozen=True)
class _Version:
    number: int
    previous: int | None
    schema: dict
    key: list[str]
    changes: str
    rows_by_part: dict[str, int]


class StoredTable:
    """A versioned table stored in a folder. Rows are upserted if it has a `key` and appended otherwise.

    `schema` and `key` are used to create the table and are read from its manifest afterwards. The first
    column should be the one that batches look rows up by, since it determines the partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType | None = None,
        key: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = str(folder)
        self._latest = self._load(
            files.find_last_match(spark, files.join_path(folder, "versions", "*.json"))
        )
        if self._latest:
            schema = StructType.fromJson(self._latest.schema)
            key = self._latest.key
        elif schema is None:
            raise MissingTableError(f"there is no stored table in {folder}")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)

    @property
    def next_version(self) -> int:
        """The lowest version that can still be committed; 0 for a new table."""
        return self._latest.number + 1 if self._latest else 0

    def read(
        self, lookup_df: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        If given, the single-column `lookup_df` limits the result to rows with one of its values. That
        column must be immutable per key, because the filter is applied before versions are merged.
        """
        parts = self._parts(before)
        if not parts:
            return literal_table(self._spark, [], self._schema)
        rows = self._scan(parts)
        if lookup_df is not None:
            if (
                max(parts.values()) >= PRUNE_FROM_ROWS
                and lookup_df.dtypes == rows.dtypes[:1]
            ):
                partitions = lookup_df.select(_slot(lookup_df)).distinct().collect()
                rows = rows.filter(
                    F.col("_slot").isin(
                        _COMMON_SLOT, *(partition for (partition,) in partitions)
                    )
                )
            rows = filter_by_ids(rows, lookup_df)
        return self._visible(self._newest(rows) if len(parts) > 1 else rows)

    def rows_added(self, before: int | None = None) -> int:
        """Return the row count of an append-only table from its manifest, without scanning the data."""
        return sum(self._parts(before).values())

    def highest(self, name: str, before: int | None = None) -> object:
        """Return a column's high-water mark (the largest value it has ever held), or None."""
        parts = self._parts(before)
        return self._scan(parts).agg(F.max(column(name))).first()[0] if parts else None

    def commit(
        self,
        version: int,
        rows: DataFrame,
        removed: str = "false",
        in_slots: bool = True,
    ) -> DataFrame:
        """Commit `rows` as a new version and return them as stored. They must not contain duplicate keys.

        Rows matching the SQL condition `removed` are tombstones that delete their key. Commits are
        idempotent: if the version exists, nothing is written and its original rows are returned.
        For a table that is always read in full, `in_slots=False` saves a shuffle and a second copy.
        """
        is_committed = version < self.next_version
        manifest = (
            self._version(version)
            if is_committed
            else self._add_version(version, rows, removed, in_slots)
        )
        if manifest is None:
            raise VersionOrderError(
                f"{self._folder} is past version {version}, which it never had"
            )
        return self._visible(self._scan([manifest.changes]))

    def unused_folders(self) -> list[str]:
        """List the folders that neither of the last two versions needs, for a retention job to delete."""
        if not self._latest:
            return []
        referenced_parts = {
            self._latest.changes,
            *self._latest.rows_by_part,
            *self._parts(before=self._latest.number),
        }
        parts_path = files.join_path(self._folder, "parts")
        return [
            files.join_path(parts_path, name)
            for name in files.list_names(self._spark, parts_path)
            if name not in referenced_parts
        ]

    def _add_version(
        self, version: int, rows: DataFrame, removed: str, in_slots: bool
    ) -> _Version:
        changes_df = rows.selectExpr(
            *(
                f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
                for field in self._schema
            ),
            f"{version}L AS _version",
            f"{removed} AS _removed",
        )
        changes_part, row_count = self._write_part(changes_df, in_slots=False)
        should_partition = in_slots and row_count >= PRUNE_FROM_ROWS
        part = (
            self._write_part(self._scan([changes_part]), in_slots=True)[0]
            if should_partition
            else changes_part
        )
        parts = self._folded(
            self._parts(None) | ({part: row_count} if row_count else {})
        )
        previous_version = self._latest.number if self._latest else None
        manifest = _Version(
            version,
            previous_version,
            self._schema.jsonValue(),
            self._key,
            changes_part,
            parts,
        )
        files.write_json(self._spark, self._version_path(version), asdict(manifest))
        self._latest = manifest
        return manifest

    def _folded(self, parts: dict[str, int]) -> dict[str, int]:
        """Compact the newest parts, stopping at one larger than their total so old rows are rarely rewritten."""
        if len(parts) <= MAX_PARTS:
            return parts
        names = list(parts)
        row_counts = list(parts.values())
        start = len(parts) - 2
        while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        rows = self._newest(self._scan(names[start:]))
        if start == 0:
            rows = rows.filter("NOT _removed")
        name, row_count = self._write_part(
            rows, in_slots=sum(row_counts[start:]) >= PRUNE_FROM_ROWS
        )
        return dict(zip(names[:start], row_counts)) | {name: row_count}

    def _write_part(self, rows: DataFrame, in_slots: bool) -> tuple[str, int]:
        name = f"_part={uuid.uuid4()}"
        observation = Observation()
        bucketed_df = rows.withColumn(
            "_slot", _slot(rows) if in_slots else F.lit(_COMMON_SLOT)
        )
        output_df = bucketed_df.hint("rebalance", "_slot") if in_slots else bucketed_df
        writer = output_df.observe(
            observation, F.count("*").alias("rows")
        ).write.partitionBy("_slot")
        writer.parquet(files.join_path(self._folder, "parts", name))
        return name, observation.get["rows"]

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_version", "long")
            .add("_removed", "boolean")
            .add("_slot", "long")
        )
        parts_path = files.join_path(self._folder, "parts")
        reader = self._spark.read.schema(schema).option("basePath", parts_path)
        return reader.parquet(
            *(files.join_path(parts_path, name) for name in parts)
        ).drop("_part")

    def _newest(self, rows: DataFrame) -> DataFrame:
        return keep_last(rows, *self._key, order=["_version"]) if self._key else rows

    def _visible(self, rows: DataFrame) -> DataFrame:
        return project(rows.filter("NOT _removed"), self._schema.names)

    def _parts(self, before: int | None) -> dict[str, int]:
        manifest = self._latest
        while manifest and before is not None and manifest.number >= before:
            manifest = self._version(manifest.previous)
        return manifest.rows_by_part if manifest else {}

    def _version(self, version: int | None) -> _Version | None:
        return None if version is None else self._load(self._version_path(version))

    def _load(self, path: str | None) -> _Version | None:
        fields = path and files.read_json(self._spark, path)
        return _Version(**fields) if fields else None

    def _version_path(self, version: int) -> str:
        return files.join_path(self._folder, "versions", f"{version:020d}.json")


def _slot(rows: DataFrame) -> Column:
    """Return the `_slot` partition value derived from the first column."""
    name, dtype = rows.dtypes[0]
    if dtype in ("int", "bigint"):
        bucket_key = F.shiftright(column(name), ID_RUN_BITS)
    elif dtype in ("date", "timestamp_ntz"):
        bucket_key = F.shiftright(F.unix_date(column(name).cast("date")), DAY_RUN_BITS)
    else:
        bucket_key = F.xxhash64(column(name))
    return F.coalesce(F.pmod(bucket_key, SLOTS), F.lit(0))
