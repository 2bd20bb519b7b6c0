"""Base class for all continuous loads.

Exports can arrive weeks late and late rows must not be dropped, so these jobs cannot use a watermark,
and Spark's state store would grow without bound. State is kept in stored tables instead, versioned by
micro-batch id. On restart, Spark replays the unfinished batch with the same id and files. Tables that
have already committed it skip it, so every row is applied exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.errors import VersionOrderError
from starloom.operators.columns import drop_null_rows
from starloom.operators.rows import union_by_name
from starloom.sources import files
from starloom.sources.exports import declared_schema
from starloom.sources.stored import StoredTable

_CHECKPOINT = "checkpoint"


class ContinuousLoad(ABC):
    """Ingests Parquet files as they arrive under `<inbox>/<table>/` and maintains its tables in `folder`.

    The streaming checkpoint is also stored in `folder`, because batch ids are only meaningful
    together with the tables they were committed to.
    """

    reads: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, inbox: str, folder: str):
        self.spark = spark
        self.inbox = str(inbox)
        self.folder = str(folder)

    @abstractmethod
    def load(self, batch_id: int, *batch_dfs: DataFrame) -> None:
        """Merge one micro-batch, given as a DataFrame of new rows for each table in `reads`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or with `availableNow` if none is given."""
        files.make_folder(self.spark, self.folder)
        existing_names = files.list_names(self.spark, self.folder)
        if existing_names and _CHECKPOINT not in existing_names:
            raise VersionOrderError(
                f"{self.folder} has tables but no checkpoint, so new batches would look like old ones"
            )
        stream_df = union_by_name(
            self._arrivals(table, max_files) for table in self.reads
        )
        writer = stream_df.writeStream.foreachBatch(self._unpack).option(
            "checkpointLocation", self.path(_CHECKPOINT)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, max_files: int | None = None) -> None:
        """Load everything that has arrived since the last run, then return."""
        self.start(max_files=max_files).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of one of this load's tables."""
        return files.join_path(self.folder, name)

    def table(self, name: str, schema: str, key: Sequence[str] = ()) -> StoredTable:
        """Open one of this load's stored tables."""
        return StoredTable(self.spark, self.path(name), schema, key)

    def _arrivals(self, table: str, max_files: int | None) -> DataFrame:
        folder = files.join_path(self.inbox, table)
        files.make_folder(self.spark, folder)
        reader = self.spark.readStream.schema(declared_schema(table)).option(
            "recursiveFileLookup", True
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader.option("maxFileAge", "36500d")
        if max_files:
            reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(folder).selectExpr(f"struct(*) AS {table}")

    def _unpack(self, batch_df: DataFrame, batch_id: int) -> None:
        self.load(
            batch_id,
            *(
                drop_null_rows(batch_df, table).select(f"{table}.*")
                for table in self.reads
            ),
        )
