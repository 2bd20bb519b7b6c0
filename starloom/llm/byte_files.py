"""Binary file I/O: writing through Spark's commit protocol and reading in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.sources.files import change_part_extensions

# URI schemes that support range reads from a task, mapped to their Arrow equivalents.
RANGED_SCHEMES = {
    scheme: scheme for scheme in ("file", "hdfs", "s3", "gs", "abfs", "abfss")
} | {"s3a": "s3"}


def write_terminated_records(
    records: DataFrame, output_dir: str, terminator: bytes, suffix: str
) -> None:
    """Write a single binary column to a new directory, one file per task, with `terminator` after each value.

    Spark's text writer copies bytes without validating them. Using it ensures that output from failed or
    retried task attempts is never visible, and works on any filesystem.
    """
    lines = records.toDF("value").select(F.col("value").cast("string"))
    lines.write.option("encoding", "ISO-8859-1").text(
        output_dir, compression="none", lineSep=terminator.decode("latin-1")
    )
    change_part_extensions(records.sparkSession, output_dir, ".txt", suffix)


def list_file_blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """List the blocks (`path`, `size`, `start`, `end`) of all non-empty files at or under `path`.

    On filesystems that only Spark can open, each file is a single block with its `content` inlined, so
    it must fit in memory.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    sample_path, total_bytes = files.agg(F.first("path"), F.sum("length")).first()
    if not total_bytes or sample_path.partition(":")[0] not in RANGED_SCHEMES:
        return files.selectExpr(
            "path", "length AS size", "0L AS start", "length AS end", "content"
        )
    starts = files.selectExpr(
        "path",
        "length AS size",
        f"explode(sequence(0L, length - 1, {block_bytes})) AS start",
    )
    blocks = starts.selectExpr(
        "*", f"least(start + {block_bytes}, size) AS end", "binary(NULL) AS content"
    )
    return blocks.repartition(
        max(spark.sparkContext.defaultParallelism, total_bytes // block_bytes)
    )


def map_blocks(
    blocks: DataFrame,
    read_block: Callable[[pa.NativeFile, dict], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Call `read_block` with each block's open file and row, and return the output as a DataFrame."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                with _open_block_file(block) as file:
                    yield from read_block(file, block)

    return blocks.mapInArrow(read_partition, from_arrow_schema(schema))


def _open_block_file(block: dict) -> pa.NativeFile:
    if block["content"] is not None:
        return pa.BufferReader(block["content"])
    scheme, _, location = block["path"].partition(":")
    filesystem, path = fs.FileSystem.from_uri(
        f"{RANGED_SCHEMES[scheme]}:{quote(location, safe='/:@')}"
    )
    return filesystem.open_input_file(path)
