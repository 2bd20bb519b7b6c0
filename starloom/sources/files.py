"""File utilities for any file system that Spark can read, such as HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


class TransientFolder:
    """A uniquely named temporary folder, deleted on `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's top-level entries."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in name order that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    (first_fs, first_path), (second_fs, second_path) = _resolve_path(
        spark, first
    ), _resolve_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def change_part_extensions(
    spark: SparkSession, folder: str, old_extension: str, new_extension: str
) -> None:
    """Change the extension of the part files in a folder that Spark has just written."""
    for name in list_names(spark, folder):
        if name.startswith("part-"):
            rename(
                spark,
                join_path(folder, name),
                join_path(folder, name.replace(old_extension, new_extension)),
            )


def flatten_partitions(
    spark: SparkSession, source: str, target: str, extension: str
) -> None:
    """Move the single file of each newly written `<column>=<number>` partition into `target`, preserving order."""
    for partition in list_names(spark, source):
        if partition_value := partition.partition("=")[2]:
            [name] = (
                name
                for name in list_names(spark, join_path(source, partition))
                if name.startswith("part-")
            )
            target_name = f"part-{int(partition_value):010d}{extension}{name.partition('.txt')[2]}"
            rename(
                spark,
                join_path(source, partition, name),
                join_path(target, target_name),
            )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file atomically, so readers never see a partial write."""
    folder, _, _ = path.rpartition("/")
    temp_path = join_path(folder, f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a digest of the names, sizes and modification times of the data files under `paths`."""
    if not paths:
        return "0-0"
    file_hash = F.xxhash64("path", "length", "modificationTime")
    file_count, digest = (
        list_data_files(spark, paths).agg(F.count("*"), F.bit_xor(file_hash)).first()
    )
    return f"{file_count}-{(digest or 0) % 2**64:x}"


def get_largest_file_size(
    spark: SparkSession, path: str, compression_ratio: int
) -> int:
    """Return the largest data file size under `path` in bytes, scaling compressed files by `compression_ratio`."""
    size_sql = f"length * IF(path RLIKE '[.](gz|bz2|zst|lz4|snappy|deflate)$', {compression_ratio}, 1)"
    return (
        list_data_files(spark, [path]).agg(F.expr(f"max({size_sql})")).first()[0] or 0
    )


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one row per data file under `paths`. Files are only opened if the `content` column is selected."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
