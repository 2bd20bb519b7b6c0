"""Materialize intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.errors import StarloomError
from starloom.operators.rows import estimate_size_bytes
from starloom.sources.files import TransientFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PLAINLY_SMALL_BYTES = 2**20
LARGE_BYTES = 32 * 2**20

_JOB_FOLDER = "starloom.scratch.folder"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet v2 delta-encodes ids and positions. Dictionary encoding is not worth its overhead in small files.
_COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create a folder that every executor can access. It is deleted when the application exits."""
    return TransientFolder(spark, _get_shared_root(spark), f"starloom-{label}").path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and return it with its lineage truncated.

    The result is stored as Parquet rather than as an RDD checkpoint, so downstream plans still get
    column pruning and accurate size statistics. The files are kept until the enclosing `job_scratch`
    block exits or, if there is none, until the application exits.
    """
    spark = rows.sparkSession
    path = _new_scratch_path(spark)
    # A job stores many full tables at once, so trade a little time for better compression.
    rows.write.parquet(path, compression="zstd" if _get_job_folder(spark) else None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, id_column: str, num_buckets: int
) -> DataFrame:
    """Materialize a DataFrame bucketed by `id_column` to avoid later shuffles on that column.

    Spark only reads bucketing metadata from its catalog. The entry is dropped as soon as it has been read.
    """
    spark = rows.sparkSession
    table_name = f"starloom_scratch_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(
        **_COMPACT_PARQUET, path=_new_scratch_path(spark)
    )
    writer.bucketBy(num_buckets, id_column).saveAsTable(table_name)
    try:
        return spark.table(table_name).select("*")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the named aggregate metrics, computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_for_join(rows: DataFrame, joined_to: DataFrame) -> DataFrame:
    """Materialize a table whose size is probably overestimated, if it will be joined to a large one.

    Spark cannot reliably estimate the output size of a join or an aggregation. It may switch to a
    broadcast join at runtime, but often only after needlessly shuffling the other side.
    """
    should_materialize = (
        estimate_size_bytes(joined_to) >= LARGE_BYTES
        and estimate_size_bytes(rows) > PLAINLY_SMALL_BYTES
    )
    return materialize(rows) if should_materialize else rows


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in the block on exit. Intended for jobs that write out their result.

    The scope includes threads started from the block by `run_in_parallel`, but no others.
    """
    sc = spark.sparkContext
    folder = TransientFolder(spark, _get_shared_root(spark), "starloom-job")
    previous_path = sc.getLocalProperty(_JOB_FOLDER)
    sc.setLocalProperty(_JOB_FOLDER, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_JOB_FOLDER, previous_path)
        folder.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _get_job_folder(spark: SparkSession) -> str | None:
    return spark.sparkContext.getLocalProperty(_JOB_FOLDER)


def _new_scratch_path(spark: SparkSession) -> str:
    return join_path(
        _get_job_folder(spark) or create_scratch_folder(spark), uuid.uuid4().hex
    )


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return "file://" + tempfile.gettempdir()
    raise StarloomError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors share"
    )
