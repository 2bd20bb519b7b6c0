"""Apply kernels to a text column in size-bounded slices.

By default an Arrow batch of documents can be many megabytes, and a NumPy kernel needs many times its input
size in memory. Kernels therefore receive slices of about `SLICE_BYTES`. Texts are never split: a text
that crosses the limit is the last in its slice.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starloom.llm.arrays import lengths_to_offsets, run_offsets
from starloom.llm.tables import null_to_empty

SLICE_BYTES = 4 * 2**20


def configure_arrow_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `SLICE_BYTES`, avoiding several large buffers per task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", SLICE_BYTES)


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Split consecutive rows into `[start, end)` ranges, each exceeding `limit` by less than its last row's size."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return zip(boundaries, boundaries[1:])


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text_column: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to a text column as an Arrow UDF. Nulls are passed to the kernel as empty strings."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in slice_bounds(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield kernel(texts[start:end])

    return F.arrow_udf(apply_kernel, from_arrow_type(return_type))(
        null_to_empty(text_column)
    )


def map_slices(
    docs: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    *extra_columns: str
) -> DataFrame:
    """Map `kernel` over each partition's slices, which contain `text` (never null) and `extra_columns`."""

    def iter_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield batch[start:end]

    return docs.select(*extra_columns, null_to_empty("text").alias("text")).mapInArrow(
        lambda batches: kernel(iter_slices(batches)), schema
    )
