"""Read and write CSV tables: UTF-8, comma-separated, with a header, doubled quotes, and empty fields for nulls.

A table is a single file or a directory of part files. Values round-trip unchanged, except that
empty strings become null; `NA` remains a string, and codes keep their leading zeros.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.errors import EncodingError
from starloom.operators.columns import quoted
from starloom.operators.rows import append_null_row
from starloom.sources import files
from starloom.sources.csv_records import SPLIT_FIELDS_SQL, WHOLE_FILE_BYTES, CsvTable

# Cap output files at this many fields (about 20 MB) so readers do not need to split them.
FIELDS_PER_FILE = 2_000_000
# Readers must assume a worst-case decompressed size, so compressed files have a lower cap (1 to 1.5 MB).
FIELDS_PER_COMPRESSED_FILE = 300_000
# Null markers commonly used by databases, spreadsheets and DataFrame libraries.
COMMON_NULL_VALUES = (
    *("NULL", "null", "NA", "N/A", "n/a", "None", "NaN", "nan", "-NaN", "-nan", "<NA>"),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Higher compression levels are much slower on numeric columns and save little space.
_GZIP_LEVEL = {"zlib.compress.level": "FOUR"}
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33

# Tools that store nullable ids as floats write '17.0' or '1.7e1'. Parse both without casting to
# double, which would lose precision for ids above 2^53. Non-integer values become null.
_PARSE_INTEGER_SQL = r"""CASE
    WHEN contains({text}, 'e') OR contains({text}, 'E') THEN
        IF(try_cast({text} AS DECIMAL(38, 18)) % 1 = 0, try_cast(try_cast({text} AS DECIMAL(38, 18)) AS BIGINT), NULL)
    WHEN contains({text}, '.') THEN try_cast(regexp_replace({text}, r'\.0* *\z', '') AS BIGINT)
    ELSE try_cast({text} AS BIGINT)
END"""


@dataclass(frozen=True)
class CsvOptions:
    """Options for lenient CSV parsing.

    Empty fields and exact matches for `null_texts`, quoted or not, are read as null. With
    `pad_short_records`, missing trailing fields are also read as null.
    """

    null_texts: Sequence[str] = ()
    pad_short_records: bool = False
    whole_file_bytes: int = WHOLE_FILE_BYTES


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    position: str | None = None,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read a CSV table, casting columns to `types` by header name. Other columns remain strings.

    If the `position` column is missing from the files, it is prepended as a row number (1..N) in file
    order. The job fails on a wrong field count, an unterminated quote, a part file with a mismatched
    header, or a value that cannot be cast. A blank file returns a DataFrame with no columns.
    """
    table = CsvTable.at(spark, path)
    names = _deduplicate_column_names(table.names)
    if not names:
        return spark.range(0).select()
    position_cols = [position] if position and position not in names else []
    row_number_cols = ["number"] if position_cols else []
    # The explode blocks predicate pushdown, so each record is split only once.
    split_df = table.records(bool(position_cols), options.whole_file_bytes).selectExpr(
        *row_number_cols, f"explode(array({SPLIT_FIELDS_SQL})) AS f"
    )
    field_count_check = (
        f"size(f) {'<=' if options.pad_short_records else '='} {len(names)}"
    )
    validated_df = split_df.filter(
        f"IF({field_count_check}, true, raise_error('not {len(names)} fields: ' || left(to_json(f), 200)))"
    )
    field_exprs = (
        _null_if_sql(f"get(f, {i})", options.null_texts, name)
        for i, name in enumerate(names)
    )
    return cast_columns(
        validated_df.selectExpr(
            *(f"number AS {quoted(name)}" for name in position_cols), *field_exprs
        ),
        types or {},
    )


def require_utf8(spark: SparkSession, paths: list[str]) -> None:
    """Raise `EncodingError` if a file is not UTF-8, since Spark would silently corrupt its non-ASCII characters."""
    if paths:
        invalid_lines = spark.read.text(paths).filter("NOT is_valid_utf8(value)")
        invalid_path = invalid_lines.agg(F.min("_metadata.file_path")).first()[0]
        if invalid_path:
            raise EncodingError(f"{invalid_path} is not UTF-8")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in `types`; a value that cannot be cast fails the job."""
    target_types = {
        name: types.get(name, dtype) if dtype == "string" else dtype
        for name, dtype in df.dtypes
    }
    if target_types == dict(df.dtypes):
        return df
    return df.selectExpr(
        *(
            (
                quoted(name)
                if target_types[name] == dtype
                else _cast_column_sql(name, target_types[name])
            )
            for name, dtype in df.dtypes
        )
    )


def format_for_csv(df: DataFrame) -> DataFrame:
    """Cast `timestamp_ntz` and `double` columns to the string format used by `write_csv`."""
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(name)} AS STRING) AS {quoted(name)}"
                if dtype in ("timestamp_ntz", "double")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a DataFrame as a directory of CSV part files, overwriting any existing output."""
    # With a single column, an empty field would be a blank line, which readers skip.
    empty_value = '""' if len(df.columns) == 1 else ""
    rows_per_file = (
        FIELDS_PER_FILE if compression == "none" else FIELDS_PER_COMPRESSED_FILE
    ) // len(df.columns)
    options = {
        **_DIALECT,
        **_GZIP_LEVEL,
        "nullValue": empty_value,
        "emptyValue": empty_value,
        "maxRecordsPerFile": rows_per_file,
    }
    format_for_csv(df).write.options(**options).csv(
        path, mode="overwrite", header=True, compression=compression
    )


def read_written_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    types: Mapping[str, str],
    null_texts: Sequence[str] = (),
) -> DataFrame:
    """Read `write_csv` output with the given column names. Equivalent to `read_csv`, but several times faster.

    These files are small and contain none of the edge cases that Spark's native parser handles differently.
    """
    schema = StructType([StructField(name, StringType()) for name in names])
    reader = spark.read.options(
        **_DIALECT, header=True, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    raw_df = reader.csv(path, schema)
    if null_texts:
        raw_df = raw_df.selectExpr(
            *(_null_if_sql(quoted(name), null_texts, name) for name in names)
        )
    return cast_columns(raw_df, types)


def write_records(
    records: DataFrame, header: str, path: str, compression: str = "none"
) -> None:
    """Write records (`number`, `value`) verbatim and in order to a new directory of part files with headers."""
    sorted_records = append_null_row(records).orderBy("number")
    is_first_in_partition = F.monotonically_increasing_id() % 2**ROW_BITS == 0
    lines = sorted_records.select(
        F.concat_ws("\n", F.when(is_first_in_partition, F.lit(header)), "value")
    )
    lines.write.option("maxRecordsPerFile", 0).text(
        path, compression=compression, lineSep="\n"
    )
    files.change_part_extensions(records.sparkSession, path, ".txt", ".csv")


def write_record_chunks(
    chunks: DataFrame, header: str, path: str, compression: str = "none"
) -> None:
    """Write each chunk of complete records (`number`, `value`) to a new directory as one part file with a header.

    Part file names preserve the order, so no shuffle is needed.
    """
    spark = chunks.sparkSession
    file_contents = chunks.select(
        "number",
        F.concat_ws("\n", F.lit(header), F.expr("nullif(value, '')")).alias("value"),
    )
    temp_dir = files.TransientFolder(spark, path, "_draft")
    try:
        parts_path = files.join_path(temp_dir.path, "parts")
        file_contents.write.options(**_GZIP_LEVEL).partitionBy("number").text(
            parts_path, compression=compression, lineSep="\n"
        )
        files.flatten_partitions(spark, parts_path, path, ".csv")
    finally:
        temp_dir.discard()


def _null_if_sql(field_sql: str, null_texts: Sequence[str], alias: str) -> str:
    null_literals = ", ".join(
        f"string(x'{marker.encode().hex()}')" for marker in ("", *null_texts)
    )
    return f"IF({field_sql} IN ({null_literals}), NULL, {field_sql}) AS {quoted(alias)}"


def _cast_column_sql(name: str, dtype: str) -> str:
    column = quoted(name)
    cast_sql = (
        _PARSE_INTEGER_SQL.format(text=column)
        if dtype == "bigint"
        else f"try_cast({column} AS {dtype})"
    )
    error_sql = f"raise_error('not a valid {dtype}: ' || to_json(struct({column})))"
    return f"IF({column} IS NULL, NULL, coalesce({cast_sql}, {error_sql})) AS {column}"


def _deduplicate_column_names(names: list[str]) -> list[str]:
    """Append the column index to blank or duplicate (case-insensitive) header names."""
    lowercase_names = [name.lower() for name in names]
    return [
        name if name and lowercase_names.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(names)
    ]
