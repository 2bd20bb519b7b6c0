"""Corpus table readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.columns import (
    column,
    drop_null_rows,
    quoted,
    unique_column_name,
)
from starloom.sources.files import join_path
from starloom.sources.scratch import materialize_with_metrics

FOLDS = 5
BROADCAST_ROWS = 2**20
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table from a corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split excluded from training. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(rows, "_fields")
    with_struct_df = rows.withColumn(temp_col, struct)
    return (
        with_struct_df.drop(*with_struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that match `ids` and those that do not. The only column of `ids` is the join key.

    Text is expensive to shuffle, so up to `BROADCAST_ROWS` ids are broadcast. Above that, a Bloom filter
    of that many 64-bit words is broadcast instead, and only rows that pass it are shuffled for the exact join.
    """
    [join_key] = ids.columns
    ids, metrics = materialize_with_metrics(ids, count=F.count("*"))
    if metrics["count"] <= BROADCAST_ROWS:
        return _split_by_match(rows, F.broadcast(ids), rows[join_key] == ids[join_key])
    hash_expr = f"xxhash64(string({quoted(join_key)}))"
    word_index = F.expr(f"pmod({hash_expr}, {BROADCAST_ROWS})")
    mask = F.expr(
        f"shiftleft(1L, int(shiftright({hash_expr}, 40))) | shiftleft(1L, int(shiftright({hash_expr}, 50)))"
    )
    bloom_filter = F.broadcast(
        ids.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    candidates, unmatched_df = _split_by_match(
        rows,
        bloom_filter,
        (bloom_filter["word"] == word_index)
        & (bloom_filter["bits"].bitwiseAND(mask) == mask),
    )
    matched_df, false_positives = _split_by_match(
        candidates, ids, rows[join_key] == ids[join_key]
    )
    return matched_df, unmatched_df.union(false_positives)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row whose text sorts last.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    valid_df = drop_null_rows(docs, "doc_id")
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    duplicates_df, unique_df = split_by_ids(valid_df, duplicate_ids)
    last_row = F.max_by(F.struct(*map(column, docs.columns)), null_to_empty("text"))
    return unique_df.union(
        duplicates_df.groupBy("doc_id").agg(last_row.alias("row")).select("row.*")
    )


def _split_by_match(
    rows: DataFrame, lookup_df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    return rows.join(lookup_df, condition, "left_semi"), rows.join(
        lookup_df, condition, "left_anti"
    )
