"""Detect documents that contain exact or approximate matches of passages from an evaluation set.

Each task searches its own documents against an index of the benchmark, so the corpus is not shuffled.
An index covers at most `BLOCK_CHARS` characters plus one item. Larger benchmarks are split into
blocks, each requiring one pass over the corpus that materializes only the detected leaks.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import apply_text_kernel
from starloom.llm.passage_search import MatchRule, PassageIndex
from starloom.llm.tables import null_to_empty, read_table, split_by_ids
from starloom.operators.columns import column, drop_null_rows, unique_column_name
from starloom.operators.joins import lookup
from starloom.operators.rows import union_by_name
from starloom.operators.running import RunningAggregate, with_running_by_integer
from starloom.sources.scratch import materialize, materialize_with_metrics

BLOCK_CHARS = 2**22
DEFAULT_RULE = MatchRule()

_SLICE_BYTES = 2**20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    name: str = "leaks",
) -> DataFrame:
    """Add the column `name`, which lists each item of `benchmark` (`item_id`, `text`) that leaked into `text`.

    Each entry has the `item_id`, the fraction of the item's passages that match (`share`), the edit
    distance of the best match (`edits`), and the code point span (`start`, `end`) covering all matches,
    accurate to within the edit budget. Case, punctuation and whitespace are ignored.

    Null and empty texts have no leaks, and null items never match. Every input row is returned once,
    including duplicates. Benchmark items are deduplicated, and an existing column `name` is replaced.
    """
    blocks = list(_split_benchmark(benchmark))
    if len(blocks) == 1:
        return docs.withColumn(name, _build_leaks_column(blocks[0], rule))

    digest = F.sha2(null_to_empty("text"), 256)
    scans = (
        docs.select(
            digest.alias("digest"), _build_leaks_column(block, rule).alias("leaks")
        )
        for block in blocks
    )
    matches = union_by_name(
        materialize(scan.filter("size(leaks) > 0").distinct()) for scan in scans
    )
    leaks_by_digest = matches.groupBy("digest").agg(
        F.expr("sort_array(flatten(collect_list(leaks))) AS leaks")
    )

    join_key = unique_column_name(docs, f"{name}_digest")
    leaks_col = unique_column_name(docs, f"{name}_found")
    contaminated, clean = split_by_ids(
        docs.withColumn(join_key, digest),
        leaks_by_digest.select(F.col("digest").alias(join_key)),
    )
    annotated = lookup(
        contaminated, leaks_by_digest, join_key, "digest", **{leaks_col: "leaks"}
    ).union(clean.withColumn(leaks_col, F.array()))
    return annotated.withColumn(name, column(leaks_col)).drop(join_key, leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = DEFAULT_RULE
) -> DataFrame:
    """Drop rows that contain a benchmark leak, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "_leaks")
    return (
        find_leaks(docs, benchmark, rule, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item count, largest matched share and match spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "coalesce(array_max(leaks.share), 0D) AS largest_share",
        "array_join(transform(leaks, leak -> concat_ws(':', leak.item_id, leak.start, leak.end)), ',') AS spans",
    )


def _build_leaks_column(block: DataFrame, rule: MatchRule) -> Column:
    index = PassageIndex(block.toArrow().sort_by("item_id"), rule)
    return apply_text_kernel(index.search, index.leaks_type, "text", _SLICE_BYTES)


def _split_benchmark(benchmark: DataFrame) -> Iterator[DataFrame]:
    deduplicated = drop_null_rows(
        benchmark.select("item_id", "text"), "text"
    ).distinct()
    numbered = deduplicated.withColumn("number", F.monotonically_increasing_id())
    items, metrics = materialize_with_metrics(numbered, chars=F.sum(F.length("text")))
    if (metrics["chars"] or 0) <= BLOCK_CHARS:
        yield items
        return
    with_offsets = materialize(
        with_running_by_integer(
            items, [], "number", before=RunningAggregate("sum", "bigint(length(text))")
        )
    )
    for block in range(metrics["chars"] // BLOCK_CHARS + 1):
        yield with_offsets.filter(f"coalesce(before, 0) DIV {BLOCK_CHARS} = {block}")
