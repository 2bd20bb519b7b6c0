"""URL allow and block rules, matched with an equi-join regardless of the number of rules.

A rule specifies a host and a path prefix. Each URL is expanded into the host suffix and path prefix
expressions that a rule could match, and these are joined to the rules on a SHA-256 hash prefix.
Candidates are verified against the full digest, and the longest matching rule takes precedence.

Implemented entirely with the DataFrame API. Spark broadcasts the rules if their measured size allows
it, and otherwise splits a hot expression, such as `com/`, like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import (
    ascii_lower,
    null_to_empty,
    read_table,
    with_struct_fields,
)
from starloom.operators.columns import column, unique_column_name
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize_with_metrics
from starloom.sources.tables import literal_table

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4
RULE_SCHEMA = "verdict string, host string, path string"
# The crawl policy that `page_verdicts` applies.
CRAWL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    rows: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (as host plus path) and `verdict`.

    `rules` has the columns `verdict`, `host` and `path`. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence; ties go to `block`, then
    to the rule that sorts last. If no rule matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the path
    from there to a `?` or `#`. Both are empty if the URL is null or has no `://`. Each input row,
    including duplicates, produces one output row, and existing columns with the four output names are
    replaced. A null rule path is treated as empty. Rules with no host or verdict, or with a non-empty
    path that lacks a leading slash, are ignored.
    """
    rules_by_prefix, shapes = _index_rules_by_prefix(rules, prefix_bytes)
    host, path = (
        null_to_empty(F.regexp_extract(column(url_col), _HOST_AND_PATH_PATTERN, group))
        for group in (1, 2)
    )
    url_parts = (ascii_lower(host).alias("host"), path.alias("path"))
    expressions = _expand_url_expressions(rows.select(*url_parts), shapes).withColumn(
        "digest", F.sha2("expression", 256)
    )
    candidates = expressions.join(
        rules_by_prefix, _hash_prefix("digest", prefix_bytes) == F.col("prefix")
    )
    matches = candidates.selectExpr(
        "place", "explode(filter(rules, rule -> rule.digest = digest)) AS rule"
    )
    best_matches = matches.groupBy("place").agg(F.max("rule").alias("rule"))

    join_key = unique_column_name(rows, "_place")
    rule_col = unique_column_name(rows, "_winner")
    joined_df = lookup(
        rows.withColumn(join_key, F.concat(*url_parts)),
        best_matches,
        join_key,
        "place",
        **{rule_col: "rule"},
    )
    verdict = F.coalesce(f"{rule_col}.verdict", F.lit(default)).alias("verdict")
    return with_struct_fields(
        joined_df,
        F.struct(*url_parts, F.col(f"{rule_col}.text").alias("rule"), verdict),
    ).drop(join_key, rule_col)


def page_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's host, path, best matching crawl rule and verdict."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, literal_table(spark, CRAWL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def _index_rules_by_prefix(
    rules: DataFrame, prefix_bytes: int
) -> tuple[DataFrame, list]:
    """Return the distinct rules grouped by hash prefix, and their shapes as (host label count, path length).

    The rule struct's fields are ordered by precedence. The number of shapes is bounded by URL length.
    """
    normalised_rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
    )
    valid_rules = normalised_rules.filter(
        "verdict IS NOT NULL AND host != '' AND left(path, 1) IN ('', '/')"
    ).distinct()
    text = F.concat("host", "path")
    rule = F.struct(
        F.length(text).alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        text.alias("text"),
        "verdict",
        F.sha2(text, 256).alias("digest"),
    )
    shape = F.struct(
        _count_host_labels("host").alias("labels"), F.length("path").alias("chars")
    )
    materialized_rules, metrics = materialize_with_metrics(
        valid_rules.select(rule.alias("rule"), shape.alias("shape")),
        shapes=F.collect_set("shape"),
    )
    grouped = materialized_rules.groupBy(
        _hash_prefix("rule.digest", prefix_bytes).alias("prefix")
    )
    return grouped.agg(F.collect_list("rule").alias("rules")), sorted(
        map(tuple, metrics["shapes"])
    )


def _expand_url_expressions(urls: DataFrame, shapes: list) -> DataFrame:
    """Expand each URL (`place`) into one host suffix and path prefix expression per shape it is long enough for."""
    shapes_array = F.expr(f"array({', '.join(f'struct{shape}' for shape in shapes)})")
    exploded_df = urls.select(
        "*", F.inline(shapes_array.cast("array<struct<labels: int, chars: int>>"))
    )
    eligible_df = exploded_df.filter(
        (_count_host_labels("host") >= F.col("labels"))
        & (F.length("path") >= F.col("chars"))
    )
    return eligible_df.selectExpr(
        "concat(host, path) AS place",
        "concat(substring_index(host, '.', -labels), left(path, chars)) AS expression",
    )


def _count_host_labels(host_col: str) -> Column:
    return F.length(host_col) - F.length(F.replace(host_col, F.lit("."))) + 1


def _hash_prefix(digest_col: str, prefix_bytes: int) -> Column:
    return F.conv(F.substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("bigint")
