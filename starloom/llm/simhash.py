"""SimHash fingerprinting and near-duplicate search by Hamming distance.

The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
Fingerprints are split into blocks. Two fingerprints that differ in at most `radius` bits differ in at
most that many blocks, so they share a bucket in a permuted table whose prefix consists of matching
blocks. Only prefixes are compared, so each table is represented by the bitmask of its prefix blocks.

Implemented entirely with the DataFrame API.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import null_to_empty
from starloom.operators.columns import column
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

BITS = 64
TERM_WORDS = 5
# Each word adds its byte length, capped at this limit, to its term's weight, so function words count for less.
WORD_WEIGHT_LIMIT = 10
# These defaults give 20 tables with keys of about 32 bits, which keeps buckets small up to a few billion documents.
RADIUS, BLOCKS = 3, 6
# Buckets with more fingerprints than this are salted to spread them across tasks.
LANE_FINGERPRINTS = 512


def compute_fingerprints(
    rows: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    ngram_size: int = TERM_WORDS,
) -> DataFrame:
    """Return each row's `keys` and 64-bit SimHash `fingerprint`.

    Terms are n-grams of `ngram_size` lowercased words, or all words if there are fewer. Each term
    occurrence adds its weight to the bits set in its hash and subtracts it from the others. Bits with
    a positive sum are set, so null or blank text has fingerprint 0. Rows with the same keys and text
    are deduplicated, null keys are treated like any other value, and no other columns are read.
    """
    terms = extract_weighted_terms(rows, keys, text, ngram_size)
    key_cols = _key_names(keys)

    # Each 64-bit sum packs the set-bit weights of two bit positions, one in each 32-bit half.
    low_bits = range(BITS // 2)
    packed_sums = [
        F.expr(f"sum((shiftright(hash, {bit}) & {2**32 + 1}) * weight) AS ayes_{bit}")
        for bit in low_bits
    ]
    weights_df = terms.groupBy(*key_cols, "variant").agg(
        F.sum("weight").alias("total"), *packed_sums
    )
    bit_weights = [f"ayes_{bit} & {2**32 - 1}" for bit in low_bits] + [
        f"shiftright(ayes_{bit}, 32)" for bit in low_bits
    ]
    bit_exprs = (
        f"shiftleft(bigint(2 * ({bit_weight}) > total), {bit})"
        for bit, bit_weight in enumerate(bit_weights)
    )
    return weights_df.select(*key_cols, F.expr(" | ".join(bit_exprs))).toDF(
        *keys, "fingerprint"
    )


def extract_weighted_terms(
    rows: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    ngram_size: int = TERM_WORDS,
) -> DataFrame:
    """Return each term's `hash` and `weight`, with its row's keys as `key_0`, `key_1`, ... and text hash as `variant`."""
    text_expr = null_to_empty(column(text))
    key_cols = _key_names(keys)
    tokenized_df = rows.select(
        *(column(key).alias(name) for key, name in zip(keys, key_cols)),
        F.xxhash64(text_expr).alias("variant"),
        F.regexp_extract_all(F.lower(text_expr), F.lit(r"\S+"), 0).alias("words"),
    )
    exploded_df = tokenized_df.withColumn(
        "first",
        F.expr(f"explode(sequence(0, greatest(size(words) - {ngram_size}, 0)))"),
    )
    words = [F.get("words", F.col("first") + offset) for offset in range(ngram_size)]
    weight = sum(
        F.least(F.coalesce(F.octet_length(word), F.lit(0)), F.lit(WORD_WEIGHT_LIMIT))
        for word in words
    )
    return exploded_df.select(
        *key_cols, "variant", F.xxhash64(*words).alias("hash"), weight.alias("weight")
    )


def hamming_similarity(first: str, second: str) -> Column:
    """Return the fraction of matching bits between two fingerprint columns. Unrelated texts score about 0.5."""
    return 1 - F.bit_count(column(first).bitwiseXOR(column(second))) / BITS


def as_hex(fingerprint_col: str) -> Column:
    """Format a fingerprint column as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column(fingerprint_col)), BITS // 4, "0"))


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS
) -> DataFrame:
    """Find all pairs of `fingerprint` values `a` < `b` whose Hamming `distance` is at most `radius`.

    Fingerprints are deduplicated first, so a group of duplicates costs no more than one document.
    """
    masks = _table_masks(radius, blocks)
    distinct_df = fingerprints.select("fingerprint").dropna().distinct()
    exploded_df = distinct_df.selectExpr(
        "fingerprint",
        f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS mask",
    )
    keyed_df = exploded_df.selectExpr(
        "fingerprint", "mask", "fingerprint & mask AS front"
    )
    bucket_sizes = keyed_df.groupBy("mask", "front").count().filter("count > 1")
    buckets = materialize(
        bucket_sizes.selectExpr(
            "mask", "front", f"ceil(count / {LANE_FINGERPRINTS}) AS lanes"
        )
    )
    candidates = materialize(keyed_df.join(buckets, ["mask", "front"]))

    salted_df = candidates.selectExpr(
        "mask",
        "front",
        "fingerprint AS a",
        "pmod(xxhash64(fingerprint), lanes) AS lane",
    )
    replicated_df = candidates.selectExpr(
        "mask", "front", "fingerprint AS b", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    # A pair can match in several tables. Emit it only from the first to avoid duplicates.
    first_matching_mask = f"CASE {' '.join(f'WHEN ((a ^ b) & {mask}L) = 0 THEN {mask}L' for mask in masks)} END"
    pairs = salted_df.join(replicated_df, ["mask", "front", "lane"]).filter(
        f"a < b AND bit_count(a ^ b) <= {radius}"
    )
    return pairs.filter(f"mask = {first_matching_mask}").selectExpr(
        "a", "b", "bit_count(a ^ b) AS distance"
    )


def with_near_duplicate_classes(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
    extra_edges: DataFrame | None = None,
) -> DataFrame:
    """Add `class_id`: the smallest `doc_id` in each row's connected component of near-duplicates.

    Edges connect `fingerprint` values within `radius` bits, which only catches almost identical texts.
    Each pair of document ids `a` and `b` in `extra_edges`, such as those from
    `near_copies.find_near_duplicate_edges`, adds another edge.

    `fingerprints` is read several times and should be materialized. Null fingerprints get a null `class_id`.
    """
    min_doc_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    edges = find_hamming_pairs(fingerprints, radius, blocks).select("a", "b")
    if extra_edges is not None:
        with_start_df = lookup(
            extra_edges, fingerprints, "a", "doc_id", start="fingerprint"
        )
        edges = edges.union(
            lookup(
                with_start_df, fingerprints, "b", "doc_id", end="fingerprint"
            ).select("start", "end")
        )
    components = connected_components(edges)
    with_root_df = lookup(min_doc_ids, components, "fingerprint", "node").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    classes = lookup(
        with_root_df,
        with_root_df.groupBy("root").agg(F.min("first").alias("class_id")),
        "root",
    )
    return lookup(
        fingerprints.drop("class_id"), classes, "fingerprint", class_id="class_id"
    )


def _key_names(keys: Sequence[str]) -> list[str]:
    return [f"key_{index}" for index in range(len(keys))]


def _table_masks(radius: int, blocks: int) -> list[int]:
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"the radius must be below the number of blocks, which is at most {BITS}"
        )
    boundaries = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [2**high - 2**low for low, high in zip(boundaries, boundaries[1:])]
    unsigned_masks = map(sum, combinations(block_masks, blocks - radius))
    return [
        mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in unsigned_masks
    ]
