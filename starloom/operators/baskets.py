"""Market basket analysis: exact co-occurrence counts for item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import drop_null_rows, project
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize, materialize_with_metrics

# Baskets are split into blocks of about this many items; a task holds at most two blocks of a basket at once.
BLOCK_ITEMS = 64
_MASK_BITS = 62


def find_frequent_pairs(
    rows: DataFrame, basket_column: str, item_column: str, min_baskets: int
) -> DataFrame:
    """Return the pairs `item_a < item_b` that occur in at least `min_baskets` baskets, with counts and lift.

    The number of pairs is quadratic in basket size. Three optimizations limit the cost of large
    baskets while keeping the counts exact:

    * Items in fewer than `min_baskets` baskets cannot form a frequent pair, and are pruned first.
    * A frequent pair must occur in some basket outside the `min_baskets - 1` largest, so those are
      never expanded into pairs. Each item has a bitmask of its membership in them, and the number
      of shared bits is added to the count of each pair found elsewhere.
    * Any other large basket is split into blocks, and its block pairs are distributed across the cluster.
    """
    basket_items = materialize(
        drop_null_rows(
            project(rows, [basket_column, item_column]), basket_column, item_column
        )
        .toDF("basket", "item")
        .distinct()
    )
    basket_sizes, metrics = materialize_with_metrics(
        basket_items.groupBy("basket").count(), baskets=F.count("*")
    )
    large_baskets = _find_large_baskets(basket_sizes, min(min_baskets - 1, _MASK_BITS))
    enriched_items = lookup(basket_items, large_baskets, "basket").fillna(
        {"blocks": 1, "bit": 0}
    )
    item_stats = enriched_items.groupBy("item").agg(
        F.expr("count(*) AS baskets"), F.expr("bit_or(bit) AS bits")
    )
    frequent_items = materialize(item_stats.filter(f"baskets >= {min_baskets}"))

    pairs = (
        _generate_item_pairs(
            enriched_items.filter("bit = 0").join(frequent_items, "item", "left_semi")
        )
        .groupBy("item_a", "item_b")
        .count()
    )
    pairs = lookup(
        pairs, frequent_items, "item_a", "item", baskets_a="baskets", bits_a="bits"
    )
    pairs = lookup(
        pairs, frequent_items, "item_b", "item", baskets_b="baskets", bits_b="bits"
    )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "count + bit_count(bits_a & bits_b) AS shared_baskets",
        "baskets_a",
        "baskets_b",
        f"shared_baskets / baskets_a * {metrics['baskets']} / baskets_b AS lift",
    ).filter(f"shared_baskets >= {min_baskets}")


def _find_large_baskets(basket_sizes: DataFrame, max_masked_baskets: int) -> DataFrame:
    """Return baskets that span multiple `blocks`, with a unique mask `bit` for the largest and 0 for the rest."""
    large_baskets = basket_sizes.filter(f"count > {BLOCK_ITEMS}")
    bit = F.lit(0).cast("bigint")
    for index, row in enumerate(
        large_baskets.orderBy(F.desc("count"), "basket").take(max_masked_baskets)
    ):
        bit = F.when(F.col("basket") == row.basket, 1 << index).otherwise(bit)
    return materialize(
        large_baskets.select(
            "basket", F.expr(f"ceil(count / {BLOCK_ITEMS}) AS blocks"), bit.alias("bit")
        )
    )


def _generate_item_pairs(basket_items: DataFrame) -> DataFrame:
    block = F.expr("pmod(xxhash64(item), blocks) AS block")
    blocks = basket_items.groupBy("basket", "blocks", block).agg(
        F.collect_list("item").alias("items")
    )
    within_block_pairs = (
        blocks.selectExpr("explode(items) AS a", "items")
        .selectExpr("a", "explode(items) AS b")
        .filter("a < b")
    )

    replicated = blocks.filter("blocks > 1").selectExpr(
        "*", "explode(sequence(0, blocks - 1)) AS other"
    )
    lower_blocks = replicated.filter("block < other").selectExpr(
        "basket", "block AS low", "other AS high", "items"
    )
    upper_blocks = replicated.filter("block > other").selectExpr(
        "basket", "other AS low", "block AS high", "items AS partners"
    )
    block_pairs = lower_blocks.join(
        upper_blocks.hint("merge"), ["basket", "low", "high"]
    )
    cross_block_pairs = block_pairs.selectExpr(
        "explode(items) AS a", "partners"
    ).selectExpr("a", "explode(partners) AS b")
    return within_block_pairs.union(cross_block_pairs).selectExpr(
        "least(a, b) AS item_a", "greatest(a, b) AS item_b"
    )
