"""Validate distributed operators against brute-force, single-machine reference implementations."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from starloom.operators import baskets, rows
from starloom.operators.asof import asof_join
from starloom.operators.graphs import find_ancestors, connected_components
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.running import RunningAggregate, with_running_by_time
from tests.support import assert_same_rows, at, rows_of, table


def random_timestamp(rng):
    """Return a timestamp near the Unix epoch. Samples often tie, share a time bucket, or are many buckets apart."""
    return at("1970-01-01") + dt.timedelta(
        seconds=rng.choice((0.5, 1024, 100_000)) * rng.randint(-6, 6)
    )


def test_running_aggregates_in_both_directions(spark):
    rng = random.Random(2)
    events = [
        (
            rng.choice((1, 2, None)),
            random_timestamp(rng),
            tiebreaker,
            rng.choice((None, -3, 1, 8)),
        )
        for tiebreaker in range(300)
    ]
    result_df = with_running_by_time(
        table(spark, "key int, at timestamp_ntz, tie int, amount bigint", *events),
        ["key"],
        ["at", "tie"],
        before=RunningAggregate("sum", "amount"),
        after=RunningAggregate("min", "amount * tie", ahead=True),
    )
    expected = []
    for event in events:
        partition_rows = [
            row for row in events if row[0] == event[0] and row[3] is not None
        ]
        preceding = [row[3] for row in partition_rows if row[1:3] < event[1:3]]
        following = [row[3] * row[2] for row in partition_rows if row[1:3] > event[1:3]]
        expected.append(
            (
                *event,
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
        )
    assert_same_rows(rows_of(result_df), expected)


@pytest.mark.parametrize("ahead", [False, True])
def test_asof_join_matches_nearest_candidate(spark, ahead):
    rng = random.Random(3)
    events, candidates = (
        [
            (
                rng.choice((1, 1, 2, None)),
                rng.choice((None, *[random_timestamp(rng)] * 9)),
                row_id,
            )
            for row_id in range(size)
        ]
        for size in (150, 40)
    )
    result_df = asof_join(
        table(spark, "key int, at timestamp_ntz, event int", *events),
        table(spark, "key int, seen timestamp_ntz, candidate int", *candidates),
        *("key", "at", "seen", "match", ahead),
    )
    expected = []
    for key, event_ts, event_id in events:
        key_matches = [
            (candidate_ts, candidate_id)
            for candidate_key, candidate_ts, candidate_id in candidates
            if key and event_ts and candidate_ts and candidate_key == key
        ]
        ranked_matches = sorted(
            (
                candidate
                for candidate in key_matches
                if (candidate[0] >= event_ts if ahead else candidate[0] <= event_ts)
            ),
            reverse=not ahead,
        )
        expected.append((event_id, ranked_matches[0][1] if ranked_matches else None))
    assert rows_of(result_df.select("event", "match.candidate")) == expected


def test_exact_quantiles(at_scale):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-9, 9) * rng.choice((1, 2**20, 2**50)) for _ in range(size)]
        for size in (1, 2, 10, 333)
    }
    values_df = table(
        at_scale,
        "size int, value bigint",
        (1, None),
        *((size, value) for size in groups for value in groups[size]),
    )
    quantiles = {"median": Fraction(1, 2), "p70": Fraction(7, 10), "top": Fraction(1)}
    result_df = exact_quantiles(
        values_df.groupBy("size", "value").count(), ["size"], "value", **quantiles
    )
    assert rows_of(result_df) == [
        (
            size,
            *(
                sorted(groups[size])[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size in groups
    ]


def test_find_ancestors_handles_deep_chains_cycles_and_orphans(spark):
    parents = {node: node + 1 for node in range(20)} | {
        20: None,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
        50: 99,
    }
    expected = []
    for start in parents:
        path, node = [], start
        while node in parents and node not in path:
            path.append(node)
            node = parents[node]
        expected += [
            (start, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    assert_same_rows(
        rows_of(
            find_ancestors(
                table(spark, "id bigint, up bigint", *parents.items()), "id", "up"
            )
        ),
        expected,
    )


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:240]
    cycle = nodes[240:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = connected_components(
        table(
            spark, "a bigint, b bigint", *edges, *edges[:5], (5000, 5000), (6000, None)
        )
    )
    assert_same_rows(
        rows_of(result_df),
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in sorted(component)[1:]
        ],
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_with_baskets_spanning_multiple_blocks(
    spark, monkeypatch, min_baskets
):
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", 4)
    rng = random.Random(6)
    line_items = [
        (basket, rng.randrange(40))
        for basket, size in enumerate([90, 60, 30, 12, *[3] * 30, 1])
        for _ in range(size)
    ]
    items_by_basket = defaultdict(set)
    for basket, item in line_items:
        items_by_basket[basket].add(item)
    item_support = Counter(item for items in items_by_basket.values() for item in items)
    pair_support = Counter(
        pair
        for items in items_by_basket.values()
        for pair in combinations(sorted(items), 2)
    )
    basket_items_df = table(
        spark, "basket bigint, item bigint", *line_items, (None, 1), (99, None)
    )
    assert_same_rows(
        rows_of(
            baskets.find_frequent_pairs(basket_items_df, "basket", "item", min_baskets)
        ),
        [
            (
                a,
                b,
                count,
                item_support[a],
                item_support[b],
                count * len(items_by_basket) / (item_support[a] * item_support[b]),
            )
            for (a, b), count in pair_support.items()
            if count >= min_baskets
        ],
    )


def test_frequent_pairs_avoids_pair_explosion_for_oversized_basket(spark):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = table(
        spark, "basket bigint, item bigint", (1, 5), (1, 6), (2, 5), (2, 6)
    )
    # Add two single-item baskets per item so every item meets minimum support and none is pruned early.
    single_item_baskets_df = spark.range(400_000).selectExpr(
        "id + 3 AS basket", "id DIV 2 AS item"
    )
    pairs_df = baskets.find_frequent_pairs(
        large_basket_df.union(small_baskets_df).union(single_item_baskets_df),
        "basket",
        "item",
        3,
    )
    assert rows_of(pairs_df.drop("lift")) == [(5, 6, 3, 5, 5)]


def test_repeat_rows_across_chunk_boundaries(spark):
    counts = [(1, 1), (2, 65_536), (3, 65_537), (4, 150_000)]
    repeated_df = rows.repeat_rows(
        table(spark, "id int, times bigint", *counts), "times"
    )
    assert rows_of(repeated_df.groupBy("id").count()) == counts


def test_missing_dates_are_filled_within_each_group(spark):
    days = [dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    daily_df = table(
        spark,
        "shop int, day date, sold int",
        (1, days[0], 4),
        (1, days[2], 5),
        (2, days[1], 6),
    )
    expected = [(1, days[0], 4), (1, days[1], 0), (1, days[2], 5), (2, days[1], 6)]
    assert rows_of(rows.fill_missing_dates(daily_df, "day", ["shop"])) == expected
