"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from unittest import mock

import pytest

from starloom.llm import jaccard, parcels, shingle_order
from starloom.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_components,
)
from starloom.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of, table


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_clusters(texts, width=5, percent=80):
    """Return the shingle sets, the pairs that meet the similarity threshold and each id's connected component."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts}
    pairs = itertools.combinations(sorted(sets), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    components = {doc_id: doc_id for doc_id in sets}
    for a, b in edges:
        low, high = sorted((components[a], components[b]))
        components = {
            doc_id: low if root == high else root for doc_id, root in components.items()
        }
    return sets, edges, components


def generate_near_duplicates(seed):
    """Generate texts with a common header whose successive edits cross the threshold, including exact duplicates."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    header = words(rng, 12)
    for _ in range(12):
        versions = [header + words(rng, rng.randrange(120))]
        for _ in range(11):
            edited = list(rng.choice(versions))
            position = rng.randrange(len(versions[0]))
            edited[position : position + rng.randrange(4)] = words(
                rng, rng.randrange(4)
            )
            versions.append(edited)
        texts += [rng.choice([" ", "\n", " \t"]).join(version) for version in versions]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent", "fragments"), [(5, 80, 8), (2, 55, 3)])
def test_links_and_components_match_brute_force(at_scale, width, percent, fragments):
    texts = generate_near_duplicates(percent)
    sets, edges, components = brute_force_clusters(enumerate(texts), width, percent)
    class_ids = {
        a: min(b for b in sets if sets[b] == sets[a]) if sets[a] else a for a in sets
    }
    with (
        mock.patch.object(parcels, "SLOT_ENTRIES", 400),
        mock.patch.object(shingle_order, "HOT_FROM_DOCUMENTS", 8),
        mock.patch.object(jaccard, "LANE_COMPONENTS", 2),
    ):
        join = JaccardJoin(documents(at_scale, texts), width, percent, fragments)
        assert rows_of(join.components()) == [
            (a, len(sets[a]), components[a], class_ids[a]) for a in sets
        ]
        class_edges = [
            (a, b) for a, b in edges if (class_ids[a], class_ids[b]) == (a, b)
        ]
        assert rows_of(join.links()) == [
            (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
            for a, b in class_edges
        ]
        assert [row[3] for row in rows_of(join.link_counts())] == [
            sum(a in edge for edge in edges) for a in sets
        ]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f g h",
        "A B C D E F G H i",
        "p q r s t u v",
        "p q r s t u v w",
        "É",
        "é",
        "x\u00a0y",
        "x y",
    ]
    assert [
        row[2] for row in rows_of(JaccardJoin(documents(spark, texts)).components())
    ] == [0, 0, 2, 3, 4, 5, 6, 7]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    original = words(random.Random(1), 200)
    texts = [
        " ".join([*original[: n % 200], f"edit{n}", *original[n % 200 + 1 :]])
        for n in range(600)
    ]
    original_verified = JaccardJoin._verified
    pair_counts = []

    def record_pair_count(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    with mock.patch.object(JaccardJoin, "_verified", record_pair_count):
        assert {
            row[2] for row in rows_of(JaccardJoin(documents(spark, texts)).components())
        } == {0}
    assert sum(pair_counts) < 20 * len(texts)


@pytest.mark.parametrize("length", [20, 400])
def test_prunes_dissimilar_boilerplate_pairs_before_shuffling_shingle_sets(
    spark, length
):
    rng = random.Random(2)
    boilerplate = [" ".join(words(rng, length)) for _ in range(9)]
    texts = [
        " ".join(sentences) for sentences in itertools.combinations(boilerplate, 4)
    ]
    texts.append(texts[0] + " more")
    original_segments = JaccardJoin._segments
    pair_counts = []

    def record_pair_count(join, pairs, side):
        pair_counts.append(pairs.count())
        return original_segments(join, pairs, side)

    with mock.patch.object(JaccardJoin, "_segments", record_pair_count):
        actual = rows_of(
            JaccardJoin(documents(spark, texts))
            .components()
            .select("doc_id", "component_id")
        )
    assert dict(actual) == brute_force_clusters(enumerate(texts))[2]
    assert sum(pair_counts) < 20


def test_prunes_prefix_entries_of_variants_below_threshold(spark):
    original = words(random.Random(3), 100)
    texts = [
        " ".join([*original, *(f"own{n}x{k}" for k in range(2 if n < 50 else 24))])
        for n in range(100)
    ]
    join = JaccardJoin(documents(spark, texts))
    assert [row[2] for row in rows_of(join.components())] == [0] * 50 + list(
        range(50, 100)
    )
    entries = join._prefixes().selectExpr(
        "*", "IF(class_id < 50, 0, class_id) AS component"
    )
    assert entries.select("component").distinct().count() == 51
    assert rows_of(
        jaccard._prune_prefix_entries(entries).select("component").distinct()
    ) == [(0,)]


def test_exact_duplicates_do_not_generate_candidates(spark):
    texts = [" ".join(words(random.Random(n % 10), 50)) for n in range(30)]
    members, sets = shingle_order.build_ordered_shingle_sets(
        documents(spark, texts), 5, 80
    )
    assert [row[2] for row in rows_of(members)] == [n % 10 for n in range(30)]
    assert sets.isEmpty()


def test_components_match_brute_force_on_sample_data(spark, small_exports):
    texts = rows_of(
        read_table(spark, small_exports, "documents").select("doc_id", "text")
    )
    sets, _, components = brute_force_clusters(texts)
    actual = near_duplicate_components(spark, small_exports).drop("class_id")
    assert rows_of(actual) == [
        (doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
        (5, "d"),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", *rows),
        "component_id",
        "count",
        "row",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated.select("doc_id", "text")) == [
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "d"),
        (None, "a b"),
    ]


def test_empty_table_has_no_components(spark):
    assert rows_of(JaccardJoin(documents(spark, [])).components()) == []
