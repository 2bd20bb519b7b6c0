"""Test SimHash against a reference implementation, and block-table search against brute-force pairwise comparison."""

import functools
import itertools
import random
from collections import Counter
from unittest import mock

import pytest
import xxhash

from starloom.llm import simhash
from starloom.llm.simhash import (
    as_hex,
    compute_fingerprints,
    hamming_similarity,
    find_hamming_pairs,
    with_near_duplicate_classes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of, table

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def signed(bits):
    return bits - 2**64 * (bits >> 63)


def reference_simhash(text):
    tokens, votes = (text or "").lower().encode().split(), [0] * 64
    shingle_counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    for shingle, count in shingle_counts.items():
        digest = functools.reduce(
            lambda seed, token: xxhash.xxh64_intdigest(token, seed), shingle, 42
        )
        weight = count * sum(min(len(token), 10) for token in shingle)
        votes = [
            vote + (weight if digest >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(2**bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_without_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(random.Random(count), count)) for count in (4, 5, 6, 50, 700)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "words", "fingerprint", "hash"
    )
    fingerprints_df = compute_fingerprints(docs_df.union(docs_df))
    assert rows_of(fingerprints_df) == [
        (doc_id, reference_simhash(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


def test_texts_with_same_id_are_fingerprinted_separately(spark):
    docs_df = table(spark, "doc_id bigint, text string", (None, "a"), (None, "b"))
    assert {row[1] for row in rows_of(compute_fingerprints(docs_df))} == {
        reference_simhash("a"),
        reference_simhash("b"),
    }


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 6)])
def test_hamming_pairs_match_brute_force(at_scale, radius, blocks):
    rng = random.Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(2**bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    distances = {
        (*sorted((signed(a), signed(b))), (a ^ b).bit_count())
        for a, b in itertools.combinations(set(fingerprints), 2)
    }
    with mock.patch.object(simhash, "LANE_FINGERPRINTS", 4):
        pairs_df = find_hamming_pairs(
            table(at_scale, FINGERPRINT_SCHEMA, *enumerate(map(signed, fingerprints))),
            radius,
            blocks,
        )
    assert rows_of(pairs_df) == sorted(pair for pair in distances if pair[2] <= radius)


def test_near_duplicate_classes_are_transitive(spark):
    fingerprints_df = table(
        spark,
        FINGERPRINT_SCHEMA,
        (1, 0b111111),
        (2, 0b111),
        (3, 0),
        (4, 0),
        (5, -1),
        (6, None),
    )
    classes_df = with_near_duplicate_classes(
        with_conflicting_columns(fingerprints_df, "class_id", "root", "first")
    )
    assert [row[1] for row in rows_of(classes_df.select("doc_id", "class_id"))] == [
        1,
        1,
        1,
        1,
        5,
        None,
    ]
    assert (
        with_near_duplicate_classes(compute_fingerprints(documents(spark, []))).count()
        == 0
    )


def test_hamming_similarity_and_hex_formatting(spark):
    pairs_df = table(spark, "a bigint, b bigint", (-1, 0), (255, 0))
    assert rows_of(pairs_df.select(as_hex("a"), hamming_similarity("a", "b"))) == [
        ("00000000000000ff", 0.875),
        ("f" * 16, 0.0),
    ]
