"""Tests for bigram cross-entropy scoring against a reference implementation and held-out labels."""

import math
import random
import re
import string
from collections import Counter
from unittest import mock

import pytest

from starloom.llm import cross_entropy, parcels
from starloom.llm.cross_entropy import CrossEntropyScorer, quality_likeness
from starloom.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, rows_of, table

PUNCTUATION = re.escape(string.punctuation).encode()


def tokens(text):
    return re.findall(
        rb"[%s]|[^\s%s]+" % (PUNCTUATION, PUNCTUATION), (text or "").encode().lower()
    )


def build_reference_model(texts, vocabulary):
    """Fit a bigram model and return a function that computes a text's per-token losses in bits."""

    def extract_bigrams(text):
        sequence = [word if word in vocabulary else "unknown" for word in tokens(text)]
        return list(zip(["end", *sequence], [*sequence, "end"])) if sequence else []

    bigram_counts = Counter(
        bigram for text in texts for bigram in extract_bigrams(text)
    )
    counts = Counter(prev for prev, _ in bigram_counts.elements())
    successor_counts = Counter(prev for prev, _ in bigram_counts)
    total = counts.total() + len(vocabulary) + 2

    def estimate_probability(prev, word):
        unigram_prob = (counts[word] + 1) / total
        discounted_count = max(bigram_counts[prev, word] - 1, 0)
        return (
            (discounted_count + successor_counts[prev] * unigram_prob) / counts[prev]
            if counts[prev]
            else unigram_prob
        )

    assert sum(
        estimate_probability("end", word) for word in [*vocabulary, "unknown", "end"]
    ) == pytest.approx(1)
    return lambda text: [
        -math.log2(estimate_probability(*bigram)) for bigram in extract_bigrams(text)
    ]


def test_scores_match_reference_for_hot_cold_and_unseen_bigrams(spark):
    rng = random.Random(0)
    target = [", ".join(words(rng, 40, vocabulary=300)) for _ in range(20)] + [None]
    background = [
        *target,
        *EDGE_CASE_TEXTS,
        *(" ".join(words(rng, 60, vocabulary=40)) for _ in range(40)),
    ]
    texts_to_score = [*background, "Never-before seen: averyveryverylongword!"]
    vocabulary = {
        word
        for word, n in Counter(word for text in target for word in tokens(text)).items()
        if n > 1
    }
    target_lm = build_reference_model(target, vocabulary)
    background_lm = build_reference_model(background, vocabulary)
    expected = []
    for doc_id, text in enumerate(texts_to_score):
        n, target_loss, background_loss = (
            len(target_lm(text)),
            sum(target_lm(text)),
            sum(background_lm(text)),
        )
        expected.append(
            (
                doc_id,
                n,
                *(
                    bits / n if n else None
                    for bits in (
                        target_loss,
                        background_loss,
                        target_loss - background_loss,
                    )
                ),
            )
        )

    with mock.patch.object(parcels, "SLOT_ENTRIES", 3000), mock.patch.object(
        cross_entropy, "RAREST_HOT_PAIR", 15_000
    ):
        scorer = CrossEntropyScorer(
            documents(spark, target), documents(spark, background)
        )
        assert_same_rows(
            rows_of(
                scorer.score(
                    with_conflicting_columns(
                        documents(spark, texts_to_score), "pair", "slot"
                    )
                )
            ),
            expected,
        )


def test_vocabulary_includes_words_below_hot_threshold(at_scale):
    rng = random.Random(1)
    target = [
        ", ".join(words(rng, 30, vocabulary=200)) + " twice twice" * (n == 0)
        for n in range(20)
    ]
    background = [
        *target,
        "elsewhere " * 500,
        *(" ".join(words(rng, 50, vocabulary=250)) for _ in range(30)),
    ] * 2
    vocabulary = {
        word
        for word, n in Counter(word for text in target for word in tokens(text)).items()
        if n > 1
    }
    target_lm = build_reference_model(target, vocabulary)
    background_lm = build_reference_model(background, vocabulary)
    expected = []
    for doc_id, text in enumerate(background):
        n, target_loss, background_loss = (
            len(target_lm(text)),
            sum(target_lm(text)),
            sum(background_lm(text)),
        )
        expected.append(
            (
                doc_id,
                n,
                target_loss / n,
                background_loss / n,
                (target_loss - background_loss) / n,
            )
        )

    target_docs = documents(at_scale, target)
    docs = documents(at_scale, background)
    scores_none_hot, scores_some_hot = (
        rows_of(CrossEntropyScorer(target_docs, docs, threshold).score(docs))
        for threshold in (1, 300)
    )
    assert_same_rows(scores_some_hot, expected)
    assert scores_none_hot == scores_some_hot


def test_handles_empty_tables_and_duplicate_or_null_ids(spark):
    scorer = CrossEntropyScorer(documents(spark, []), documents(spark, []))
    assert rows_of(scorer.score(documents(spark, []))) == []
    docs = table(spark, "doc_id int, text string", (1, "a b"), (1, "a b"), (None, "c"))
    assert rows_of(scorer.score(docs)) == [(1, 6, 1.0, 1.0, 0.0)]


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, large_exports
):
    labelled = quality_likeness(spark, large_exports).join(
        read_table(spark, large_exports, "labels"), "doc_id"
    )
    scores = rows_of(labelled.filter("held_out").select("quality", "difference"))
    good_scores, bad_scores = (
        [difference for quality, difference in scores if quality == label]
        for label in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.8 * len(
        good_scores
    ) * len(bad_scores)
