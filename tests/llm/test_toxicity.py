"""Test lexicon matching and learning. The insults and their obfuscated variants are synthetic."""

import random
from collections import Counter

import pytest

from starloom.llm.lexicon import ALLOWLIST_PHRASES, Lexicon, TermMatcher
from starloom.llm.lexicon_learning import learn_lexicon
from starloom.llm.tables import read_table
from starloom.llm.toxicity import drop_toxic, score_toxicity, toxicity_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of, table

LEXICON = Lexicon(
    {"idiot*": 3.0, "loser": 2.0, "trash": 1.0, "ass": 1.0, "shut up": 2.0}
)
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOT!!! Idiots, idiotic", {"idiot*": 3}),
        ("іdіоt ΙDΙΟΤ ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u200biot", {"idiot*": 5}),
        (
            "1d107 id!ot l053r 1oser tr@$h a55!",
            {"idiot*": 2, "loser": 2, "trash": 1, "ass": 1},
        ),
        ("a closer class costs 455 or $5", {}),
        ("shut\n  up, loser loser", {"shut up": 1, "loser": 2}),
        ("an idiot-proof trash can for trash bags", {}),
        ("trash can trash", {"trash": 1}),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_allowlist(text, expected):
    assert TermMatcher(LEXICON.weights, ALLOWLIST_PHRASES).matches(text)[0] == expected


def test_matcher_agrees_with_brute_force_search():
    rng = random.Random(0)
    terms = {*words(rng, 80, 400), *(f"{word[:4]}*" for word in words(rng, 5))}
    tokens = words(rng, 3000, 400)
    matched_terms = [
        term
        for term in terms
        for word in tokens
        if word == term or f"{word[:4]}*" == term
    ]
    assert TermMatcher(terms, ()).matches(" ".join(tokens)) == (
        Counter(matched_terms),
        3000,
    )


def test_same_matches_score_lower_in_longer_text():
    scores = [LEXICON.score({"loser": 2}, n_words) for n_words in (2, 25, 100, 10_000)]
    assert (
        scores[0] == scores[1] > scores[2] > 0.5 > scores[3] > LEXICON.score({}, 0) > 0
    )


def test_drop_toxic_preserves_edge_case_rows_and_schema(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "word " * 400 + "idiot " * 9]),
        "score",
        "terms",
    )
    clean_df = drop_toxic(docs_df.union(docs_df), LEXICON)
    assert clean_df.dtypes == docs_df.dtypes
    assert rows_of(clean_df.select("doc_id")) == sorted(
        [(doc_id,) for doc_id in range(len(EDGE_CASE_TEXTS))] * 2
    )
    scored_rows = rows_of(
        score_toxicity(docs_df, LEXICON).select("doc_id", "score", "terms")
    )
    assert [row[1:] for row in scored_rows[:-1]] == [(LEXICON.score({}, 0), [])] * len(
        EDGE_CASE_TEXTS
    )
    assert score_toxicity(docs_df.limit(0), LEXICON).count() == 0


def test_learn_lexicon_finds_predictive_stem(spark):
    rng = random.Random(0)
    insults = [
        [f"zorch{suffix}" for suffix in words(rng, n % 5 // 4)] for n in range(300)
    ]
    texts = [" ".join(words(rng, 50, 300) + insult) for insult in insults]
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        *((n, n % 5 // 4) for n in range(300)),
        (4, 1),
        (300, None),
        (301, 0),
        (None, 1),
    )
    lexicon = learn_lexicon(
        documents(spark, [*texts, "zorch", None]), labels_df, sample_rows=200
    )
    assert max(lexicon.weights, key=lexicon.weights.get) == "zorch*"
    assert lexicon.score({"zorch*": 1}, 50) > 0.5 > lexicon.score({}, 50)


def test_co_occurring_terms_are_flagged_without_dominant_term(spark):
    rng = random.Random(0)
    insults = [["zorch"], ["zorch", "quilch"], ["zorch", "vlix"]] * 15
    texts = [" ".join(words(rng, 50, 300) + insult) for insult in insults + [[]] * 255]
    labels_df = table(
        spark, LABEL_SCHEMA, *((n, int(n < len(insults))) for n in range(len(texts)))
    )
    lexicon = learn_lexicon(documents(spark, texts), labels_df)
    unseen_texts = [
        " ".join(words(rng, 50, 300) + insult) for insult in (["quilch", "vlix"], [])
    ]
    assert rows_of(
        drop_toxic(documents(spark, unseen_texts), lexicon).select("doc_id")
    ) == [(1,)]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_lexicon_learned_from_too_few_labels_drops_nothing(spark, labels):
    docs_df = documents(spark, ["some text", "other words"])
    assert (
        drop_toxic(
            docs_df, learn_lexicon(docs_df, table(spark, LABEL_SCHEMA, *labels))
        ).count()
        == 2
    )


def test_held_out_recall_and_false_positive_rate(spark, large_exports):
    labelled_df = toxicity_scores(spark, large_exports).join(
        read_table(spark, large_exports, "labels"), "doc_id"
    )
    positive_rates = dict(
        rows_of(labelled_df.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01
