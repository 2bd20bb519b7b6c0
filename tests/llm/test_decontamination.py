"""Tests for the q-gram filter and banded alignment against brute-force alignment of all passage-text pairs."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import decontamination, passage_search
from starloom.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from starloom.llm.passage_search import MatchRule, PassageIndex
from starloom.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of, table

ITEM_SCHEMA = "item_id bigint, text string"


def min_edit_distance(passage, text):
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.minimum(
            costs + 1, np.append(costs[0] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def brute_force_matches(text, items, rule):
    for item_id, item in enumerate(items):
        length = min(len(item), rule.passage_chars)
        starts = {*range(0, len(item) - length, rule.stride), len(item) - length}
        distances = [
            min_edit_distance(item[start : start + length], text) for start in starts
        ]
        match_distances = [
            dist
            for dist in distances
            if dist <= length * rule.max_edits // rule.passage_chars
        ]
        if match_distances and length >= rule.min_chars:
            yield item_id, len(match_distances) / len(starts), min(match_distances)
        elif item and item == text:
            yield item_id, 1.0, 0


def mutate_text(rng, text, alphabet, rate):
    edits = (
        lambda char: "",
        lambda char: rng.choice(alphabet),
        lambda char: char + rng.choice(alphabet),
    )
    return "".join(
        rng.choice(edits)(char) if rng.random() < rate else char for char in text
    )


@pytest.mark.parametrize(
    ("rule", "alphabet"),
    [
        (MatchRule(), "abcdéж"),
        (MatchRule(20, 3, 3, 14, 4), "ab"),
        (MatchRule(12, 0, 1, 5, 5), "abc"),
    ],
)
def test_qgram_filter_has_no_false_negatives(rule, alphabet):
    rng = random.Random(0)

    def sample_text(length_limit):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    items = [sample_text(2 * rule.passage_chars) for _ in range(8)]
    texts = [
        sample_text(n % 30 + 1)
        + mutate_text(rng, items[n % 8], alphabet, n / 400)
        + sample_text(n % 7 + 1)
        for n in range(80)
    ]
    index = PassageIndex(pa.table({"item_id": range(8), "text": items}), rule)
    with mock.patch.multiple(passage_search, HITS_AT_ONCE=300, ALIGNMENTS_AT_ONCE=50):
        actual = index.search(pa.array(texts)).to_pylist()
    expected = [list(brute_force_matches(text, items, rule)) for text in texts]
    assert [
        [(leak["item_id"], leak["share"], leak["edits"]) for leak in leaks]
        for leaks in actual
    ] == expected
    assert 10 < sum(map(bool, expected)) < len(texts)


def test_matches_ignore_formatting_and_do_not_span_documents():
    item_words = words(random.Random(0), 8)
    index = PassageIndex(
        pa.table({"item_id": [7], "text": [" ".join(item_words)[:60] + "?"]}),
        MatchRule(),
    )
    reformatted = ",\n ".join(item_words).upper()
    [leak], *other_results = index.search(
        pa.array(
            [f"😀... {reformatted}", " ".join(item_words[:4]), " ".join(item_words[4:])]
        )
    ).to_pylist()
    assert (leak["item_id"], leak["edits"], leak["start"], other_results) == (
        7,
        0,
        5,
        [[], []],
    )


def test_short_items_match_whole_lines_exactly():
    items = ["What is 2+2?", "what is 2 2", "Q: why?\nA: no", "z", "?!"]
    index = PassageIndex(pa.table({"item_id": range(5), "text": items}), MatchRule())
    contaminated = [
        "What is 2+2",
        "Quiz\r\n WHAT is 2 + 2?\nfour",
        "intro\nQ: why?\n\nA: no\nZ",
    ]
    clean = ["so what is 2+2?", "What is 2+22?", "what is", "2+2", "", "?!"]
    actual = [
        [tuple(leak.values()) for leak in leaks]
        for leaks in index.search(pa.array(contaminated + clean)).to_pylist()
    ]
    assert actual[0] == [(0, 1.0, 0, 0, 11), (1, 1.0, 0, 0, 11)]
    assert actual[1] == [(0, 1.0, 0, 7, 20), (1, 1.0, 0, 7, 20)]
    assert actual[2] == [(2, 1.0, 0, 6, 20), (3, 1.0, 0, 21, 22)]
    assert actual[3:] == [[]] * len(clean)
    assert index.search(pa.array([""])).to_pylist() == [[]]


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 300])
def test_handles_edge_case_rows_with_single_or_multiple_blocks(spark, block_chars):
    items = [" ".join(words(random.Random(seed), 20)) for seed in range(5)]
    benchmark = table(
        spark,
        ITEM_SCHEMA,
        *enumerate(items),
        (4, items[4]),
        (5, None),
        (None, ""),
        (6, "one"),
    )
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "long " * 60_000 + items[4], " ".join(items)]
        ),
        "leaks",
        "_leaks",
    )
    with mock.patch.object(decontamination, "BLOCK_CHARS", block_chars):
        annotated_docs = find_leaks(docs, benchmark)
        clean_docs = drop_contaminated(docs.union(docs), benchmark)
    leaked_item_ids = [
        row[1]
        for row in rows_of(
            annotated_docs.selectExpr("doc_id", "sort_array(leaks.item_id)")
        )
    ]
    assert leaked_item_ids == [
        [6] if text == "one" else [] for text in EDGE_CASE_TEXTS
    ] + [[4], [0, 1, 2, 3, 4]]
    assert clean_docs.dtypes == docs.dtypes and clean_docs.count() == 2 * (
        len(EDGE_CASE_TEXTS) - 1
    )


def test_multiple_blocks_find_same_leaks_without_materializing_corpus(at_scale):
    items = [" ".join(words(random.Random(seed), 20)) for seed in range(5)]
    benchmark = table(at_scale, ITEM_SCHEMA, *enumerate(items))
    docs = documents(
        at_scale, [None, "clean", items[3], items[3], " ".join(reversed(items))]
    )
    with (
        mock.patch.object(decontamination, "BLOCK_CHARS", 300),
        mock.patch.object(
            decontamination, "materialize", wraps=decontamination.materialize
        ) as materialize_spy,
    ):
        multi_block_result = find_leaks(docs, benchmark)
    assert not any(
        "doc_id" in call.args[0].columns for call in materialize_spy.call_args_list
    )
    assert rows_of(multi_block_result) == rows_of(find_leaks(docs, benchmark))


def test_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_TEXTS), table(spark, ITEM_SCHEMA)
    ).count() == len(EDGE_CASE_TEXTS)
    assert (
        find_leaks(
            documents(spark, []), table(spark, ITEM_SCHEMA, (1, "x" * 99))
        ).count()
        == 0
    )


def test_rejects_max_edits_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="q-gram"):
        MatchRule(max_edits=12)


def test_flags_sample_documents_containing_benchmark_items(spark, small_exports):
    items = [text for _, text in rows_of(read_table(spark, small_exports, "benchmark"))]
    texts = rows_of(
        read_table(spark, small_exports, "documents").select("doc_id", "text")
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        rows_of(
            contamination_report(spark, small_exports).select("doc_id", "contaminated")
        )
        == expected
    )
