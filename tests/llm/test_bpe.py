"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.bpe import (
    DEFAULT_VOCABULARY,
    decode,
    encode,
    load_tokenizer,
    encode_and_decode,
    token_digests,
)
from starloom.llm.bpe_merges import MergeTable
from starloom.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows_of, table

EDGE_CASE_FRAGMENTS = [
    *"'std \n\t\xa0\x85\x1c\x001²éΣİ!😀漢aVE",
    "re",
    "ll",
    "e\u0301",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(
    st.characters(max_codepoint=0x500)
)


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def both(request):
    return load_tokenizer(request.param), load_reference_tokenizer(request.param)


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_encode_and_decode_match_reference_for_arbitrary_text(both, texts):
    tokenizer, reference = both
    id_lists = tokenizer.encode(pa.array(texts))
    actual = zip(id_lists.to_pylist(), tokenizer.decode(id_lists).to_pylist())
    assert list(actual) == [reference_round_trip(reference, text) for text in texts]


def test_encodes_long_words_and_overlapping_pairs(both):
    tokenizer, reference = both
    texts = [
        "".join(random.Random(0).choices(string.ascii_lowercase, k=100_000)),
        "a" * 50_001,
        "!" * 77,
        "haha" * 9,
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_round_trip(reference, text)[0] for text in texts
    ]


def test_preserves_other_columns_for_edge_case_and_duplicate_rows(spark, both):
    tokenizer, reference = both
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "_fields"
    )
    result = encode_and_decode(docs.union(docs), tokenizer)
    assert result.columns == [
        "doc_id",
        "text",
        "_fields",
        "dotted.name",
        "token_ids",
        "decoded",
    ]
    expected = [
        (doc_id, *reference_round_trip(reference, text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows_of(result.select("doc_id", "token_ids", "decoded")) == sorted(
        expected * 2
    )
    assert encode_and_decode(docs.limit(0), tokenizer).count() == 0


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    decoded = decode(encode(documents(spark, EDGE_CASE_TEXTS), tokenizer), tokenizer)
    assert [row[1] for row in rows_of(decoded.select("doc_id", "decoded"))] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_decode_handles_null_unknown_and_invalid_ids(spark, both):
    tokenizer, reference = both
    df = table(
        spark,
        "n int, token_ids array<int>",
        (0, None),
        (1, []),
        (2, [64, None, -1, 10**6, 127]),
    )
    assert [row[2] for row in rows_of(decode(df, tokenizer))] == [
        "",
        "",
        reference.decode([64, 127]),
    ]


def test_special_tokens_can_be_encoded_as_plain_text(both):
    tokenizer, _ = both
    [ids] = (
        tokenizer.without_special_tokens()
        .encode(pa.array(["<|endoftext|>"]))
        .to_pylist()
    )
    assert ids and tokenizer.special_ids["<|endoftext|>"] not in ids


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier merge"):
        MergeTable.of([(2, 0, 3), (0, 1, 2)])


def test_token_digests_match_reference_on_sample_data(spark, small_exports):
    reference = load_reference_tokenizer(DEFAULT_VOCABULARY)
    expected = []
    for doc_id, text in rows_of(
        read_table(spark, small_exports, "documents").select("doc_id", "text")
    ):
        ids, decoded = reference_round_trip(reference, text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(token_digests(spark, small_exports)) == expected
