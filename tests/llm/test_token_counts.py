"""Test the block-wise separator scan against a sequential scan of each file."""

import random
from unittest import mock

import numpy as np
import pytest

from starloom.llm import byte_files
from starloom.llm.token_counts import (
    read_document_spans,
    summarize_token_files,
    pack_token_ids,
    write_token_files,
)
from tests.support import rows_of, table

SEPARATOR = 50_256


def reference_document_spans(name, tokens):
    start = 0
    ends = [offset for offset, token in enumerate(tokens) if token == SEPARATOR]
    for doc_index, end in enumerate(
        ends + [len(tokens)] * (tokens[-1:] not in ([], [SEPARATOR]))
    ):
        yield name, doc_index, start, end - start, end < len(tokens), tokens[start:end][
            -3:
        ]
        start = end + 1


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens", "schemes"), [(2, 1, None), (4, 7, None), (2, 7, {})]
)
def test_spans_are_independent_of_block_size(
    spark, tmp_path, token_bytes, block_tokens, schemes
):
    tokens_by_file = {
        "empty": [],
        "no separator %": [5] * 30,
        "only separators": [SEPARATOR] * 14,
        "mixed": random.Random(0).choices(
            [SEPARATOR, 0x50, 0x5000, 0xC4, 0xC4C4, 9], k=200
        )
        + [1] * 40,
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + b"\x50"
        )
    with mock.patch.object(
        byte_files,
        "RANGED_SCHEMES",
        byte_files.RANGED_SCHEMES if schemes is None else schemes,
    ):
        spans_df = read_document_spans(
            spark,
            str(tmp_path),
            SEPARATOR,
            token_bytes,
            tail_tokens=3,
            block_tokens=block_tokens,
        )
    actual = [(path.rpartition("/")[2], *rest) for path, *rest in rows_of(spans_df)]
    assert actual == sorted(
        span
        for item in tokens_by_file.items()
        for span in reference_document_spans(*item)
    )


def test_round_trip_preserves_token_counts(spark, tmp_path):
    token_lists = [None, [], [1], [1], [0, 65_535], [7] * 300_000]
    docs_df = table(spark, "ids array<int>", *zip(token_lists)).coalesce(1)
    write_token_files(
        docs_df.select(pack_token_ids("ids")), str(tmp_path / "tokens"), SEPARATOR
    )
    spans_df = read_document_spans(
        spark, str(tmp_path / "tokens"), SEPARATOR, block_tokens=50_000
    )
    assert rows_of(spans_df.select("n_tokens")) == [
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
        (300_000,),
    ]
    assert rows_of(summarize_token_files(spans_df).drop("path")) == [
        (6, 300_004, 300_000, True)
    ]


def test_out_of_range_token_id_raises(spark):
    with pytest.raises(Exception, match="65536"):
        table(spark, "ids array<int>", ([65_536],)).select(
            pack_token_ids("ids")
        ).collect()


def test_empty_directory_yields_no_documents(spark, tmp_path):
    assert read_document_spans(spark, str(tmp_path), SEPARATOR).count() == 0
