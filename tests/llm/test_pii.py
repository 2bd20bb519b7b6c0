"""Test PII detection against reference regexes. All addresses and numbers here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.pii import detect_pii, personal_data_report, redact, find_pii_spans
from starloom.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows_of

TEXT_FRAGMENTS = [
    *"@@..--+ ()a_é😀0159",
    "255",
    "256",
    "0007",
    "x.org",
    "4111 1111 1111 1111",
    "5550100123",
    "1.2.3",
]


def is_luhn_valid(digits):
    doubled = (
        str(int(digit) * (1 + index % 2))
        for index, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_pii_spans(text) if span.base] == reference_spans(
        text
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "pay to GB82 WEST 1234 5698 7654 32 today",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("BE68 5390 0754 7034 BIC", [("iban", "BE68 5390 0754 7034")]),
        ("pay to GB83 WEST 1234 5698 7654 32 today", []),
        ("my SSN is 219-09-9999", [("ssn", "219-09-9999")]),
        ("part 219-09-9999", []),
        ("ssn 000-09-9999", []),
        ("call 202-555-0143", [("phone", "202-555-0143")]),
        ("lot 202-555-0143", []),
        ("from 2001:db8::7 at 12:30:45", [("ip", "2001:db8::7")]),
        ("12345678Z but not 12345678A", [("dni", "12345678Z")]),
        (
            "+1 (202) 555-0143 4111111111111111",
            [("phone", "+1 (202) 555-0143"), ("card", "4111111111111111")],
        ),
        ("4222222222222", [("card", "4222222222222")]),
        ("tracking 4222222222222", []),
    ],
)
def test_additional_spans_depend_on_checksums_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pii_spans(text)
    ] == expected


def test_context_adjusts_score_without_removing_base_span():
    assert [
        find_pii_spans(f"{word} 10.0.0.1")[0].score
        for word in ("version", "some", "server")
    ] == [0.3, 0.6, 0.95]


@pytest.mark.parametrize("piece", ["a", "7", "7 ", "+1", "@a", "1.", "a@b.c "])
def test_repetitive_input_is_scanned_in_linear_time(piece):
    start_time = time.process_time()
    find_pii_spans(piece * 100_000 + "@")
    assert time.process_time() - start_time < 10


def test_redaction_preserves_clean_rows_and_other_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 ann@example.org, bob@10.0.0.1 and 4111-1111-1111-1111.",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "spans")
    redacted_df = redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert rows_of(redacted_df.select("doc_id", "text")) == list(
        enumerate([*EDGE_CASE_TEXTS, "😀 [EMAIL], [EMAIL] and [CARD]."])
    )
    counts_df = detect_pii(docs_df.union(docs_df)).selectExpr("size(spans)")
    assert rows_of(counts_df) == [(0,)] * 2 * len(EDGE_CASE_TEXTS) + [(4,)] * 2
    assert detect_pii(docs_df.limit(0)).count() == 0


def test_report_matches_reference_on_sample_documents(spark, small_exports):
    expected = []
    for doc_id, text in rows_of(
        read_table(spark, small_exports, "documents").select("doc_id", "text")
    ):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_DETECTORS
                ),
                digest,
            )
        )
    assert rows_of(personal_data_report(spark, small_exports).drop("spans")) == expected
