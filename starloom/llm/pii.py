"""PII detection and redaction.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums verify
them, and context words raise or lower each span's score. Texts are processed within their input
partition, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import apply_text_kernel
from starloom.llm.pii_recognizers import (
    NEGATIVE_CONTEXT_WORDS,
    RECOGNIZERS,
    POSITIVE_CONTEXT_WORDS,
)
from starloom.llm.tables import read_table
from starloom.operators.columns import column, unique_column_name

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, DOUBT = 0.35, 0.3
KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
            "base": pa.bool_(),
        }
    )
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
# No recognizer can match a text without one of these characters.
_PREFILTER_PATTERN = "[0-9@]"


class Span(NamedTuple):
    """A detected PII span. `start` and `end` are code point offsets, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end`, `score` and `base` of each PII match.

    Spans are sorted by start, then kind. Base spans (emails, IPv4 addresses, cards and international
    phone numbers) are always reported. Others must reach `min_score` and must not be fully covered by
    earlier matches of the same kind. Null or empty text has no spans. Each input row produces one
    output row, and an existing `spans` column is replaced.
    """
    return docs.withColumn(
        "spans",
        apply_text_kernel(
            lambda texts: pa.array(_scan(texts, min_score), _SPANS_TYPE),
            _SPANS_TYPE,
            "text",
        ),
    )


def redact(
    docs: DataFrame, min_score: float = MIN_SCORE, length: str | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, merging overlapping spans.

    If `length` names an existing column, it is updated to the character count of each redacted text.
    Rows without PII, including those with null text, and all other columns are unchanged.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _scan(texts, min_score))
        return pa.array(
            [
                _masked(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    masked_col = unique_column_name(docs, "_masked")
    updates = {"text": F.coalesce(masked_col, "text")}
    if length in docs.columns:
        updates[length] = F.coalesce(F.length(masked_col), column(length))
    return (
        docs.withColumn(masked_col, apply_text_kernel(kernel, pa.string(), "text"))
        .withColumns(updates)
        .drop(masked_col)
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's base span counts by kind, base span digest and all spans as `kind:start:end`."""
    spans_df = detect_pii(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return spans_df.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.base) AS base"
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in a single text, sorted by start, then kind."""
    spans = []
    coverage_by_kind = {kind: bytearray(len(text)) for kind in KINDS}
    for recognizer in RECOGNIZERS:
        coverage = coverage_by_kind[recognizer.kind]
        for start, end in recognizer.propose(text):
            if all(coverage[start:end]) or not recognizer.confirm(text[start:end]):
                continue
            score = min(
                1.0,
                round(
                    recognizer.score
                    + _context_score_adjustment(text, start, end, recognizer.kind),
                    2,
                ),
            )
            if recognizer.base or score >= min_score:
                spans.append(Span(recognizer.kind, start, end, score, recognizer.base))
                coverage[start:end] = b"\1" * (end - start)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _scan(texts: pa.Array, min_score: float) -> Iterator[list[Span]]:
    for text, passes_prefilter in zip(
        texts, pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        yield find_pii_spans(text.as_py(), min_score) if passes_prefilter else []


def _context_score_adjustment(text: str, start: int, end: int, kind: str) -> float:
    context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
    words = set(_WORD_PATTERN.findall(context.lower()))
    return SUPPORT * bool(words & POSITIVE_CONTEXT_WORDS[kind]) - DOUBT * bool(
        words & NEGATIVE_CONTEXT_WORDS
    )


def _masked(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _format_spans(spans_col: str) -> Column:
    return F.expr(
        f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
