"""Learn lexicon terms and weights from labelled documents.

Spark computes the toxic and clean document frequencies of each word and word stem. Terms that are
clearly associated with the toxic class are matched against the same documents, and a logistic
regression with sparse, non-negative weights selects the ones needed to explain the labels.

Insults tend to co-occur, so a sparse fit would drop any that only appear alongside others in the
training data. High-confidence terms therefore share a pooled weight in addition to their own.

The regression runs on the driver, on at most `sample_rows` documents and `max_terms` term-count features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets
from starloom.llm.batches import map_slices, apply_text_kernel
from starloom.llm.lexicon import (
    ALLOWLIST_PHRASES,
    TextNormalizer,
    Lexicon,
    TermMatcher,
    length_factor,
)
from starloom.operators.rows import repartition_across_cores
from starloom.sources.scratch import materialize_with_metrics

SAMPLE_ROWS, MAX_TERMS = 20_000, 1_000
STEM_LENGTHS = range(4, 9)
# Minimum number and fraction of toxic documents among those that contain a candidate term.
MIN_TOXIC_DOCUMENTS, MIN_PRECISION = 2, 0.5
# Minimum log-likelihood ratio of a high-confidence term. About one term in 250,000 reaches it by chance.
STRONG_EVIDENCE_THRESHOLD = 10.0
# Cap the bias so that a text with no matches is classified as clean, regardless of class balance.
MAX_BIAS = -1.0

_SPARSITY, _RIDGE, _SWEEPS = 0.5, 0.01, 25
_FEATURES_TYPE = pa.list_(pa.struct({"term": pa.int32(), "value": pa.float64()}))
# Maps each term to the row indices and feature values of the examples it matches.
_SparseColumns = dict[str, tuple[np.ndarray, np.ndarray]]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWLIST_PHRASES,
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Train a lexicon on the `text` of documents whose `toxic` label is 0 or 1, joining `labels` on `doc_id`.

    At most `sample_rows` documents are sampled, by id hash. Null labels are ignored. Identical texts
    are deduplicated and treated as toxic if any of their labels is. Unless both classes are present,
    the lexicon is empty and rejects nothing.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    unique_docs = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    unique_texts = unique_docs.groupBy("text").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sample, metrics = materialize_with_metrics(
        repartition_across_cores(unique_texts, "text"), rate=F.avg("toxic")
    )
    if metrics["rate"] in (None, 0, 1):
        return Lexicon({}, exceptions)

    terms = _select_candidate_terms(sample, metrics["rate"], max_terms)
    matcher = TermMatcher(terms, exceptions)
    term_ids = {term: term_id for term_id, term in enumerate(terms)}

    def extract_features(texts: pa.Array) -> pa.Array:
        matches = map(matcher.matches, texts.to_pylist())
        rows = [
            [(term_ids[term], n * length_factor(n_words)) for term, n in counts.items()]
            for counts, n_words in matches
        ]
        return pa.array(rows, _FEATURES_TYPE)

    columns = (
        F.xxhash64("text").alias("order"),
        "toxic",
        apply_text_kernel(extract_features, _FEATURES_TYPE, "text").alias("features"),
    )
    examples = sample.select(*columns).toArrow().sort_by("order")
    features = _build_sparse_columns(examples["features"].combine_chunks(), list(terms))
    pooled_terms = _drop_overlapping_terms(
        term for term in features if terms[term] >= STRONG_EVIDENCE_THRESHOLD
    )
    bias, weights = _fit_pooled(features, pooled_terms, examples["toxic"].to_numpy())
    return Lexicon(
        {term: round(weight, 4) for term, weight in weights.items() if weight},
        exceptions,
        round(bias, 4),
    )


def _select_candidate_terms(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the terms most strongly associated with toxic documents, by descending log-likelihood ratio."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer = TextNormalizer()
        for batch in batches:
            counts_by_label = Counter(), Counter()
            for toxic, text in zip(
                batch["toxic"].to_pylist(), batch["text"].to_pylist()
            ):
                words = set(normalizer.words(text))
                stems = {
                    f"{word[:length]}*"
                    for length in STEM_LENGTHS
                    for word in words
                    if len(word) >= length
                }
                counts_by_label[toxic].update(words | stems)
            for toxic, counts in enumerate(counts_by_label):
                if counts:
                    yield pa.record_batch(
                        {
                            "term": [*counts],
                            "toxic": [toxic] * len(counts),
                            "n": [*counts.values()],
                        }
                    )

    by_term = map_slices(
        sample, count_doc_frequencies, "term string, toxic bigint, n bigint", "toxic"
    ).groupBy("term")
    totals = by_term.agg(F.expr("sum(n * toxic) AS toxic"), F.expr("sum(n) AS n"))
    candidates = totals.filter(
        f"toxic >= {MIN_TOXIC_DOCUMENTS} AND toxic >= n * {max(MIN_PRECISION, toxic_rate)}D"
    )
    toxic_llr = f"toxic * ln(toxic / (n * {toxic_rate}D))"
    clean_llr = f"(n - toxic) * ln(greatest(n - toxic, 1) / (n * {1 - toxic_rate}D))"
    scored = candidates.selectExpr("term", f"{toxic_llr} + {clean_llr} AS evidence")
    return dict(
        scored.orderBy(F.desc("evidence"), F.length("term"), "term")
        .limit(max_terms)
        .collect()
    )


def _drop_overlapping_terms(terms: Iterable[str]) -> list[str]:
    """Deduplicate terms that can match the same word, keeping the first."""

    def matches_prefix(stem: str, term: str) -> bool:
        return stem.endswith("*") and term.startswith(stem[:-1])

    selected = []
    for term in terms:
        if not any(
            matches_prefix(existing, term) or matches_prefix(term, existing)
            for existing in selected
        ):
            selected.append(term)
    return selected


def _build_sparse_columns(features: pa.Array, terms: Sequence[str]) -> _SparseColumns:
    """Return each term's row indices and values. Identical columns are deduplicated, keeping the longest term."""
    term_ids, values = (field.to_numpy() for field in features.flatten().flatten())
    order = np.argsort(term_ids, kind="stable")
    splits = lengths_to_offsets(np.bincount(term_ids, minlength=len(terms)))[1:-1]
    row_ids = pc.list_parent_indices(features).to_numpy()
    columns = dict(
        zip(
            terms,
            zip(np.split(row_ids[order], splits), np.split(values[order], splits)),
        )
    )
    term_groups = {}
    for term, (rows, term_values) in columns.items():
        term_groups.setdefault(rows.tobytes() + term_values.tobytes(), []).append(term)
    return {max(group, key=len): columns[group[0]] for group in term_groups.values()}


def _fit_pooled(
    columns: _SparseColumns, pooled_terms: Sequence[str], labels: np.ndarray
) -> tuple[float, dict[str, float]]:
    """Fit with the sum of `pooled_terms` as an extra unnamed feature, then add its weight to each pooled term."""
    totals = np.zeros(len(labels))
    for rows, values in map(columns.get, pooled_terms):
        totals[rows] += values
    bias, weights = _fit_coordinate_descent(
        {"": (np.flatnonzero(totals), totals[totals > 0]), **columns}, labels
    )
    return bias, {
        term: weights[term] + weights[""] * (term in pooled_terms) for term in columns
    }


def _fit_coordinate_descent(
    columns: _SparseColumns, labels: np.ndarray
) -> tuple[float, dict[str, float]]:
    """Fit the bias and weights by coordinate descent with Newton steps, updating the strongest candidates first."""
    bias = min(float(np.log(labels.mean())), MAX_BIAS)
    weights = dict.fromkeys(columns, 0.0)
    logits = np.full(len(labels), bias)

    def newton_step(
        rows: np.ndarray | slice, values: np.ndarray, penalty_grad: float
    ) -> float:
        probs = (1 + np.tanh(logits[rows] / 2)) / 2
        gradient = (labels[rows] - probs) @ values - penalty_grad
        hessian = (probs * (1 - probs)) @ values**2 + _RIDGE
        return max(-1.0, min(1.0, float(gradient / hessian)))

    for _ in range(_SWEEPS):
        for term, (rows, values) in columns.items():
            step = max(
                newton_step(rows, values, _SPARSITY + _RIDGE * weights[term]),
                -weights[term],
            )
            weights[term] += step
            logits[rows] += step * values
        step = min(
            newton_step(slice(None), np.ones(len(labels)), _RIDGE * bias),
            MAX_BIAS - bias,
        )
        bias += step
        logits += step
    return bias, weights
