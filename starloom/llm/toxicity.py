"""Document toxicity scoring with a weighted lexicon.

Each text is normalised to undo look-alike letter and digit substitutions, and all terms are then matched
in one Aho-Corasick pass. Their weights are summed, normalised by text length and converted to a
probability. Texts are processed within their input partition, so no shuffle is needed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import apply_text_kernel
from starloom.llm.lexicon import Lexicon, TermMatcher
from starloom.llm.lexicon_learning import learn_lexicon
from starloom.llm.tables import (
    is_held_out,
    read_table,
    training_labels,
    with_struct_fields,
)

THRESHOLD = 0.5

_SCORE_RESULT_TYPE = pa.struct(
    {"score": pa.float64(), "n_matches": pa.int64(), "terms": pa.list_(pa.string())}
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each full `text`, adding `score` (0 to 1), `n_matches` and the distinct matched `terms`.

    Null or empty text scores the same as text with no matches. Each input row, including duplicates,
    produces one output row. Existing columns with these three names are replaced.
    """
    return with_struct_fields(docs, _build_score_column(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(_build_score_column(lexicon)["score"] < threshold)


def learn_corpus_lexicon(spark: SparkSession, corpus_dir: str) -> Lexicon:
    """Train a lexicon on the corpus labels, excluding the holdout split."""
    return learn_lexicon(
        read_table(spark, corpus_dir, "documents"), training_labels(spark, corpus_dir)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, predicted label and match count."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, learn_corpus_lexicon(spark, corpus_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_matches"
    )


def _build_score_column(lexicon: Lexicon) -> Column:
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

    def kernel(texts: pa.Array) -> pa.Array:
        matches = map(matcher.matches, texts.to_pylist())
        return pa.array(
            [
                (lexicon.score(hits, n_words), hits.total(), sorted(hits))
                for hits, n_words in matches
            ],
            _SCORE_RESULT_TYPE,
        )

    return apply_text_kernel(kernel, _SCORE_RESULT_TYPE, "text")
