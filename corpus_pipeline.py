"""Corpus preprocessing pipeline: remove toxic, duplicate and contaminated documents, redact PII, and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the labels and the
benchmark. Stage output is materialized to Parquet, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import bpe, decontamination, jaccard, pii, toxicity
from starloom.llm.batches import configure_arrow_batches
from starloom.llm.tables import read_table
from starloom.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus labels. Null and empty texts are kept."""
    # Cap the batch size up front: stages share executors, which retain the largest buffers allocated so far.
    configure_arrow_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.learn_corpus_lexicon(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the smallest id in each near-duplicate cluster. Texts with no words are kept."""
    return jaccard.drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and update `n_chars` where the text changed. No rows are dropped."""
    return pii.redact(docs, length="n_chars")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text yields no tokens."""
    encoded = bpe.with_digests(
        bpe.encode_and_decode(docs.select("doc_id", "text"), bpe.load_tokenizer())
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("personal_data", without_personal_data),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
