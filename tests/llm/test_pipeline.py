"""Test the corpus pipeline on hand-crafted cases. The insults and PII are synthetic."""

import random

import pytest

import corpus_pipeline
from starloom.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns, words
from tests.support import rows_of, table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(seed):
    return " ".join(words(random.Random(seed), 120))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write 60 labelled documents (every fourth is toxic) and a one-item benchmark, and return their directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(n) + " you utter nitwit" * (n % 4 == 0) for n in range(60)]
    tables = {
        "documents": table(
            spark,
            DOCUMENT_SCHEMA,
            *((n, text, "en", "web", len(text)) for n, text in enumerate(texts)),
        ),
        "labels": table(
            spark,
            "doc_id bigint, toxic int",
            *((n, int(n % 4 == 0)) for n in range(60)),
        ),
        "benchmark": table(
            spark, "item_id bigint, text string", (0, generate_text(99)[:150])
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, corpus):
    texts = {
        1: generate_text(101),
        2: generate_text(102) + " Y0u utt3r n1twit",
        3: generate_text(101) + " indeed",
        4: generate_text(101),
        5: generate_text(105) + " " + generate_text(99)[:150].upper(),
        6: "Write to ann@example.org",
        7: None,
        8: "",
    }
    rows = [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, *rows, rows[0]),
        "score",
        "component_id",
        "leaks",
        "token_ids",
    )
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage_input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in rows_of(docs_df.select("doc_id"))]
        )
    assert doc_ids_by_stage == [
        [1, 1, 3, 4, 5, 6, 7, 8],
        [1, 5, 6, 7, 8],
        *[[1, 6, 7, 8]] * 3,
    ]
    assert rows_of(
        stage_input_df.filter("doc_id > 1").select("doc_id", "text", "n_chars")
    ) == [
        (6, "Write to [EMAIL]", 16),
        (7, None, None),
        (8, "", None),
    ]
    assert [
        n_tokens > 0 for _, n_tokens in rows_of(docs_df.select("doc_id", "n_tokens"))
    ] == [True, True, False, False]


def test_every_stage_handles_empty_input(spark, corpus):
    assert [
        stage(spark, table(spark, DOCUMENT_SCHEMA), corpus).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_end_to_end_run_tokenizes_clean_documents(spark, corpus):
    assert rows_of(corpus_pipeline.run(spark, corpus).select("doc_id")) == [
        (n,) for n in range(60) if n % 4
    ]
