"""Encode documents as BPE token ids and decode them back to text.

Results match the `tokenizers` library with no special tokens added or skipped.
All operations are map-only, so there is no shuffle. Each input row produces one output row, including
duplicates, and output columns overwrite existing columns of the same name.
"""

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.batches import apply_text_kernel
from starloom.llm.bpe_model import BpeModel
from starloom.llm.tables import read_table, with_struct_fields

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"token_ids": _TOKEN_IDS_TYPE, "decoded": pa.string()})


def load_tokenizer(
    filename: str = DEFAULT_VOCABULARY, tokenizer_dir: str | None = None
) -> BpeModel:
    """Load a tokenizer file from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return BpeModel.load(os.path.join(tokenizer_dir, filename))


def encode(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Tokenize the full `text` into a `token_ids` column. Null or empty text yields no tokens."""
    return docs.withColumn(
        "token_ids", apply_text_kernel(model.encode, _TOKEN_IDS_TYPE, "text")
    )


def decode(df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, skipping null and unknown ids. Rows with no ids yield an empty string."""

    def kernel(token_ids: pa.Array) -> pa.Array:
        return model.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(kernel, "string")("token_ids"))


def encode_and_decode(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Add both `token_ids` and `decoded` in a single Python UDF pass."""

    def kernel(texts: pa.Array) -> pa.Array:
        token_ids = model.encode(texts)
        return pa.StructArray.from_arrays(
            [token_ids, model.decode(token_ids)], type=_ROUND_TRIP_TYPE
        )

    return with_struct_fields(docs, apply_text_kernel(kernel, _ROUND_TRIP_TYPE, "text"))


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add `n_tokens` and SHA-256 digests of the space-separated token ids and the decoded text."""
    return encoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests, for comparing tokenizer runs."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return with_digests(encode_and_decode(docs, load_tokenizer())).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
