"""Helpers for building small test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "Same  text",
    "Same  text",
    "ΣΟΦΌΣ İ 😀 e\u0301\x00",
    "long " * 60_000,
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with sequential ids starting at 0."""
    return table(spark, "doc_id bigint, text string", *enumerate(texts)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a map column for each name, plus one with a dotted name. Spark cannot sort or group by maps."""
    return df.withColumns(
        {name: F.create_map(F.lit("k"), F.lit(1)) for name in (*names, "dotted.name")}
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Sample `count` words uniformly from a synthetic vocabulary of the given size."""
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        "".join(
            "bdfgkmnprw"[int(digit)] + "aeuy"[word_id % 4] for digit in str(word_id)
        )
        for word_id in word_ids
    ]
