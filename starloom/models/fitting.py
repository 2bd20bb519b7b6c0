"""Helpers for fitting MLlib models on plain numeric columns."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.scratch import materialize_with_metrics

RIDGE_PENALTY = 0.001


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the same features.

    Features must be non-null. If the training data does not contain both classes, fitting is skipped
    and the Laplace-smoothed positive rate is returned.
    """
    feature_array = F.array(*(feature.cast("double") for feature in features))
    examples, counts = materialize_with_metrics(
        training_df.select(
            feature_array.alias("features"),
            F.col(label_col).cast("double").alias("label"),
        ),
        rows=F.count("*"),
        positives=F.expr("count_if(label = 1)"),
    )
    if counts["positives"] in (0, counts["rows"]):
        return F.lit((counts["positives"] + 1) / (counts["rows"] + 2))
    # With few features, iteratively reweighted least squares needs a tenth of the passes of `LogisticRegression`.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, maxIter=10, tol=1e-3
    )
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(
            feature.cast("double") * weight
            for feature, weight in zip(features, weights)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


@contextmanager
def training_set(df: DataFrame, row_count: int, *key_cols: str) -> Iterator[DataFrame]:
    """Yield `df` cached, with deterministic partitioning and sort order based on `key_cols`.

    K-means initialization depends on row order, so this is required for reproducible results.
    """
    # Each task returns a full model per iteration, so scale partition size as well as partition count.
    num_partitions = math.isqrt(row_count // 1000) + 1
    cached_df = (
        df.repartition(num_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
