"""Customer segmentation by purchasing behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.fitting import training_set
from starloom.reports.customers import compute_rfm_metrics
from starloom.session import run_in_parallel
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize_with_metrics

MEASURES = ("recency_days", "frequency", "monetary")
CELLS_PER_DEVIATION = 20
SEEDS = (1, 2, 3)


def segment(df: DataFrame, measures: Sequence[str], count: int) -> DataFrame:
    """Add a zero-based `segment` column using k-means on the log-transformed, standardized measures.

    Segments are numbered in ascending order of the last measure. Rows are pre-aggregated into a fine
    grid of cells weighted by row count, so the cost of an iteration does not depend on the input size.
    """
    features = _standardize_measures(df, measures)
    centroids = sorted(
        _fit_centroids(df, features, count), key=lambda centroid: centroid[::-1]
    )
    distances = F.array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest = F.expr(
        "CAST(array_position(_distances, array_min(_distances)) - 1 AS INT)"
    )
    return (
        df.withColumn("_distances", distances)
        .withColumn("segment", nearest)
        .drop("_distances")
    )


def _standardize_measures(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    log_cols = [F.expr(f"log1p(greatest({name}, 0))") for name in measures]
    stats = df.agg(
        *(F.struct(F.avg(log_col), F.stddev_pop(log_col)) for log_col in log_cols)
    ).first()
    return [
        (log_col - mean) / stddev if stddev else F.lit(0.0)
        for log_col, (mean, stddev) in zip(log_cols, stats)
    ]


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], count: int
) -> list[list[float]]:
    cell = F.array(
        *(F.floor(feature * CELLS_PER_DEVIATION) for feature in features)
    ).alias("cell")
    grid = df.groupBy(cell).agg(
        F.array(*map(F.avg, features)).alias("point"), F.count("*").alias("weight")
    )
    cells, metrics = materialize_with_metrics(grid, cells=F.count("*"))
    if metrics["cells"] <= count:
        return [row.point for row in cells.collect()] or [[0.0] * len(features)]
    vectors = cells.withColumn("features", array_to_vector(F.col("point")))
    estimators = [
        KMeans(k=count, seed=seed, weightCol="weight", maxIter=40, tol=0.01)
        for seed in SEEDS
    ]
    with training_set(vectors, metrics["cells"], "cell") as training_df:
        models = run_in_parallel(
            df.sparkSession, lambda estimator: estimator.fit(training_df), estimators
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def customer_segments(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Cluster buyers into `count` segments by recency, frequency and monetary value; the last spends the most."""
    return segment(
        compute_rfm_metrics(Exports(spark, folder)).select("customer_id", *MEASURES),
        MEASURES,
        count,
    )
