"""Product recommendations using collaborative filtering.

Customer and product factors are learned by alternating least squares (ALS) on implicit feedback (Hu,
Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", 2008). The same algorithm
is used at any scale, and the factors stay distributed.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import start_of_day
from starloom.models.fitting import training_set
from starloom.operators.columns import drop_null_rows
from starloom.operators.joins import lookup
from starloom.operators.keys import with_row_number
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize, materialize_with_metrics

FACTORS, SWEEPS = 12, 6
# ALS confidence weight for observed purchases (alpha) and L2 regularization strength.
CONFIDENCE, REGULARIZATION = 4.0, 0.5
PURCHASES_PER_BLOCK = 50_000
SCORES_PER_TASK = 5_000_000

_RANK_EXPR = "row_number() OVER (PARTITION BY user ORDER BY rating DESC, item)"


def recommend_products(purchases: DataFrame, count: int) -> DataFrame:
    """Return the top `count` products for each `customer_id`, among those bought only by other customers.

    A higher `score` means a more likely purchase, and ties go to the lower `product_id`. The result is
    exact: for a customer with n purchased products, it lies within their top n + `count` products overall.
    """
    distinct_purchases, metrics = materialize_with_metrics(
        purchases.select("customer_id", "product_id").distinct(), rows=F.count("*")
    )
    if not metrics["rows"]:
        return distinct_purchases.selectExpr(
            "customer_id", "1 AS rec_rank", "product_id", "0D AS score"
        )
    # ALS requires 32-bit integer IDs, so index customers and products first.
    customers = materialize(
        with_row_number(
            distinct_purchases.groupBy("customer_id").count(), "user", "customer_id"
        )
    )
    products = materialize(
        with_row_number(
            distinct_purchases.select("product_id").distinct(), "item", "product_id"
        )
    )
    indexed_purchases = lookup(
        lookup(distinct_purchases, customers, "customer_id", user="user"),
        products,
        "product_id",
    )
    interactions = materialize(indexed_purchases.selectExpr("int(user)", "int(item)"))

    # ALS shuffles factors between blocks, so scale block size as well as block count.
    num_blocks = math.isqrt(metrics["rows"] // PURCHASES_PER_BLOCK) * 4 + 1
    als = ALS(
        rank=FACTORS,
        maxIter=SWEEPS,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        regParam=REGULARIZATION,
        seed=1,
    )
    with training_set(
        interactions.withColumn("rating", F.lit(1.0)), metrics["rows"], "user", "item"
    ) as ratings:
        model = als.setNumBlocks(num_blocks).fit(ratings)
        candidates = materialize(
            _generate_candidates(model, customers, count).join(
                interactions, ["user", "item"], "left_anti"
            )
        )
    ranked = candidates.selectExpr("*", f"{_RANK_EXPR} AS rec_rank")
    recommendations = lookup(
        lookup(ranked.filter(f"rec_rank <= {count}"), customers, "user"),
        products,
        "item",
    )
    return recommendations.selectExpr(
        "customer_id", "rec_rank", "product_id", "double(rating) AS score"
    )


def _generate_candidates(
    model: ALSModel, customers: DataFrame, count: int
) -> DataFrame:
    """Return each user's top n items and ratings, where n is their number of purchased products plus `count`.

    All user-item pairs are scored twice to avoid storing or sorting the full score matrix. The first pass
    splits the items into n buckets and takes the maximum score in each. The smallest of these maxima is a
    lower bound on the top n scores. The second pass keeps only scores at or above that threshold.
    """
    item_factors = materialize(_factors_to_columns(model.itemFactors, "item"))
    candidate_counts = customers.selectExpr("int(user)", f"count + {count} AS length")
    user_factors = materialize(
        lookup(_factors_to_columns(model.userFactors, "user"), candidate_counts, "user")
    )
    num_partitions = user_factors.count() * item_factors.count() // SCORES_PER_TASK + 1
    rating = F.expr(" + ".join(f"user_{n} * item_{n}" for n in range(FACTORS)))

    def score_all_items(users: DataFrame) -> DataFrame:
        return (
            users.repartition(num_partitions, "user")
            .crossJoin(item_factors)
            .withColumn("rating", rating)
        )

    bucket_maxima = (
        score_all_items(user_factors)
        .groupBy("user", F.expr("item % length"))
        .agg(F.max("rating").alias("best"))
    )
    thresholds = bucket_maxima.groupBy("user").agg(F.min("best").alias("floor"))
    candidates = score_all_items(lookup(user_factors, thresholds, "user")).filter(
        "rating >= floor"
    )
    ranked = candidates.selectExpr(
        "user", "item", "rating", "length", f"{_RANK_EXPR} AS place"
    )
    return ranked.filter("place <= length").select("user", "item", "rating")


def _factors_to_columns(factors: DataFrame, id_col: str) -> DataFrame:
    return factors.selectExpr(
        f"id AS {id_col}", *(f"features[{n}] AS {id_col}_{n}" for n in range(FACTORS))
    )


def product_recommendations(
    spark: SparkSession,
    folder: str,
    cutoff: dt.date = dt.date(2024, 4, 1),
    count: int = 10,
) -> DataFrame:
    """Return each customer's top `count` catalog products, excluding those they bought before `cutoff`."""
    exports = Exports(spark, folder)
    orders = exports.current("sales_order").filter(
        F.col("order_date") < start_of_day(cutoff)
    )
    order_items = exports["sales_order_item"].join(
        exports["product"], "product_id", "left_semi"
    )
    return recommend_products(
        drop_null_rows(
            lookup(order_items, orders, "order_id", customer_id="customer_id"),
            "customer_id",
        ),
        count,
    )
