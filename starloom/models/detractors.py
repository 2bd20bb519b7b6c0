"""Predict which NPS responses will come from detractors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import hours_between, start_of_day
from starloom.models.fitting import fit_logistic_regression
from starloom.operators.asof import asof_join
from starloom.operators.columns import drop_null_rows
from starloom.operators.joins import lookup
from starloom.operators.running import RunningAggregate, with_running_by_time
from starloom.reports.customers import DETRACTOR, VALID_SCORE
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize, materialize_with_metrics

# A delivery affects responses submitted within this many days after it.
RECENT_DAYS = 10
# Cap on wait time, as longer waits do not reduce satisfaction any further.
MAX_WAIT_DAYS = 14
# Pseudo-counts for smoothing channel and customer averages toward the global mean.
CHANNEL_PRIOR, CUSTOMER_PRIOR = 20, 2


def predict_detractors(
    responses: DataFrame, orders: DataFrame, shipments: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Predict the `probability` of a score of 6 or less for each response on or after `cutoff`.

    The result includes the actual `is_detractor` label. Features are derived from the channel, the
    customer's last delivery before the response, and their previous scores from before the cutoff.
    """
    valid_responses = drop_null_rows(
        responses.filter(VALID_SCORE), "responded_at"
    ).select(
        "nps_id",
        "customer_id",
        "channel_id",
        "responded_at",
        F.expr(DETRACTOR).alias("is_detractor"),
        F.when(F.col("responded_at") < start_of_day(cutoff), F.col("score")).alias(
            "known_score"
        ),
    )
    customer_score = "IF(customer_id IS NULL, NULL, known_score)"
    with_history, metrics = materialize_with_metrics(
        with_running_by_time(
            valid_responses,
            ["customer_id"],
            ["responded_at", "nps_id"],
            score_sum=RunningAggregate("sum", customer_score),
            score_count=RunningAggregate(
                "sum", f"IF({customer_score} IS NULL, 0L, 1L)"
            ),
        ),
        score=F.expr("coalesce(avg(known_score), 0)"),
        share=F.expr(
            "coalesce(avg(IF(known_score IS NULL, NULL, CAST(is_detractor AS INT))), 0)"
        ),
    )
    excess_rate = f"(count_if(is_detractor) - count(*) * {metrics['share']}D) / (count(*) + {CHANNEL_PRIOR})"
    channel_features = (
        drop_null_rows(with_history, "known_score")
        .groupBy("channel_id")
        .agg(F.expr(excess_rate).alias("channel_excess"))
    )
    deliveries = materialize(_build_delivery_features(orders, shipments))
    with_delivery = asof_join(
        with_history, deliveries, "customer_id", "responded_at", "known_at", "delivery"
    )
    with_features = materialize(lookup(with_delivery, channel_features, "channel_id"))

    has_recent_delivery = (
        f"delivery.known_at >= responded_at - INTERVAL {RECENT_DAYS} DAYS"
    )
    features = (
        "coalesce(channel_excess, 0)",
        "customer_id IS NULL",
        f"coalesce((score_sum - score_count * {metrics['score']}D) / (score_count + {CUSTOMER_PRIOR}), 0)",
        f"IF({has_recent_delivery}, 1, 0)",
        f"IF({has_recent_delivery}, delivery.transit_days, 0)",
        f"IF({has_recent_delivery}, delivery.wait_days, 0)",
    )
    probability = fit_logistic_regression(
        drop_null_rows(with_features, "known_score"),
        [F.expr(feature) for feature in features],
        "is_detractor",
    )
    return with_features.filter("known_score IS NULL").select(
        "nps_id", probability.alias("probability"), "is_detractor"
    )


def _build_delivery_features(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    def days_to_delivery(start_col: str) -> Column:
        days = F.greatest(hours_between(start_col, "delivered_at") / 24, F.lit(0))
        return F.least(days, F.lit(MAX_WAIT_DAYS))

    deliveries = lookup(drop_null_rows(shipments, "delivered_at"), orders, "order_id")
    return deliveries.select(
        "customer_id",
        F.greatest("order_date", "shipped_at", "delivered_at").alias("known_at"),
        days_to_delivery("shipped_at").alias("transit_days"),
        days_to_delivery("order_date").alias("wait_days"),
    )


def nps_detractor_model(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Return the detractor probability and actual label for each response on or after `cutoff`."""
    exports = Exports(spark, folder)
    return predict_detractors(
        *map(exports.current, ("nps_response", "sales_order", "shipment")), cutoff
    )
