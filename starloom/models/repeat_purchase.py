"""Predict which existing customers will make a repeat purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import start_of_day
from starloom.models.fitting import fit_logistic_regression
from starloom.operators.columns import drop_null_rows
from starloom.operators.dedupe import latest
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize

QUARTER_DAYS = 91

# Aggregates over a customer's events; `age` is 1 on the day before the cutoff.
_HISTORY_AGGREGATES = {
    "past_orders": "count_if(is_order AND age > 0)",
    "recent_orders": f"count_if(is_order AND age BETWEEN 1 AND {QUARTER_DAYS})",
    "recent_sessions": f"count_if(NOT is_order AND age BETWEEN 1 AND {QUARTER_DAYS})",
    "last_order_age": "min(age) FILTER (WHERE is_order AND age > 0)",
    "last_seen_age": "min(age) FILTER (WHERE age > 0)",
    "first_order_age": "max(age) FILTER (WHERE is_order AND age > 0)",
}
_FEATURES = (
    *(f"log1p({name})" for name in _HISTORY_AGGREGATES),
    "sqrt(last_order_age)",
    "sqrt(last_seen_age)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log1p(past_orders * last_order_age / first_order_age)",
)


def predict_repeat_purchases(
    orders: DataFrame, sessions: DataFrame, cutoff: dt.date, horizon_days: int
) -> DataFrame:
    """Predict each past buyer's `probability` of ordering within `horizon_days` from `cutoff`.

    `bought` holds the actual outcome. The model is trained on a snapshot taken `horizon_days`
    earlier, whose labels are known by the cutoff.
    """
    events = orders.selectExpr(
        "customer_id", "order_date AS happened_at", "true AS is_order"
    ).union(sessions.selectExpr("customer_id", "started_at", "false"))
    snapshots = drop_null_rows(events, "customer_id", "happened_at").selectExpr(
        "*", f"explode(array(0, {horizon_days})) AS days_back"
    )
    events_with_age = snapshots.selectExpr(
        "*", f"datediff(DATE '{cutoff}', CAST(happened_at AS DATE)) - days_back AS age"
    )
    histories = events_with_age.groupBy("customer_id", "days_back").agg(
        *(
            F.expr(aggregate).alias(name)
            for name, aggregate in _HISTORY_AGGREGATES.items()
        ),
        F.expr(f"any(is_order AND age BETWEEN {1 - horizon_days} AND 0) AS bought"),
    )
    buyers = materialize(histories.filter("past_orders > 0"))
    probability = fit_logistic_regression(
        buyers.filter("days_back > 0"),
        [F.expr(feature) for feature in _FEATURES],
        "bought",
    )
    scoring_df = buyers.filter("days_back = 0")
    return scoring_df.select(
        "customer_id", "past_orders", probability.alias("probability"), "bought"
    )


def repeat_purchase_model(
    spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2024, 4, 1)
) -> DataFrame:
    """Return each past buyer's purchase probability and actual outcome for the quarter starting at `cutoff`."""
    exports = Exports(spark, folder)
    sessions = latest(
        exports["web_session"].filter(F.col("started_at") < start_of_day(cutoff)),
        "session_id",
    )
    return predict_repeat_purchases(
        exports.current("sales_order"), sessions, cutoff, QUARTER_DAYS
    )
