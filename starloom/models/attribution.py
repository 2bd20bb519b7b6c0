"""Multi-touch attribution of revenue to traffic sources.

A journey is a sequence of one customer's sessions that ends in an order or a week of inactivity. Each
source's conversion rate is estimated from all journeys that include it. A journey's revenue is then
split among its sources in proportion to their rates (based on Shao and Li, "Data-driven
Multi-touch Attribution Models", 2011). Unlike last-touch attribution, this also credits first and
intermediate touchpoints. Every step is a join or an aggregation, so it scales to any number of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import total
from starloom.functions.text import lower_label
from starloom.operators.columns import POSITION_COLUMN, drop_null_rows
from starloom.operators.joins import lookup
from starloom.operators.rows import union_by_name
from starloom.operators.running import RunningAggregate, with_running_by_time
from starloom.reports.web import ATTRIBUTION_HOURS
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize, materialize_with_metrics

NO_SESSION = "(no session)"
# Pseudo-count for smoothing conversion rates toward the global rate, which reduces noise for rare sources.
PRIOR_JOURNEYS = 5


def attribute_revenue(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return attributed revenue per source, plus a row for unattributed orders. The rows sum to total revenue.

    `session_count` excludes sessions with a null customer or timestamp, which belong to no journey.
    `removal_effect` is the share of journey revenue that would be lost if the source were removed.
    """
    touchpoints, metrics = materialize_with_metrics(
        _build_touchpoints(sessions, orders),
        journeys=F.count_if("ends"),
        orders=F.expr("count_if(ends AND converts)"),
        revenue=total(F.expr("IF(ends, revenue, 0)")),
        gains=total(F.expr("IF(ends, greatest(revenue, 0), 0)")),
    )
    prior_conversions = PRIOR_JOURNEYS * metrics["orders"] / max(metrics["journeys"], 1)
    source_aggregates = touchpoints.groupBy("source").agg(
        F.expr("sum(sessions) AS session_count"),
        F.expr("count_if(ends AND converts) AS last_touch_orders"),
        F.expr("sum(IF(ends, revenue, 0)) AS last_touch_revenue"),
        F.expr(
            f"least(1D, sum(greatest(revenue, 0)) / {metrics['gains'] or 1}D) AS removal_effect"
        ),
        F.expr(
            f"(count_if(converts) + {prior_conversions}D) / (count(*) + {PRIOR_JOURNEYS}) AS rate"
        ),
    )
    source_stats = materialize(source_aggregates)
    with_rates = lookup(touchpoints, source_stats, "source", rate="rate")
    journeys = with_rates.groupBy("journey").agg(
        F.sum("rate").alias("all_rates"), F.min("first").alias("beginning")
    )
    attribution = (
        lookup(with_rates, journeys, "journey")
        .groupBy("source")
        .agg(
            F.expr("count_if(first = beginning) AS journeys_started"),
            F.expr(
                "sum(IF(converts, revenue * rate / all_rates, 0)) AS attributed_revenue"
            ),
        )
    )
    all_sources = sessions.select(lower_label("source").alias("source")).distinct()
    unattributed = orders.agg(
        F.lit(NO_SESSION).alias("source"),
        (F.count("*") - metrics["orders"]).alias("last_touch_orders"),
        (total("total_amount") - metrics["revenue"]).alias("last_touch_revenue"),
    ).selectExpr(
        "*",
        "0L AS session_count",
        "0L AS journeys_started",
        "last_touch_revenue AS attributed_revenue",
    )
    return union_by_name(
        [
            lookup(
                lookup(all_sources, source_stats, "source"), attribution, "source"
            ).fillna(0),
            unattributed,
        ]
    ).select(
        "source",
        "session_count",
        "journeys_started",
        "last_touch_orders",
        "last_touch_revenue",
        "removal_effect",
        "attributed_revenue",
    )


def _build_touchpoints(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Group sessions into journeys and return one row per `journey` and `source`.

    `sessions` is the session count, `first` identifies the earliest session, and `ends` flags the
    last-touch source. `converts` and `revenue` hold the outcome of the whole journey.
    """
    normalized_sessions = sessions.withColumn("source", lower_label("source"))
    session_events = normalized_sessions.selectExpr(
        "customer_id", "started_at AS at", POSITION_COLUMN, "source"
    )
    order_events = orders.selectExpr(
        "customer_id", "order_date AS at", POSITION_COLUMN, "total_amount"
    )
    events = drop_null_rows(
        union_by_name([session_events, order_events]), "customer_id", "at"
    ).selectExpr("*", "source IS NULL AS is_order")
    next_event = RunningAggregate(
        "min", f"struct(at, is_order, {POSITION_COLUMN}, total_amount)", ahead=True
    )
    with_next_event = with_running_by_time(
        materialize(events),
        ["customer_id"],
        ["at", "is_order", POSITION_COLUMN],
        next=next_event,
    )
    next_in_window = F.expr(
        f"IF(next.at <= at + INTERVAL {ATTRIBUTION_HOURS} HOURS, next, NULL)"
    )
    # Use the position of a journey's last session as the journey ID.
    outcome = f"struct(at, {POSITION_COLUMN} AS journey, next IS NOT NULL AS converts, nvl(next.total_amount, 0) AS revenue)"
    with_journey_end = (
        with_next_event.filter("NOT is_order")
        .withColumn("next", next_in_window)
        .selectExpr(
            "customer_id",
            "at",
            POSITION_COLUMN,
            "source",
            f"IF(next.is_order IS FALSE, NULL, {outcome}) AS ending",
        )
    )
    with_outcome = with_running_by_time(
        materialize(with_journey_end),
        ["customer_id"],
        ["at", POSITION_COLUMN],
        later=RunningAggregate("min", "ending", True),
    )
    touchpoints = with_outcome.groupBy(
        F.coalesce("ending", "later").alias("outcome"), "source"
    ).agg(
        F.count("*").alias("sessions"),
        F.min(F.struct("at", POSITION_COLUMN)).alias("first"),
        F.expr("count(ending) > 0 AS ends"),
    )
    return touchpoints.select("outcome.*", "source", "sessions", "first", "ends").drop(
        "at"
    )


def multi_touch_attribution_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return multi-touch and last-touch attributed revenue for each traffic source."""
    exports = Exports(spark, folder)
    return attribute_revenue(
        exports.current("web_session"), exports.current("sales_order")
    )
