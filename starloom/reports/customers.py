"""Customer reports: activity, RFM segmentation, retention, lifecycle and NPS."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.numbers import to_cents, total
from starloom.functions.times import (
    truncate_to_date,
    truncate_to_month,
    calendar_months_between,
)
from starloom.operators.columns import drop_null_rows, move_keys_first
from starloom.operators.joins import lookup
from starloom.operators.quantiles import exact_quantiles
from starloom.operators.rows import union_by_name
from starloom.plans.warehouse import Warehouse
from starloom.reports.sales import get_dated_orders
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize, materialize_with_metrics

RFM_SCORES = 5
LAPSE_MONTHS = 3
VALID_SCORE = "score BETWEEN 0 AND 10"
DETRACTOR = "score <= 6"


def customer_drill_across(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders, items, payments, shipments, sessions and NPS responses in one row per customer.

    Each business process is aggregated before it is joined, so join fan-out cannot inflate the totals.
    """
    exports = Exports(spark, folder)
    order_details = union_by_name(
        [
            exports.current("sales_order_item").selectExpr(
                "order_id", "quantity AS units"
            ),
            exports.current("payment")
            .filter("status = 'PAID'")
            .selectExpr("order_id", "amount AS paid_amount"),
            exports.current("shipment").selectExpr("order_id", "1 AS shipment_count"),
        ]
    )
    detail_aggs = [
        F.sum(column).alias(column)
        for column in ("units", "paid_amount", "shipment_count")
    ]
    orders = exports.current("sales_order").join(
        order_details.groupBy("order_id").agg(*detail_aggs), "order_id", "left"
    )
    sessions = exports.current("web_session").select("customer_id", "session_id")
    scores = (
        exports.current("nps_response")
        .filter(VALID_SCORE)
        .select("customer_id", "score")
    )
    activity = (
        union_by_name([orders, sessions, scores])
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("total_amount").alias("revenue"),
            F.max("order_date").alias("last_order_at"),
            *detail_aggs,
            F.count("session_id").alias("session_count"),
            F.avg("score").alias("mean_score"),
        )
    )
    customers = (
        Warehouse(exports).keys_of("customer").join(activity, "customer_id", "left")
    )
    additive_columns = [
        "order_count",
        "revenue",
        "units",
        "paid_amount",
        "shipment_count",
        "session_count",
    ]
    return move_keys_first(customers, ["customer_key"]).fillna(0, additive_columns)


def compute_rfm_metrics(exports: Exports) -> DataFrame:
    """Compute `recency_days`, `frequency`, `monetary` and `monetary_cents` for each buyer.

    Recency is measured from the latest order date across all buyers.
    """
    buyer_totals = (
        drop_null_rows(exports.current("sales_order"), "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max(F.unix_date(truncate_to_date("order_date"))).alias("last_day"),
            F.count("*").alias("frequency"),
            total("total_amount").alias("monetary"),
            total(to_cents("total_amount")).alias("monetary_cents"),
        )
    )
    buyers, metrics = materialize_with_metrics(buyer_totals, last_day=F.max("last_day"))
    recency_sql = f"{metrics['last_day'] or 0} - last_day AS recency_days"
    return buyers.selectExpr(
        "customer_id", recency_sql, "frequency", "monetary", "monetary_cents"
    )


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value for campaign targeting.

    A score is 1 + floor(5 * fraction of buyers who rank strictly lower), so equal values get equal
    scores. It is computed by counting the quintile cutoffs a buyer exceeds, which avoids a global ranking.
    """
    buyers = compute_rfm_metrics(Exports(spark, folder)).drop("monetary")
    metric_exprs = {
        "r_score": "-CAST(recency_days AS BIGINT)",
        "f_score": "frequency",
        "m_score": "monetary_cents",
    }
    values = buyers.selectExpr(
        *(f"{expr} AS {score}" for score, expr in metric_exprs.items())
    )
    counts = materialize(
        values.unpivot([], list(metric_exprs), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    probabilities = {
        f"cut_{step}": Fraction(step, RFM_SCORES) for step in range(1, RFM_SCORES)
    }
    cutoffs = {
        score: bounds
        for score, *bounds in exact_quantiles(
            counts, ["score"], "merit", **probabilities
        ).collect()
    }
    scores = {
        score: sum(
            ((F.expr(expr) > cutoff).cast("int") for cutoff in cutoffs.get(score, [])),
            F.lit(1),
        )
        for score, expr in metric_exprs.items()
    }
    return buyers.withColumns(scores)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each first-purchase cohort that orders again in each subsequent month."""
    orders = drop_null_rows(get_dated_orders(Exports(spark, folder)), "customer_id")
    # Deduplicate by customer and month so each window partition is bounded by the number of months.
    customer_months = orders.select("customer_id", "order_month").distinct()
    cohort_activity = (
        customer_months.selectExpr(
            "order_month",
            "min(order_month) OVER (PARTITION BY customer_id) AS cohort_month",
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    return cohort_activity.selectExpr(
        "cohort_month",
        "months_since",
        "first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size",
        "active_customers",
    ).selectExpr("*", "active_customers / cohort_size AS retention")


def monthly_customer_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly buyer counts and revenue by lifecycle stage: 'new', 'retained' or 'won back'.

    A buyer is won back if their previous order was more than `LAPSE_MONTHS` calendar months earlier.
    """
    orders = drop_null_rows(get_dated_orders(Exports(spark, folder)), "customer_id")
    customer_months = orders.groupBy("customer_id", "order_month").agg(
        F.sum("total_amount").alias("revenue")
    )
    previous_month = F.expr(
        "lag(order_month) OVER (PARTITION BY customer_id ORDER BY order_month)"
    )
    gap_months = calendar_months_between("previous_month", "order_month")
    lifecycle_stage = (
        F.when(gap_months.isNull(), "new")
        .when(gap_months <= LAPSE_MONTHS, "retained")
        .otherwise("won back")
    )
    return (
        customer_months.withColumn("previous_month", previous_month)
        .groupBy("order_month", lifecycle_stage.alias("standing"))
        .agg(F.count("*").alias("customer_count"), total("revenue").alias("revenue"))
    )


def monthly_nps_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net promoter score per month and channel, excluding scores outside 0 to 10."""
    exports = Exports(spark, folder)
    responses = drop_null_rows(exports.current("nps_response"), "responded_at").filter(
        VALID_SCORE
    )
    monthly_counts = responses.groupBy(
        truncate_to_month("responded_at").alias("response_month"), "channel_id"
    ).agg(
        F.expr("count(*) AS responses"),
        F.expr("count_if(score >= 9) AS promoters"),
        F.expr("count_if(score IN (7, 8)) AS passives"),
        F.expr(f"count_if({DETRACTOR}) AS detractors"),
    )
    monthly_nps = monthly_counts.selectExpr(
        "*", "100 * (promoters - detractors) / responses AS nps"
    )
    enriched = lookup(
        monthly_nps, exports.original("channel"), "channel_id", channel_code="code"
    )
    return move_keys_first(enriched, ["response_month", "channel_id", "channel_code"])
