"""Web traffic, attribution and conversion reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import lower_label
from starloom.functions.times import truncate_to_date, hours_between, seconds_between
from starloom.operators.asof import asof_join
from starloom.operators.columns import POSITION_COLUMN, drop_null_rows
from starloom.operators.rows import fill_missing_dates
from starloom.sources.exports import Exports

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
ATTRIBUTION_HOURS = 168
CONVERSION_HOURS = 24


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact daily counts of active web customers over trailing 1-, 7- and 30-day windows.

    Each customer is counted by their latest visit as of each day. This only requires visit counts by
    date and days until the next visit, which avoids exploding individual customers across days.
    """
    max_days = max(ACTIVITY_WINDOW_DAYS)
    sessions = drop_null_rows(
        Exports(spark, folder)["web_session"], "customer_id", "started_at"
    )
    # Deduplicate by customer and day so each window partition is bounded by the number of days.
    visits = sessions.select(
        "customer_id", truncate_to_date("started_at").alias("day")
    ).distinct()
    gap_days_sql = (
        "datediff(lead(day) OVER (PARTITION BY customer_id ORDER BY day), day)"
    )
    gap_counts = (
        visits.selectExpr("day", f"least({gap_days_sql}, {max_days}) AS days")
        .groupBy("day", "days")
        .count()
    )
    daily_counts = (
        gap_counts.selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .groupBy(F.expr("date_add(day, age) AS activity_day"))
        .agg(
            *(
                F.expr(f"sum(IF(age < {days}, count, 0)) AS active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            )
        )
    )
    in_observed_range = F.expr("max(active_1d) OVER (ORDER BY activity_day DESC) > 0")
    return fill_missing_dates(
        daily_counts.withColumn("within", in_observed_range)
        .filter("within")
        .drop("within"),
        "activity_day",
    )


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to the customer's latest web session in the preceding week, if any."""
    exports = Exports(spark, folder)
    orders = exports.current("sales_order").select(
        "order_id", "total_amount", "customer_id", "order_date"
    )
    sessions = exports.current("web_session").select(
        "customer_id", "started_at", POSITION_COLUMN, "session_id", "source"
    )
    in_attribution_window = F.expr(
        f"touch.started_at >= order_date - INTERVAL {ATTRIBUTION_HOURS} HOURS"
    )
    return (
        asof_join(orders, sessions, "customer_id", "order_date", "started_at", "touch")
        .withColumn("touch", F.when(in_attribution_window, F.col("touch")))
        .select(
            "order_id",
            "total_amount",
            "touch.session_id",
            "touch.source",
            hours_between("touch.started_at", "order_date").alias("hours_before"),
        )
    )


def session_conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return session counts, mean duration and 24-hour conversion rate per traffic source and device."""
    exports = Exports(spark, folder)
    sessions = exports.current("web_session").select(
        "customer_id",
        "started_at",
        lower_label("source").alias("source"),
        lower_label("device").alias("device"),
        F.when(
            F.expr("ended_at >= started_at"), seconds_between("started_at", "ended_at")
        ).alias("seconds"),
    )
    orders = exports.current("sales_order").select("customer_id", "order_date")
    identified_count_sql = (
        "count_if(customer_id IS NOT NULL AND started_at IS NOT NULL)"
    )
    converted_count_sql = (
        f"count_if(next.order_date <= started_at + INTERVAL {CONVERSION_HOURS} HOURS)"
    )
    return (
        asof_join(
            sessions,
            orders,
            "customer_id",
            "started_at",
            "order_date",
            "next",
            ahead=True,
        )
        .groupBy("source", "device")
        .agg(
            F.expr("count(*) AS session_count"),
            F.expr(f"{identified_count_sql} AS identified_count"),
            F.expr(f"{converted_count_sql} AS converted_count"),
            F.expr(
                f"try_divide({converted_count_sql}, {identified_count_sql}) AS conversion_rate"
            ),
            F.expr("avg(seconds) AS mean_seconds"),
        )
    )
