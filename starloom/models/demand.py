"""Weekly demand forecasts per product.

Most products sell too rarely to estimate their own seasonality, so the forecast is top-down: total
units across all products are forecast first, then allocated by each product's recent share of sales.

`forecast_units` is the median forecast. It minimizes absolute error for a single product but is 0 for
products with intermittent demand, so its sum is biased low. Sum `mean_units` to plan totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.columns import drop_null_rows
from starloom.operators.joins import lookup
from starloom.sources.exports import Exports
from starloom.sources.scratch import materialize

WEEKS_PER_YEAR = 52
# Moving-average window for the demand level, in weeks.
LEVEL_WEEKS = 5
# Half-life of the exponential weights used for product shares, in weeks.
SHARE_HALF_LIFE = 13
# Lookback window for estimating the dispersion of weekly units, in weeks.
DISPERSION_WEEKS = 26


def forecast_demand(sales: DataFrame, start: dt.date, weeks: int) -> DataFrame:
    """Return forecast and actual units for each previously sold product, for `weeks` weeks from `start`.

    `sales` must have `product_id`, `order_date` and a positive `quantity`. Sales on or after `start`
    are used only for actuals. `volume` is a product's total units sold before `start`.
    """
    week = F.expr(
        f"floor(datediff(CAST(order_date AS DATE), DATE '{start}') / 7) AS week"
    )
    weekly_sales = materialize(
        sales.groupBy("product_id", week).agg(F.sum("quantity").alias("units"))
    )
    # Safe to collect: one row per calendar week.
    weekly_totals = dict(
        weekly_sales.filter("week < 0").groupBy("week").sum("units").collect()
    )
    latest_week = max(weekly_totals, default=0)
    weighted_total = (
        sum(
            units * 2 ** ((week - latest_week) / SHARE_HALF_LIFE)
            for week, units in weekly_totals.items()
        )
        or 1
    )

    weighted_units = F.expr(
        f"sum(units * pow(2, (week - {latest_week}) / {SHARE_HALF_LIFE})) FILTER (WHERE week < 0)"
    )
    share = weighted_units / weighted_total
    median_offset = _median_offset(weekly_sales)
    weekly_forecasts = [
        F.struct(
            F.lit(start + dt.timedelta(weeks=week_offset)).alias("week_start"),
            F.greatest(
                share * forecast_total_units(weekly_totals, week_offset)
                - median_offset,
                F.lit(0.0),
            ).alias("forecast_units"),
            (share * forecast_total_units(weekly_totals, week_offset)).alias(
                "mean_units"
            ),
            F.expr(f"sum(IF(week = {week_offset}, units, 0))").alias("actual_units"),
        )
        for week_offset in range(weeks)
    ]
    volume = F.expr("sum(units) FILTER (WHERE week < 0) AS volume")
    product_forecasts = weekly_sales.groupBy("product_id").agg(
        volume, F.array(*weekly_forecasts).alias("outlook")
    )
    return product_forecasts.filter("volume IS NOT NULL").selectExpr(
        "product_id", "inline(outlook)", "volume"
    )


def _median_offset(weekly_sales: DataFrame) -> float:
    """Estimate how far median weekly demand, which minimizes absolute error, falls below the mean.

    For approximately gamma-distributed counts, this is one third of the variance-to-mean ratio.
    """
    recent_by_product = weekly_sales.filter(
        f"week BETWEEN {-DISPERSION_WEEKS} AND -1"
    ).groupBy("product_id")
    dispersion_ratios = recent_by_product.agg(
        F.expr(
            f"sum(pow(units, 2)) / sum(units) - sum(units) / {DISPERSION_WEEKS} AS ratio"
        )
    )
    return (
        dispersion_ratios.agg(F.percentile_approx("ratio", 0.5)).first()[0] or 0
    ) / 3


def forecast_total_units(weekly_totals: Mapping[int, int], week: int) -> float:
    """Forecast total units across all products for `week`, using the weekly totals before week 0.

    The recent demand level is scaled by the seasonal change over the same period a year earlier.
    """

    def compute_level(first_week: int) -> float:
        return fmean(
            weekly_totals.get(first_week + offset, 0) for offset in range(LEVEL_WEEKS)
        )

    prior_year_start = -WEEKS_PER_YEAR - LEVEL_WEEKS
    if min(weekly_totals, default=0) > prior_year_start or not compute_level(
        prior_year_start
    ):
        return compute_level(-LEVEL_WEEKS)
    seasonal_start = min(
        week % WEEKS_PER_YEAR - WEEKS_PER_YEAR - LEVEL_WEEKS // 2, -LEVEL_WEEKS
    )
    return (
        compute_level(-LEVEL_WEEKS)
        * compute_level(seasonal_start)
        / compute_level(prior_year_start)
    )


def product_demand_forecast(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 6, 3),
    weeks: int = 4,
) -> DataFrame:
    """Return median forecast and actual units per product for `weeks` weeks from `start`, a Monday."""
    return forecast_demand(_read_sales(spark, folder), start, weeks).drop(
        "mean_units", "volume"
    )


def product_demand_totals(
    spark: SparkSession,
    folder: str,
    start: dt.date = dt.date(2024, 6, 3),
    weeks: int = 4,
) -> DataFrame:
    """Return expected units per product and week. Unlike medians, these can be summed for inventory planning.

    `is_slow` flags slow-moving products, whose volume is at or below the median.
    """
    forecast = materialize(forecast_demand(_read_sales(spark, folder), start, weeks))
    # Products have equal row counts, so they are weighted equally. The median stores only one count per distinct volume.
    is_slow = (F.col("volume") <= forecast.agg(F.median("volume")).scalar()).alias(
        "is_slow"
    )
    expected_units = F.col("mean_units").alias("expected_units")
    return forecast.select(
        "product_id", "week_start", expected_units, "actual_units", is_slow
    )


def _read_sales(spark: SparkSession, folder: str) -> DataFrame:
    exports = Exports(spark, folder)
    order_items = drop_null_rows(
        exports.current("sales_order_item"), "product_id"
    ).filter("quantity > 0")
    return drop_null_rows(
        lookup(
            order_items,
            exports.current("sales_order"),
            "order_id",
            order_date="order_date",
        ),
        "order_date",
    )
