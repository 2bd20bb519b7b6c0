"""Incremental aggregates that handle duplicate, updated and late-arriving records.

Each load stores the current row for every id. When a batch changes that row, the old row is
retracted from its group's total and the new one is added, so totals never need a full recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import lower_label
from starloom.functions.times import truncate_to_date, truncate_to_hour
from starloom.incremental.merges import (
    CurrentStateTable,
    apply_deltas_to_totals,
    to_signed_deltas,
)
from starloom.operators.columns import POSITION_COLUMN, drop_null_rows
from starloom.sources.stored import StoredTable
from starloom.streaming.continuous import ContinuousLoad

# Sum monetary amounts as decimals so that retractions introduce no floating-point error.
_EXACT_MONEY = "decimal(38,12)"


class DailyChannelSales(ContinuousLoad):
    """Aggregates order count and revenue by day and channel, using the latest row for each order."""

    reads = ("sales_order",)
    _group = ("order_day", "channel_id")

    def load(self, batch_id: int, orders: DataFrame) -> None:
        orders_with_day = orders.withColumn("order_day", truncate_to_date("order_date"))
        rows = orders_with_day.select(
            POSITION_COLUMN, "order_id", *self._group, "total_amount"
        )
        changes = to_signed_deltas(
            CurrentStateTable(rows, self.path("orders"), "order_id").merge(
                rows, batch_id
            )
        )
        deltas = drop_null_rows(changes, "order_day").selectExpr(
            *self._group,
            "sign AS order_count",
            f"CAST(sign * coalesce(total_amount, 0) AS {_EXACT_MONEY}) AS revenue",
        )
        apply_deltas_to_totals(
            self._totals(), batch_id, deltas, self._group, "order_count"
        )

    def result(self) -> DataFrame:
        return (
            self._totals().read().withColumn("revenue", F.col("revenue").cast("double"))
        )

    def _totals(self) -> StoredTable:
        schema = f"order_day date, channel_id bigint, order_count bigint, revenue {_EXACT_MONEY}"
        return self.table("daily_sales", schema, self._group)


class HourlyTraffic(ContinuousLoad):
    """Counts web sessions by hour, traffic source and device, using the first row for each session."""

    reads = ("web_session",)
    _group = ("hour_start", "source", "device")

    def load(self, batch_id: int, sessions: DataFrame) -> None:
        rows = sessions.select(
            POSITION_COLUMN,
            "session_id",
            truncate_to_hour("started_at").alias("hour_start"),
            lower_label("source").alias("source"),
            lower_label("device").alias("device"),
            F.isnull("customer_id").alias("anonymous"),
        )
        session_state = CurrentStateTable(
            rows, self.path("sessions"), "session_id", first_wins=True
        )
        deltas = drop_null_rows(
            to_signed_deltas(session_state.merge(rows, batch_id)), "hour_start"
        ).selectExpr(
            *self._group,
            "sign AS session_count",
            "IF(anonymous, sign, 0) AS anonymous_count",
        )
        apply_deltas_to_totals(
            self._totals(), batch_id, deltas, self._group, "session_count"
        )

    def result(self) -> DataFrame:
        return self._totals().read()

    def _totals(self) -> StoredTable:
        schema = "hour_start timestamp_ntz, source string, device string, session_count bigint, anonymous_count bigint"
        return self.table("hourly_traffic", schema, self._group)
