"""Incremental join of the order and payment streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_seconds
from starloom.incremental.merges import insert_distinct_rows
from starloom.operators.rows import union_by_name
from starloom.sources.stored import StoredTable
from starloom.streaming.continuous import ContinuousLoad

PAYMENT_TERM_HOURS = 72

_ORDER = ["order_id", "order_date"]


class OrderPaymentMatch(ContinuousLoad):
    """Maintains a left outer join of orders to the payments made within the payment term.

    An unmatched order is emitted immediately as unpaid, with null payment columns. That row is
    retracted when a matching payment arrives. Files may arrive in any order and with any delay.
    """

    reads = ("sales_order", "payment")

    def load(self, batch_id: int, orders: DataFrame, payments: DataFrame) -> None:
        all_orders = self.table("orders", "order_id bigint, order_date timestamp_ntz")
        all_payments = self.table(
            "payments", "order_id bigint, payment_id bigint, paid_at timestamp_ntz"
        )
        new_orders = insert_distinct_rows(all_orders, batch_id, orders.select(_ORDER))
        settled_payments = payments.filter("status = 'PAID'").select(
            "order_id", "payment_id", "paid_at"
        )
        new_payments = insert_distinct_rows(all_payments, batch_id, settled_payments)

        existing_orders = all_orders.read(
            new_payments.select("order_id"), before=batch_id
        )
        matches = _join_on_time_payments(existing_orders, new_payments).union(
            _join_on_time_payments(
                new_orders, all_payments.read(new_orders.select("order_id"))
            )
        )
        updates = union_by_name(
            [
                new_orders.selectExpr("*", "true AS is_new"),
                matches.selectExpr(*_ORDER, "true AS is_paid"),
            ]
        )
        order_statuses = updates.groupBy(_ORDER).agg(
            F.expr("count(is_new) > 0 AS is_new"),
            F.expr("count(is_paid) > 0 AS is_paid"),
        )
        # Insert the unpaid row for new unmatched orders; delete it for existing orders that now have a match.
        unpaid_rows = order_statuses.filter("is_new != is_paid")
        self._matches().commit(
            batch_id, union_by_name([matches, unpaid_rows]), removed="is_paid IS TRUE"
        )

    def result(self) -> DataFrame:
        return self._matches().read()

    def _matches(self) -> StoredTable:
        schema = "order_id bigint, order_date timestamp_ntz, payment_id bigint, paid_at timestamp_ntz"
        return self.table("matches", schema, key=[*_ORDER, "payment_id", "paid_at"])


def _join_on_time_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    # Add a time bucket, one payment term wide, to the join key to limit fan-out when an id is reused for years.
    order_bucket, payment_bucket = (
        F.floor(epoch_seconds(column) / (PAYMENT_TERM_HOURS * 3600))
        for column in ("order_date", "paid_at")
    )
    bucketed_orders = orders.withColumn(
        "period", F.explode(F.array(order_bucket, order_bucket + 1))
    )
    pairs = bucketed_orders.join(
        payments.withColumn("period", payment_bucket), ["order_id", "period"]
    ).drop("period")
    return pairs.filter(
        f"paid_at BETWEEN order_date AND order_date + INTERVAL {PAYMENT_TERM_HOURS} HOURS"
    )
