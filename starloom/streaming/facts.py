"""Streaming loads for fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental.merges import CurrentStateTable, extend_key_map, prune_lookups
from starloom.operators import star
from starloom.operators.columns import POSITION_COLUMN
from starloom.operators.joins import lookup
from starloom.operators.rows import repeat_rows
from starloom.plans.warehouse import FACTS, Warehouse
from starloom.sources.exports import NATURAL_IDS
from starloom.sources.scratch import materialize
from starloom.sources.stored import StoredTable
from starloom.streaming.continuous import ContinuousLoad


class WebSessionFact(ContinuousLoad):
    """Appends web sessions to the web session fact table.

    As long as files arrive in source order, the rows and surrogate keys match a full rebuild. A
    session id that reappears in a later batch keeps its surrogate key.
    """

    reads = ("web_session",)

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str, customers: DataFrame
    ):
        super().__init__(spark, input_dir, output_dir)
        customer_keys = Warehouse({"customer": customers}).keys_of("customer")
        self._customers = materialize(
            customer_keys.join(customers.groupBy("customer_id").count(), "customer_id")
        )

    def load(self, batch_id: int, sessions: DataFrame) -> None:
        spec = FACTS["fact_web_sessions"]
        session_keys = extend_key_map(
            self.path("session_keys"), batch_id, sessions, "session_id", spec.key
        )
        customer_lookups = prune_lookups(sessions, {"customer_id": self._customers})
        fact_rows = star.fact(
            sessions, {"session_id": session_keys, **customer_lookups}, spec.measures
        )
        # Reproduce the staging join's fan-out: one session row per matching customer row.
        self._fact().commit(
            batch_id, repeat_rows(fact_rows.fillna({"count": 1}), "count")
        )

    def result(self) -> DataFrame:
        return self._fact().read()

    def _fact(self) -> StoredTable:
        return self.table(
            "fact_web_sessions",
            "session_key bigint, customer_key bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "source string, device string",
        )


class PaymentFact(ContinuousLoad):
    """Loads payments immediately and updates their dimension keys when their order arrives or changes.

    `parents` holds the customer, channel and store tables, which are static during the load.
    """

    reads = ("payment", "sales_order")

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        parents: Mapping[str, DataFrame],
    ):
        super().__init__(spark, input_dir, output_dir)
        warehouse = Warehouse(parents, share=materialize)
        self._lookups = {
            NATURAL_IDS[table]: warehouse.keys_of(table)
            for table in FACTS["fact_sales_order"].parents
        }

    def load(self, batch_id: int, payments: DataFrame, orders: DataFrame) -> None:
        keyed_orders = star.fact(
            orders, prune_lookups(orders, self._lookups), ["order_id", POSITION_COLUMN]
        )
        order_keys = CurrentStateTable(
            keyed_orders, self.path("order_keys"), "order_id"
        )
        changed_ids = order_keys.merge(keyed_orders, batch_id).select("order_id")

        fact = self._fact()
        payment_columns = [POSITION_COLUMN, "payment_id", "order_id", "amount"]
        stale_payments = fact.read(changed_ids, before=batch_id).select(payment_columns)
        upserts = payments.select(payment_columns).union(stale_payments).distinct()
        order_lookup = order_keys.read(
            changed_ids.union(payments.select("order_id"))
        ).drop(POSITION_COLUMN)
        fact.commit(batch_id, lookup(upserts, order_lookup, "order_id"))

    def result(self) -> DataFrame:
        dimension_keys = ["customer_key", "channel_key", "store_key"]
        return (
            self._fact()
            .read()
            .select(
                POSITION_COLUMN, "payment_id", "order_id", *dimension_keys, "amount"
            )
        )

    def _fact(self) -> StoredTable:
        return self.table(
            "fact_payments",
            f"order_id bigint, {POSITION_COLUMN} bigint, payment_id bigint, "
            "customer_key bigint, channel_key bigint, store_key bigint, amount double",
            key=[POSITION_COLUMN],
        )
