"""Gap-based sessionization of each customer's web sessions into visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import epoch_seconds
from starloom.incremental.merges import insert_distinct_rows
from starloom.operators.joins import filter_by_ids
from starloom.sources.stored import StoredTable
from starloom.streaming.continuous import ContinuousLoad

IDLE_SECONDS = 30 * 60


class CustomerVisits(ContinuousLoad):
    """Groups a customer's consecutive sessions that start at most 30 minutes apart into one visit row.

    A late-arriving session may extend a stored visit or merge two of them. A visit is stored under
    every day it spans, so a batch only has to read the days around its own sessions.
    """

    reads = ("web_session",)

    def load(self, batch_id: int, sessions: DataFrame) -> None:
        all_sessions = self.table(
            "sessions",
            "session_id bigint, customer_id bigint, started_at timestamp_ntz",
        )
        events = insert_distinct_rows(
            all_sessions,
            batch_id,
            sessions.select("session_id", "customer_id", "started_at"),
        )
        visits = self._visits()
        gap = f"INTERVAL {IDLE_SECONDS} SECONDS"
        candidates = visits.read(
            events.select(_explode_days(f"started_at - {gap}", f"started_at + {gap}")),
            before=batch_id,
        )
        existing = (
            filter_by_ids(candidates, events.select("customer_id"))
            .drop("day")
            .distinct()
        )
        intervals = (
            _preaggregate_events(events)
            .selectExpr("*", "true AS is_new")
            .unionByName(existing.selectExpr("*", "false AS is_new"))
        )
        changed_visits = _find_changed_visits(intervals).select(
            "*", _explode_days("first_start", "last_start")
        )
        visits.commit(batch_id, changed_visits, removed="NOT opens")

    def result(self) -> DataFrame:
        return (
            self._visits().read().filter("day = CAST(first_start AS DATE)").drop("day")
        )

    def _visits(self) -> StoredTable:
        schema = "customer_id bigint, first_start timestamp_ntz, last_start timestamp_ntz, session_count bigint"
        return self.table(
            "visits", f"day date, {schema}", key=["day", "customer_id", "first_start"]
        )


def _explode_days(start_expr: str, end_expr: str) -> Column:
    return F.expr(
        f"explode(sequence(CAST({start_expr} AS DATE), CAST({end_expr} AS DATE))) AS day"
    )


def _preaggregate_events(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into time buckets shorter than the inactivity gap.

    This yields at most four rows per customer per hour, so the downstream window partitions are
    bounded by the time range rather than by the number of sessions.
    """
    time_bucket = F.floor(epoch_seconds("started_at") / (IDLE_SECONDS // 2)).alias(
        "period"
    )
    aggregated = events.groupBy("customer_id", time_bucket).agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.count("*").alias("session_count"),
    )
    return aggregated.drop("period")


def _find_changed_visits(intervals: DataFrame) -> DataFrame:
    """Return new or updated visits, flagged with `opens`, and the stored visits merged into them."""
    customer_window = "PARTITION BY customer_id ORDER BY first_start, is_new"
    previous_end = f"max(last_start) OVER ({customer_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = intervals.selectExpr(
        "*",
        f"(first_start > {previous_end} + INTERVAL {IDLE_SECONDS} SECONDS) IS NOT FALSE AS opens",
    )
    grouped = flagged.selectExpr(
        "*",
        f"max(IF(opens, first_start, NULL)) OVER ({customer_window}) AS visit_start",
    )
    visit_window = "OVER (PARTITION BY customer_id, visit_start)"
    merged = grouped.withColumns(
        {
            "last_start": F.expr(f"max(last_start) {visit_window}"),
            "session_count": F.expr(f"sum(session_count) {visit_window}"),
            "has_changed": F.expr(f"max(is_new) {visit_window}"),
        }
    )
    return merged.filter(
        "(opens AND has_changed) OR (NOT is_new AND first_start > visit_start)"
    )
