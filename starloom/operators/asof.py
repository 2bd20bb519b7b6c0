"""As-of joins: match each row to the nearest earlier or later row with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.columns import drop_null_rows, quoted
from starloom.operators.rows import union_by_name
from starloom.operators.running import RunningAggregate, with_running_by_time


def asof_join(
    events: DataFrame,
    candidates: DataFrame,
    key: str,
    event_time: str,
    candidate_time: str,
    output_column: str,
    ahead: bool = False,
) -> DataFrame:
    """Join each event to the latest candidate with the same key at or before the event's time.

    With `ahead`, match the earliest candidate at or after it. Ties are broken by the candidates'
    other columns, in order. The match is added as the struct `output_column`, which is null if
    there is no match or the event has a null key or time.

    Events and candidates are unioned into one timeline instead of being joined pairwise, so the
    work is linear even for a key with millions of both.
    """
    fields = [
        candidate_time,
        *(field for field in candidates.columns if field not in (key, candidate_time)),
    ]
    # On equal timestamps, `_side` sorts the candidate in the search direction so the match is inclusive.
    candidate_structs = drop_null_rows(candidates, key, candidate_time).selectExpr(
        quoted(key),
        f"{quoted(candidate_time)} AS {quoted(event_time)}",
        f"{1 if ahead else -1} AS _side",
        f"struct({', '.join(map(quoted, fields))}) AS {quoted(output_column)}",
    )
    timeline = union_by_name(
        [
            drop_null_rows(events, key, event_time).selectExpr("*", "0 AS _side"),
            candidate_structs,
        ]
    )
    nearest = RunningAggregate("min" if ahead else "max", quoted(output_column), ahead)
    matched = (
        with_running_by_time(
            timeline, [key], [event_time, "_side"], **{output_column: nearest}
        )
        .filter("_side = 0")
        .drop("_side")
    )
    return union_by_name(
        [
            matched,
            events.filter(f"{quoted(key)} IS NULL OR {quoted(event_time)} IS NULL"),
        ]
    )
