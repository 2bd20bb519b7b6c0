"""Wall-clock time arithmetic on TIMESTAMP_NTZ columns.

Spark's `date_trunc`, `timestamp_diff` and `unix_timestamp` first convert to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d:\d\d"
# Group 1 captures the timestamp without its time zone. A time zone is only valid after a time component.
_ISO_TIMESTAMP_PATTERN = (
    rf"\A *({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *\z)))(?:{_TIMEZONE_PATTERN})? *\z"
)
_FORMAT_FIELD_PATTERN = "(yyyy|MM|dd|HH|mm|ss)"


def parse_timestamp(column: Column | str, *fallback_formats: str) -> Column:
    """Parse an ISO date or timestamp, ignoring any time zone. Unparseable values become null.

    Each row is parsed independently, so the result never depends on row order. Ambiguous formats
    such as day-first dates are only parsed if listed in `fallback_formats`. Formats use the fields
    yyyy, MM, dd, HH, mm and ss (e.g. `dd/MM/yyyy HH:mm`), and values must match the field widths exactly.
    """
    candidates = [
        column,
        *(_to_iso_format(column, date_format) for date_format in fallback_formats),
    ]
    return F.coalesce(
        *(
            F.regexp_extract(candidate, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
                "timestamp_ntz"
            )
            for candidate in candidates
        )
    )


def _to_iso_format(column: Column | str, date_format: str) -> Column:
    """Convert strings matching `date_format` to ISO format, leaving other values unchanged."""
    tokens = re.split(_FORMAT_FIELD_PATTERN, date_format)
    fields = tokens[1::2]
    if not {"yyyy", "MM", "dd"} <= set(fields) or len(set(fields)) < len(fields):
        raise ValueError(
            f"the date format {date_format!r} must have yyyy, MM and dd, and no field twice"
        )
    pattern = "".join(
        rf"(\d{{{len(token)}}})" if token in fields else re.escape(token)
        for token in tokens
    )
    group_refs = {field: f"${index}" for index, field in enumerate(fields, 1)}
    replacement = re.sub(
        _FORMAT_FIELD_PATTERN,
        lambda match: group_refs.get(match[0], "00"),
        "yyyy-MM-dd HH:mm:ss",
    )
    return F.regexp_replace(column, rf"\A *{pattern} *\z", replacement)


def start_of_day(day: dt.date) -> Column:
    """Return midnight on the given date as a TIMESTAMP_NTZ literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def truncate_to_date(timestamp_column: str) -> Column:
    """Truncate a timestamp column to its date."""
    return F.col(timestamp_column).cast("date")


def truncate_to_month(timestamp_column: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return F.trunc(truncate_to_date(timestamp_column), "month")


def truncate_to_hour(timestamp_column: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return truncate_to_date(timestamp_column).cast(
        "timestamp_ntz"
    ) + F.make_dt_interval(hours=F.hour(timestamp_column))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def epoch_seconds(timestamp_column: str) -> Column:
    """Convert a timestamp column to whole seconds since 1970-01-01 00:00:00."""
    return (F.col(timestamp_column) - start_of_day(dt.date(1970, 1, 1))).cast("bigint")


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from column `start` to column `end`."""
    return ((F.col(end) - F.col(start)).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds from column `start` to column `end`."""
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from column `start` to column `end`."""
    return micros_between(start, end) / MICROS_PER_HOUR
