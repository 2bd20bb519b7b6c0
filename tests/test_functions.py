"""Tests for timestamp and numeric column expressions."""

import datetime as dt

from starloom.functions import numbers, times
from tests.support import at, rows_of, table


def evaluate_expression(spark, dtype, expression, values):
    """Evaluate the expression over a column named `value` and return the results in input order."""
    df = table(spark, f"place int, value {dtype}", *enumerate(values))
    return [result for _, result in rows_of(df.select("place", expression))]


def test_parse_timestamp_preserves_wall_clock_time(spark):
    expected = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-03-05T23:59:59.25-03:00": at("2024-03-05 23:59:59.250"),
        "2024-03-05T00:00:00Z": at("2024-03-05"),
        "  2024-02-29 ": at("2024-02-29"),
        "0001-01-01": at("0001-01-01"),
    }
    assert evaluate_expression(
        spark, "string", times.parse_timestamp("value"), expected
    ) == list(expected.values())


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    # Synthetic, deliberately malformed timestamps.
    timestamps = [
        None,
        "",
        "2024",
        "2024-3-5",
        "2023-02-29",
        "0000-01-01",
        "2024-03-05Z",
        "2024-03-05\n",
        "05/03/2024",
    ]
    timestamps += [
        "2024-03-05 10:00",
        "2024-03-05 24:00:00",
        "2024-03-05 10:00:60",
        "2024-03-05 10:00:00.1234567",
    ]
    assert evaluate_expression(
        spark, "string", times.parse_timestamp("value"), timestamps
    ) == [None] * len(timestamps)


def test_parse_timestamp_accepts_additional_formats(spark):
    parsed_col = times.parse_timestamp("value", "dd/MM/yyyy HH:mm")
    timestamps = ["10/03/2024 02:30", "2024-03-05", "31/02/2024 10:00", None]
    assert evaluate_expression(spark, "string", parsed_col, timestamps) == [
        at("2024-03-10 02:30"),
        at("2024-03-05"),
        None,
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    df = table(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        (at("2024-03-10 02:30"), at("2024-03-10 04:00:00.5")),
    )
    result_df = df.select(
        times.truncate_to_hour("start"),
        times.seconds_between("start", "end"),
        times.truncate_to_month("end"),
    )
    assert rows_of(result_df) == [(at("2024-03-10 02:00"), 5400.5, dt.date(2024, 3, 1))]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts = [0.125, -0.125, 1.005, 19.99, 0.004, 12345678.91, None]
    assert evaluate_expression(spark, "double", numbers.to_cents("value"), amounts) == [
        13,
        -13,
        101,
        1999,
        0,
        1234567891,
        None,
    ]
