"""Individual load steps, each applied in isolation to the most relevant exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.times import parse_timestamp
from starloom.operators.columns import POSITION_COLUMN
from starloom.operators.dedupe import keep_first
from starloom.operators.joins import merge
from starloom.operators.keys import get_first_positions, with_row_number
from starloom.sources.exports import Exports


def surrogate_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Assign surrogate keys 1..N to the customer ids in web sessions, ordered by their first session's position."""
    first_positions_df = get_first_positions(
        Exports(spark, folder)["web_session"], "customer_id"
    )
    return with_row_number(first_positions_df, "surrogate_key").withColumnRenamed(
        POSITION_COLUMN, "first_pos"
    )


def keep_first_row_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate web sessions, keeping the entire first row for each session id."""
    return keep_first(Exports(spark, folder)["web_session"], "session_id")


def join_with_name_suffixes(spark: SparkSession, folder: str) -> DataFrame:
    """Left join payments to orders, suffixing overlapping column names with `_x` and `_y`."""
    exports = Exports(spark, folder)
    return merge(exports["payment"], exports["sales_order"], "order_id")


def parse_order_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each order row's free-text `created_at` into a timestamp and a date, flagging missing or invalid values."""
    orders_df = Exports(spark, folder)["sales_order"].withColumn(
        "created_ts", parse_timestamp("created_at")
    )
    return orders_df.selectExpr(
        POSITION_COLUMN,
        "IF(created_at IS NULL, 'missing', IF(created_ts IS NULL, 'unreadable', 'ok')) AS outcome",
        "created_ts",
        "CAST(CAST(created_ts AS DATE) AS STRING) AS created_day",
    )
