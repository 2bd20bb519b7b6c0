"""DuckDB reference query for the column profile."""

from starloom.sources.exports import COLUMN_TYPES, TEXT

PROFILE_RAW_COLUMNS = " UNION ALL ".join(
    f"""
SELECT 'raw_{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
    count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM raw_{table} GROUP BY {column})) AS top_count,
    {f"max(length({column}))" if dtype == TEXT else "NULL"}::INTEGER AS max_length
FROM raw_{table}"""
    for table in (
        "sales_order",
        "sales_order_item",
        "payment",
        "shipment",
        "web_session",
        "nps_response",
    )
    for column, dtype in COLUMN_TYPES[table].items()
)
