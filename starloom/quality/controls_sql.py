"""DuckDB reference query for the key coverage audit."""

from starloom.plans.warehouse_sql import WITH_WAREHOUSE

_DIMENSIONS_OF_FACT = {
    "fact_sales_order": ("customer", "channel", "store"),
    "fact_payments": ("customer", "channel", "store"),
    "fact_sales_order_item": ("customer", "channel", "store", "product"),
    "fact_shipments": ("customer", "channel", "store"),
    "fact_web_sessions": ("customer",),
    "fact_nps": ("customer", "channel"),
}

AUDIT_KEY_COVERAGE = WITH_WAREHOUSE + " UNION ALL ".join(
    f"""
SELECT '{fact}' AS fact_name, '{dimension}_key' AS key_column, count(*) AS row_count,
    count(*) - count({dimension}_key) AS unkeyed_rows,
    count({dimension}_key) FILTER ({dimension}_key NOT IN (SELECT {dimension}_key FROM dim_{dimension})) AS orphan_rows,
    count(DISTINCT {dimension}_key) AS keys_used
FROM {fact}"""
    for fact, dimensions in _DIMENSIONS_OF_FACT.items()
    for dimension in dimensions
)
