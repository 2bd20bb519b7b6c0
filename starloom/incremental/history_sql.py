"""DuckDB reference SQL defining the expected results of the history queries."""

from starloom.sources.exports_sql import WITH_EXPORTS, surrogate_keys_sql

DIM_CUSTOMER_HISTORY = """
WITH states AS (
    SELECT *, [full_name, email, phone, status] AS state FROM raw_customer WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY src_pos DESC) = 1
), openings AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, (row_number() OVER life)::INTEGER AS version_no, full_name, email, phone, status,
    updated_at AS valid_from, lead(updated_at) OVER life AS valid_to, lead(updated_at) OVER life IS NULL AS is_current
FROM openings WINDOW life AS (PARTITION BY customer_id ORDER BY updated_at)"""

ORDERS_WITH_CUSTOMER_VERSION = f"""{WITH_EXPORTS}
SELECT order_id, o.customer_id, order_date, total_amount, version_no, status AS customer_status
FROM last_order o LEFT JOIN ({DIM_CUSTOMER_HISTORY}) v
    ON v.customer_id = o.customer_id AND order_date >= valid_from AND (is_current OR order_date < valid_to)"""

KEY_REMAP_BETWEEN_BUILDS = f"""{WITH_EXPORTS},
earlier_orders AS (SELECT * FROM raw_sales_order WHERE order_date < TIMESTAMP '2024-01-01')
SELECT order_id, old_key, order_key AS new_key,
    CASE WHEN old_key IS NULL THEN 'added' WHEN old_key = order_key THEN 'same' ELSE 'moved' END AS key_change
FROM order_keys LEFT JOIN ({surrogate_keys_sql("earlier_orders", "order_id", "old_key")}) USING (order_id)"""
