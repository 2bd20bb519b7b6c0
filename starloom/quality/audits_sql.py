"""DuckDB reference queries for the audits."""

from starloom.plans.staging_sql import WITH_STAGING
from starloom.sources.exports import NATURAL_IDS
from starloom.sources.exports_sql import WITH_EXPORTS

AUDIT_NATURAL_KEYS = WITH_EXPORTS + " UNION ALL ".join(f"""
SELECT '{table}' AS table_name,
    (SELECT count(*) FROM raw_{table}) AS row_count,
    (SELECT count(*) FROM raw_{table} WHERE {id_column} IS NULL) AS null_ids,
    count(*) AS distinct_ids,
    count(*) FILTER (copies > 1) AS repeated_ids,
    count(*) FILTER (variants > 1) AS conflicting_ids,
    coalesce(max(copies), 0)::BIGINT AS max_rows_per_id
FROM (
    SELECT sum(copies) AS copies, count(*) AS variants
    FROM (SELECT * EXCLUDE (src_pos), count(*) AS copies FROM raw_{table} WHERE {id_column} IS NOT NULL GROUP BY ALL)
    GROUP BY {id_column}
)""" for table, id_column in NATURAL_IDS.items())

_FOREIGN_KEYS = (
    ("address", "province_id", "province"),
    ("store", "address_id", "address"),
    ("product_category", "parent_id", "product_category"),
    ("product", "category_id", "product_category"),
    ("sales_order", "customer_id", "customer"),
    ("sales_order", "channel_id", "channel"),
    ("sales_order", "store_id", "store"),
    ("sales_order", "billing_address_id", "address"),
    ("sales_order", "shipping_address_id", "address"),
    ("sales_order_item", "order_id", "sales_order"),
    ("sales_order_item", "product_id", "product"),
    ("payment", "order_id", "sales_order"),
    ("shipment", "order_id", "sales_order"),
    ("web_session", "customer_id", "customer"),
    ("nps_response", "customer_id", "customer"),
    ("nps_response", "channel_id", "channel"),
)

AUDIT_REFERENCES = WITH_EXPORTS + " UNION ALL ".join(
    f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, count(*) AS row_count,
    count(*) FILTER ({column} IS NULL) AS null_rows,
    count({column}) FILTER (matches IS NULL) AS unknown_rows,
    count(DISTINCT {column}) FILTER (matches IS NULL) AS unknown_ids,
    count(*) FILTER (matches > 1) AS ambiguous_rows
FROM raw_{child}
LEFT JOIN (SELECT {NATURAL_IDS[parent]} AS id, count(*) AS matches FROM raw_{parent} GROUP BY 1) ON {column} = id"""
    for child, column, parent in _FOREIGN_KEYS
)

AUDIT_JOIN_FANOUT = f"""{WITH_STAGING},
factors AS (
    SELECT src_pos, order_id, total_amount,
        greatest(1, (SELECT count(*) FROM stg_channel p WHERE p.channel_id = o.channel_id)) AS channel_factor,
        greatest(1, (SELECT count(*) FROM stg_customer p WHERE p.customer_id = o.customer_id)) AS customer_factor,
        greatest(1, (SELECT count(*) FROM stg_store p WHERE p.store_id = o.store_id)) AS store_factor,
        greatest(1, (SELECT count(*) FROM stg_address p WHERE p.address_id = o.billing_address_id)) AS billing_factor,
        greatest(1, (SELECT count(*) FROM stg_address p WHERE p.address_id = o.shipping_address_id)) AS shipping_factor
    FROM raw_sales_order o
)
SELECT * EXCLUDE (total_amount),
    channel_factor * customer_factor * store_factor * billing_factor * shipping_factor AS staged_rows,
    total_amount * (staged_rows - 1) AS excess_amount
FROM factors WHERE staged_rows > 1"""

AUDIT_ORDER_CONFLICTS = WITH_EXPORTS + " UNION ALL ".join(
    f"""
SELECT o.src_pos, order_id, '{column}' AS column_name,
    o.{column} AS own_id, l.{column} AS inherited_id, l.src_pos AS inherited_pos
FROM raw_sales_order o JOIN last_order l USING (order_id) WHERE o.{column} IS DISTINCT FROM l.{column}"""
    for column in ("customer_id", "channel_id", "store_id")
)
