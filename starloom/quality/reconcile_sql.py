"""DuckDB reference queries for the reconciliations."""

from starloom.plans.staging_sql import WITH_STAGING
from starloom.sources.exports_sql import WITH_EXPORTS

RECONCILE_RAW_WITH_FACTS = f"""{WITH_STAGING},
fact_rows AS (
    SELECT 'fact_sales_order' AS fact_name, o.src_pos, o.total_amount AS money
    FROM raw_sales_order o
    LEFT JOIN stg_channel ch ON o.channel_id = ch.channel_id
    LEFT JOIN stg_customer cu ON o.customer_id = cu.customer_id
    LEFT JOIN stg_store st ON o.store_id = st.store_id
    LEFT JOIN stg_address b ON o.billing_address_id = b.address_id
    LEFT JOIN stg_address s ON o.shipping_address_id = s.address_id
    UNION ALL
    SELECT 'fact_payments', p.src_pos, p.amount
    FROM raw_payment p LEFT JOIN stg_sales_order o ON p.order_id IS NOT DISTINCT FROM o.order_id
    UNION ALL
    SELECT 'fact_sales_order_item', i.src_pos, i.quantity * i.unit_price
    FROM raw_sales_order_item i
    LEFT JOIN stg_product p ON i.product_id = p.product_id
    LEFT JOIN stg_sales_order o ON i.order_id IS NOT DISTINCT FROM o.order_id
)
SELECT fact_name, count(*) AS raw_rows, sum(copies)::BIGINT AS fact_rows,
    count(*) FILTER (copies > 1) AS multiplied_rows,
    coalesce(sum(once), 0) AS raw_amount, coalesce(sum(in_all), 0) AS fact_amount
FROM (
    SELECT fact_name, src_pos, count(*) AS copies, min(money) AS once, sum(money) AS in_all FROM fact_rows GROUP BY ALL
)
GROUP BY fact_name"""

RECONCILE_ORDER_AMOUNTS = f"""{WITH_EXPORTS},
sums AS (
    SELECT order_id, round(total_amount * 100)::BIGINT AS total_cents,
        (SELECT coalesce(sum(quantity * round(unit_price * 100)::BIGINT), 0)::BIGINT
            FROM last_item i WHERE i.order_id = o.order_id) AS item_cents,
        (SELECT coalesce(sum(round(amount * 100)::BIGINT), 0)::BIGINT
            FROM last_payment p WHERE p.order_id = o.order_id AND status = 'PAID') AS paid_cents
    FROM last_order o
)
SELECT *, coalesce(total_cents = item_cents, false) AS items_match,
    coalesce(total_cents = paid_cents, false) AS paid_match
FROM sums WHERE NOT (items_match AND paid_match)"""
