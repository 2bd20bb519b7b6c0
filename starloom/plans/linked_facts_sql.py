"""DuckDB reference queries defining the expected contents of the linked facts."""

from starloom.plans.preparation_sql import ORDER_STAMPS
from starloom.plans.warehouse_sql import WITH_WAREHOUSE

FACT_ITEMS_WITH_DATE_AND_ADDRESS = f"""{WITH_WAREHOUSE}
SELECT i.src_pos, order_key, date_key, b.address_key AS billing_address_key, s.address_key AS shipping_address_key,
    quantity, unit_price
FROM raw_sales_order_item i
LEFT JOIN order_keys USING (order_id)
LEFT JOIN last_order o USING (order_id)
LEFT JOIN ({ORDER_STAMPS}) stamps ON stamps.src_pos = o.src_pos
LEFT JOIN dim_date ON dim_date.date = created_ts::DATE
LEFT JOIN address_keys b ON b.address_id = o.billing_address_id
LEFT JOIN address_keys s ON s.address_id = o.shipping_address_id"""
