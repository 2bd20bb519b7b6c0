"""DuckDB reference query for quarantined order items."""

QUARANTINE_ORDER_ITEMS = """
SELECT * FROM (
    SELECT *, concat_ws(',',
        CASE WHEN order_item_id IS NULL THEN 'null_id' END,
        CASE WHEN order_item_id IS NOT NULL AND src_pos > min(src_pos) OVER (PARTITION BY order_item_id)
            THEN 'repeated_id' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM raw_sales_order o WHERE o.order_id = i.order_id) THEN 'no_order' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM raw_product p WHERE p.product_id = i.product_id) THEN 'no_product' END,
        CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 'null_measure' END
    ) AS reasons
    FROM raw_sales_order_item i
) WHERE reasons != ''"""
