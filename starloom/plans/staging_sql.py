"""DuckDB reference queries defining the expected contents of the staging tables."""

from starloom.sources.exports_sql import WITH_EXPORTS

WITH_STAGING = rf"""{WITH_EXPORTS},
stg_channel AS (SELECT * EXCLUDE (src_pos) FROM raw_channel),
stg_province AS (SELECT * EXCLUDE (src_pos) FROM raw_province),
stg_customer AS (SELECT * EXCLUDE (src_pos) FROM raw_customer),
stg_address AS (
    SELECT a.* EXCLUDE (src_pos), p.name AS province_name, p.code AS province_code
    FROM raw_address a LEFT JOIN raw_province p ON a.province_id IS NOT DISTINCT FROM p.province_id
),
stg_store AS (
    SELECT s.* EXCLUDE (src_pos), COLUMNS(a.*) AS "addr_\0"
    FROM raw_store s LEFT JOIN stg_address a ON s.address_id IS NOT DISTINCT FROM a.address_id
),
stg_product_category AS (
    SELECT c.* EXCLUDE (src_pos),
        p.category_id AS parent_category_id, p.name AS parent_name, p.parent_id AS parent_parent_id
    FROM raw_product_category c LEFT JOIN raw_product_category p ON c.parent_id IS NOT DISTINCT FROM p.category_id
),
stg_product AS (
    SELECT p.* EXCLUDE (src_pos), c.name AS category_name, c.parent_name AS parent_category_name
    FROM raw_product p LEFT JOIN stg_product_category c ON p.category_id IS NOT DISTINCT FROM c.category_id
),
stg_sales_order AS (
    SELECT o.* EXCLUDE (src_pos),
        COLUMNS(ch.*) AS "channel_\0", COLUMNS(cu.*) AS "cust_\0", COLUMNS(st.*) AS "store_\0",
        b.city AS billing_city, b.province_id AS billing_province_id, b.province_name AS billing_province_name,
        s.city AS shipping_city, s.province_id AS shipping_province_id, s.province_name AS shipping_province_name
    FROM raw_sales_order o
    LEFT JOIN stg_channel ch ON o.channel_id IS NOT DISTINCT FROM ch.channel_id
    LEFT JOIN stg_customer cu ON o.customer_id IS NOT DISTINCT FROM cu.customer_id
    LEFT JOIN stg_store st ON o.store_id IS NOT DISTINCT FROM st.store_id
    LEFT JOIN stg_address b ON o.billing_address_id IS NOT DISTINCT FROM b.address_id
    LEFT JOIN stg_address s ON o.shipping_address_id IS NOT DISTINCT FROM s.address_id
),
stg_sales_order_item AS (
    SELECT i.* EXCLUDE (src_pos), COLUMNS(p.*) AS "prod_\0", COLUMNS(o.*) AS "ord_\0"
    FROM raw_sales_order_item i
    LEFT JOIN stg_product p ON i.product_id IS NOT DISTINCT FROM p.product_id
    LEFT JOIN stg_sales_order o ON i.order_id IS NOT DISTINCT FROM o.order_id
),
stg_payment AS (
    SELECT p.* EXCLUDE (src_pos), COLUMNS(o.*) AS "ord_\0"
    FROM raw_payment p LEFT JOIN stg_sales_order o ON p.order_id IS NOT DISTINCT FROM o.order_id
),
stg_shipment AS (
    SELECT s.* EXCLUDE (src_pos), COLUMNS(o.*) AS "ord_\0"
    FROM raw_shipment s LEFT JOIN stg_sales_order o ON s.order_id IS NOT DISTINCT FROM o.order_id
),
stg_web_session AS (
    SELECT w.* EXCLUDE (src_pos), COLUMNS(cu.*) AS "cust_\0"
    FROM raw_web_session w LEFT JOIN stg_customer cu ON w.customer_id IS NOT DISTINCT FROM cu.customer_id
),
stg_nps_response AS (
    SELECT n.* EXCLUDE (src_pos), COLUMNS(ch.*) AS "channel_\0", COLUMNS(cu.*) AS "cust_\0"
    FROM raw_nps_response n
    LEFT JOIN stg_channel ch ON n.channel_id IS NOT DISTINCT FROM ch.channel_id
    LEFT JOIN stg_customer cu ON n.customer_id IS NOT DISTINCT FROM cu.customer_id
)"""

STG_CHANNEL = f"{WITH_STAGING} SELECT * FROM stg_channel"
STG_PROVINCE = f"{WITH_STAGING} SELECT * FROM stg_province"
STG_CUSTOMER = f"{WITH_STAGING} SELECT * FROM stg_customer"
STG_ADDRESS = f"{WITH_STAGING} SELECT * FROM stg_address"
STG_STORE = f"{WITH_STAGING} SELECT * FROM stg_store"
STG_PRODUCT_CATEGORY = f"{WITH_STAGING} SELECT * FROM stg_product_category"
STG_PRODUCT = f"{WITH_STAGING} SELECT * FROM stg_product"
STG_SALES_ORDER = f"{WITH_STAGING} SELECT * FROM stg_sales_order"
STG_SALES_ORDER_ITEM = f"{WITH_STAGING} SELECT * FROM stg_sales_order_item"
STG_PAYMENT = f"{WITH_STAGING} SELECT * FROM stg_payment"
STG_SHIPMENT = f"{WITH_STAGING} SELECT * FROM stg_shipment"
STG_WEB_SESSION = f"{WITH_STAGING} SELECT * FROM stg_web_session"
STG_NPS_RESPONSE = f"{WITH_STAGING} SELECT * FROM stg_nps_response"
