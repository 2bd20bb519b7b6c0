"""DuckDB reference queries defining the expected contents of the dimensions and facts."""

from starloom.plans.preparation_sql import ORDER_STAMPS
from starloom.plans.staging_sql import WITH_STAGING
from starloom.sources.exports_sql import surrogate_keys_sql

WITH_WAREHOUSE = rf"""{WITH_STAGING},
any_category AS (
    SELECT * FROM raw_product_category QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY src_pos) = 1
),
located_address AS (
    SELECT a.* EXCLUDE (src_pos), p.name AS province_name, p.code AS province_code
    FROM first_address a LEFT JOIN first_province p ON a.province_id = p.province_id
),
dim_customer AS (
    SELECT customer_key, customer_id AS customer_natural_key, full_name, email, phone, status, created_at, updated_at
    FROM first_customer JOIN customer_keys USING (customer_id)
),
dim_product AS (
    SELECT product_key, product_id AS product_natural_key, p.name AS product_name,
        c.name AS category_name, up.name AS parent_category_name
    FROM first_product p JOIN product_keys USING (product_id)
    LEFT JOIN any_category c ON p.category_id IS NOT DISTINCT FROM c.category_id
    LEFT JOIN any_category up ON c.src_pos IS NOT NULL AND c.parent_id IS NOT DISTINCT FROM up.category_id
),
dim_channel AS (
    SELECT channel_key, channel_id AS channel_natural_key, code, name
    FROM first_channel JOIN channel_keys USING (channel_id)
),
dim_store AS (
    SELECT store_key, store_id AS store_natural_key, s.name, s.address_id, COLUMNS(a.*) AS "addr_\0"
    FROM first_store s JOIN store_keys USING (store_id)
    LEFT JOIN located_address a ON s.address_id = a.address_id
),
dim_address AS (
    SELECT address_key, address_id AS address_natural_key,
        line1, line2, city, province_id, province_name, postal_code, country_code
    FROM located_address JOIN address_keys USING (address_id)
),
dim_date AS (
    SELECT row_number() OVER (ORDER BY date) AS date_key, date
    FROM (SELECT DISTINCT created_ts::DATE AS date FROM ({ORDER_STAMPS}) WHERE created_ts IS NOT NULL)
),
fact_sales_order AS (
    SELECT order_key, customer_key, channel_key, store_key, total_amount, created_at, order_date
    FROM stg_sales_order
    LEFT JOIN order_keys USING (order_id)
    LEFT JOIN customer_keys USING (customer_id)
    LEFT JOIN channel_keys USING (channel_id)
    LEFT JOIN store_keys USING (store_id)
),
fact_payments AS (
    SELECT payment_key, customer_key, channel_key, store_key,
        amount, created_at, method, status, paid_at, transaction_ref
    FROM stg_payment
    LEFT JOIN ({surrogate_keys_sql("raw_payment", "payment_id", "payment_key")}) USING (payment_id)
    LEFT JOIN order_bridge USING (order_id)
),
fact_sales_order_item AS (
    SELECT order_item_key, customer_key, channel_key, store_key, product_key, quantity, unit_price
    FROM stg_sales_order_item
    LEFT JOIN ({surrogate_keys_sql("raw_sales_order_item", "order_item_id", "order_item_key")}) USING (order_item_id)
    LEFT JOIN order_bridge USING (order_id)
    LEFT JOIN product_keys USING (product_id)
),
fact_shipments AS (
    SELECT shipment_key, customer_key, channel_key, store_key, shipped_at, delivered_at
    FROM stg_shipment
    LEFT JOIN ({surrogate_keys_sql("raw_shipment", "shipment_id", "shipment_key")}) USING (shipment_id)
    LEFT JOIN order_bridge USING (order_id)
),
fact_web_sessions AS (
    SELECT session_key, customer_key, started_at, ended_at, source, device
    FROM stg_web_session
    LEFT JOIN ({surrogate_keys_sql("raw_web_session", "session_id", "session_key")}) USING (session_id)
    LEFT JOIN customer_keys USING (customer_id)
),
fact_nps AS (
    SELECT nps_key, customer_key, channel_key, score, responded_at
    FROM stg_nps_response
    LEFT JOIN ({surrogate_keys_sql("raw_nps_response", "nps_id", "nps_key")}) USING (nps_id)
    LEFT JOIN customer_keys USING (customer_id)
    LEFT JOIN channel_keys USING (channel_id)
)"""

DIM_CUSTOMER = f"{WITH_WAREHOUSE} SELECT * FROM dim_customer"
DIM_PRODUCT = f"{WITH_WAREHOUSE} SELECT * FROM dim_product"
DIM_CHANNEL = f"{WITH_WAREHOUSE} SELECT * FROM dim_channel"
DIM_STORE = f"{WITH_WAREHOUSE} SELECT * FROM dim_store"
DIM_ADDRESS = f"{WITH_WAREHOUSE} SELECT * FROM dim_address"
DIM_DATE = f"{WITH_WAREHOUSE} SELECT * FROM dim_date"
FACT_SALES_ORDER = f"{WITH_WAREHOUSE} SELECT * FROM fact_sales_order"
FACT_PAYMENTS = f"{WITH_WAREHOUSE} SELECT * FROM fact_payments"
FACT_SALES_ORDER_ITEM = f"{WITH_WAREHOUSE} SELECT * FROM fact_sales_order_item"
FACT_SHIPMENTS = f"{WITH_WAREHOUSE} SELECT * FROM fact_shipments"
FACT_WEB_SESSIONS = f"{WITH_WAREHOUSE} SELECT * FROM fact_web_sessions"
FACT_NPS = f"{WITH_WAREHOUSE} SELECT * FROM fact_nps"
ORDER_KEY_BRIDGE = f"{WITH_WAREHOUSE} SELECT * FROM order_bridge"
