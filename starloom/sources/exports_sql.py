"""DuckDB common table expressions over the `raw_*` exports, shared by the `*_sql` modules.

Those modules provide a reference SQL implementation of each query. The tests run both and compare results.
"""


def _deduplicate_sql(table: str, id_column: str, direction: str) -> str:
    return f"""SELECT * FROM {table} WHERE {id_column} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY src_pos {direction}) = 1"""


def surrogate_keys_sql(table: str, id_column: str, key_column: str) -> str:
    """Return SQL that assigns surrogate keys to a table's distinct non-null ids in order of first appearance."""
    return f"""SELECT {id_column}, row_number() OVER (ORDER BY min(src_pos)) AS {key_column}
    FROM {table} WHERE {id_column} IS NOT NULL GROUP BY {id_column}"""


WITH_EXPORTS = f"""
WITH RECURSIVE
raw_channel AS (SELECT src_pos, code_id AS channel_id, code, name FROM raw_code_list WHERE list_name = 'channel'),
raw_province AS (SELECT src_pos, code_id AS province_id, name, code FROM raw_code_list WHERE list_name = 'province'),
first_channel AS ({_deduplicate_sql("raw_channel", "channel_id", "ASC")}),
first_province AS ({_deduplicate_sql("raw_province", "province_id", "ASC")}),
first_category AS ({_deduplicate_sql("raw_product_category", "category_id", "ASC")}),
first_customer AS ({_deduplicate_sql("raw_customer", "customer_id", "ASC")}),
first_address AS ({_deduplicate_sql("raw_address", "address_id", "ASC")}),
first_store AS ({_deduplicate_sql("raw_store", "store_id", "ASC")}),
first_product AS ({_deduplicate_sql("raw_product", "product_id", "ASC")}),
last_order AS ({_deduplicate_sql("raw_sales_order", "order_id", "DESC")}),
last_item AS ({_deduplicate_sql("raw_sales_order_item", "order_item_id", "DESC")}),
last_payment AS ({_deduplicate_sql("raw_payment", "payment_id", "DESC")}),
last_shipment AS ({_deduplicate_sql("raw_shipment", "shipment_id", "DESC")}),
last_session AS ({_deduplicate_sql("raw_web_session", "session_id", "DESC")}),
last_response AS ({_deduplicate_sql("raw_nps_response", "nps_id", "DESC")}),
channel_keys AS ({surrogate_keys_sql("raw_channel", "channel_id", "channel_key")}),
customer_keys AS ({surrogate_keys_sql("raw_customer", "customer_id", "customer_key")}),
address_keys AS ({surrogate_keys_sql("raw_address", "address_id", "address_key")}),
store_keys AS ({surrogate_keys_sql("raw_store", "store_id", "store_key")}),
product_keys AS ({surrogate_keys_sql("raw_product", "product_id", "product_key")}),
order_keys AS ({surrogate_keys_sql("raw_sales_order", "order_id", "order_key")}),
order_bridge AS (
    SELECT order_id, customer_key, channel_key, store_key
    FROM last_order
    LEFT JOIN customer_keys USING (customer_id)
    LEFT JOIN channel_keys USING (channel_id)
    LEFT JOIN store_keys USING (store_id)
)"""
