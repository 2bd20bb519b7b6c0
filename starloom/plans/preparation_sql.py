"""DuckDB reference queries defining the expected output of the individual load steps."""

ORDER_STAMPS = r"""
SELECT *, CASE
    WHEN regexp_full_match(
        trim(created_at, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
    ) AND trim(created_at, ' ') NOT LIKE '0000%'
    THEN TRY_CAST(regexp_replace(trim(created_at, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
END AS created_ts
FROM raw_sales_order"""

PARSE_ORDER_STAMPS = f"""
SELECT src_pos,
    CASE WHEN created_at IS NULL THEN 'missing' WHEN created_ts IS NULL THEN 'unreadable' ELSE 'ok' END AS outcome,
    created_ts, created_ts::DATE::VARCHAR AS created_day
FROM ({ORDER_STAMPS})"""

SURROGATE_KEY_MAP = """
SELECT customer_id, min(src_pos) AS first_pos, row_number() OVER (ORDER BY min(src_pos)) AS surrogate_key
FROM raw_web_session WHERE customer_id IS NOT NULL GROUP BY customer_id"""

KEEP_FIRST_ROW_PER_ID = """
SELECT * FROM raw_web_session QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY src_pos) = 1"""

JOIN_WITH_NAME_SUFFIXES = """
SELECT p.* RENAME (src_pos AS src_pos_x, created_at AS created_at_x),
    o.* EXCLUDE (order_id) RENAME (src_pos AS src_pos_y, created_at AS created_at_y)
FROM raw_payment p LEFT JOIN raw_sales_order o ON p.order_id IS NOT DISTINCT FROM o.order_id"""
