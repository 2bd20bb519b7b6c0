"""DuckDB reference query for customer identity groups."""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(email, ' ')) AS contact FROM raw_customer WHERE contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM raw_customer WHERE length(contact) >= 7
), personal AS (SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 10),
reach AS (
    SELECT DISTINCT customer_id, customer_id AS other FROM raw_customer
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reach r JOIN personal a ON a.customer_id = r.other JOIN personal b ON b.contact = a.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id"""
