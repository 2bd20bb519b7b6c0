"""DuckDB reference queries defining the expected output of the sales reports."""

from starloom.plans.staging_sql import WITH_STAGING
from starloom.sources.exports_sql import WITH_EXPORTS

STAR_SALES_CUBE = f"""{WITH_STAGING},
facts AS (
    SELECT order_id, total_amount, year(order_date)::INTEGER AS order_year, c.code AS channel_code, s.name AS store_name
    FROM stg_sales_order LEFT JOIN first_channel c USING (channel_id) LEFT JOIN first_store s USING (store_id)
)
SELECT grouping(order_year, channel_code, store_name)::INTEGER AS total_level, order_year, channel_code, store_name,
    count(*) AS fact_rows, count(DISTINCT order_id) AS order_count, coalesce(sum(total_amount), 0) AS amount
FROM facts GROUP BY CUBE (order_year, channel_code, store_name)"""

MONTHLY_SALES_BY_CHANNEL = f"""{WITH_EXPORTS},
months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, channel_id, code AS channel_code,
        count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
        coalesce(sum(total_amount), 0) AS revenue, avg(total_amount) AS avg_ticket
    FROM last_order LEFT JOIN first_channel USING (channel_id) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue
FROM months m LEFT JOIN months p
    ON p.channel_id IS NOT DISTINCT FROM m.channel_id AND p.order_month = m.order_month - INTERVAL 1 MONTH"""

MONTHLY_SALES_BY_PROVINCE = f"""{WITH_EXPORTS},
roles AS (
    SELECT order_date, total_amount, 'billing' AS address_role, billing_address_id AS address_id FROM last_order
    UNION ALL SELECT order_date, total_amount, 'shipping', shipping_address_id FROM last_order
    UNION ALL SELECT order_date, total_amount, 'store', address_id
    FROM last_order LEFT JOIN first_store USING (store_id)
)
SELECT date_trunc('month', order_date)::DATE AS order_month, address_role, province_id, p.name AS province_name,
    count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM roles LEFT JOIN first_address USING (address_id) LEFT JOIN first_province p USING (province_id)
WHERE order_date IS NOT NULL GROUP BY ALL"""

STORE_SALES_TREND = f"""{WITH_EXPORTS},
sold AS (
    SELECT store_id, order_date::DATE AS order_day, order_id, round(total_amount * 100)::BIGINT AS cents
    FROM last_order WHERE store_id IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
    FROM sold GROUP BY store_id
), daily AS (
    SELECT store_id, order_day, count(order_id) AS order_count, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM calendar LEFT JOIN sold USING (store_id, order_day) GROUP BY ALL
)
SELECT d.*,
    sum(e.revenue_cents) FILTER (e.order_day > d.order_day - 7)::BIGINT AS week_cents,
    sum(e.revenue_cents) FILTER (e.order_day >= date_trunc('month', d.order_day))::BIGINT AS month_to_date_cents
FROM daily d JOIN daily e ON e.store_id = d.store_id AND e.order_day BETWEEN d.order_day - 31 AND d.order_day
GROUP BY ALL"""

PAYMENT_METHOD_MIX = f"""{WITH_EXPORTS},
mix AS (
    SELECT channel_id, coalesce(nullif(upper(trim(method, ' ')), ''), 'UNKNOWN') AS method, count(*) AS payment_count,
        count(*) FILTER (status = 'PAID') AS paid_count,
        count(*) FILTER (status = 'FAILED') AS failed_count,
        count(*) FILTER (status = 'REFUNDED') AS refunded_count,
        coalesce(sum(amount) FILTER (status = 'PAID'), 0) AS paid_amount
    FROM last_payment LEFT JOIN last_order USING (order_id) GROUP BY 1, 2
)
SELECT *, paid_count / nullif(sum(paid_count) OVER (PARTITION BY channel_id), 0) AS paid_share FROM mix"""
