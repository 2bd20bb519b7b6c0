"""DuckDB reference queries for the customer reports."""

from starloom.sources.exports_sql import WITH_EXPORTS

CUSTOMER_DRILL_ACROSS = f"""{WITH_EXPORTS}
SELECT customer_key, customer_id,
    (SELECT count(*) FROM last_order o WHERE o.customer_id = c.customer_id) AS order_count,
    (SELECT coalesce(sum(total_amount), 0) FROM last_order o WHERE o.customer_id = c.customer_id) AS revenue,
    (SELECT max(order_date) FROM last_order o WHERE o.customer_id = c.customer_id) AS last_order_at,
    (SELECT coalesce(sum(quantity), 0)::BIGINT FROM last_item JOIN last_order o USING (order_id)
        WHERE o.customer_id = c.customer_id) AS units,
    (SELECT coalesce(sum(amount), 0) FROM last_payment JOIN last_order o USING (order_id)
        WHERE o.customer_id = c.customer_id AND status = 'PAID') AS paid_amount,
    (SELECT count(*) FROM last_shipment JOIN last_order o USING (order_id)
        WHERE o.customer_id = c.customer_id) AS shipment_count,
    (SELECT count(*) FROM last_session s WHERE s.customer_id = c.customer_id) AS session_count,
    (SELECT avg(score) FROM last_response r
        WHERE r.customer_id = c.customer_id AND score BETWEEN 0 AND 10) AS mean_score
FROM customer_keys c"""

CUSTOMER_RFM_SCORES = f"""{WITH_EXPORTS},
buyers AS (
    SELECT customer_id, (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INTEGER AS recency_days,
        count(*) AS frequency, coalesce(sum(round(total_amount * 100)::BIGINT), 0)::BIGINT AS monetary_cents
    FROM last_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers"""

COHORT_RETENTION = f"""{WITH_EXPORTS},
orders AS (
    SELECT customer_id, order_date,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM last_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention
FROM orders JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3"""

MONTHLY_CUSTOMER_LIFECYCLE = f"""{WITH_EXPORTS},
orders AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date)::DATE AS order_month
    FROM last_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), placed AS (
    SELECT *, (
        SELECT max(e.order_month) FROM orders e WHERE e.customer_id = o.customer_id AND e.order_month < o.order_month
    ) AS previous
    FROM orders o
)
SELECT order_month,
    CASE WHEN previous IS NULL THEN 'new' WHEN previous + INTERVAL 3 MONTHS >= order_month THEN 'retained'
        ELSE 'won back' END AS standing,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_amount), 0) AS revenue
FROM placed GROUP BY 1, 2"""

MONTHLY_NPS_BY_CHANNEL = f"""{WITH_EXPORTS}
SELECT date_trunc('month', responded_at)::DATE AS response_month, channel_id, code AS channel_code,
    count(*) AS responses, count(*) FILTER (score >= 9) AS promoters,
    count(*) FILTER (score BETWEEN 7 AND 8) AS passives, count(*) FILTER (score <= 6) AS detractors,
    avg(CASE WHEN score >= 9 THEN 100 WHEN score <= 6 THEN -100 ELSE 0 END) AS nps
FROM last_response LEFT JOIN first_channel USING (channel_id)
WHERE responded_at IS NOT NULL AND score BETWEEN 0 AND 10 GROUP BY ALL"""
