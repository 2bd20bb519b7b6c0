"""DuckDB reference queries defining the expected output of the web reports."""

from starloom.sources.exports_sql import WITH_EXPORTS

DAILY_ACTIVE_CUSTOMERS = """
WITH visits AS (
    SELECT DISTINCT customer_id, started_at::DATE AS day FROM raw_web_session
    WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
), calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_day FROM visits)
SELECT activity_day, count(DISTINCT customer_id) FILTER (day = activity_day) AS active_1d,
    count(DISTINCT customer_id) FILTER (day > activity_day - 7) AS active_7d, count(DISTINCT customer_id) AS active_30d
FROM calendar LEFT JOIN visits ON day BETWEEN activity_day - 29 AND activity_day GROUP BY activity_day"""

LAST_TOUCH_ATTRIBUTION = f"""{WITH_EXPORTS}
SELECT order_id, total_amount, session_id, source, (epoch_us(order_date) - epoch_us(started_at)) / 3.6e9 AS hours_before
FROM last_order o LEFT JOIN last_session s
    ON s.customer_id = o.customer_id AND started_at BETWEEN order_date - INTERVAL 168 HOURS AND order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY started_at DESC, s.src_pos DESC) = 1"""

SESSION_CONVERSION_BY_SOURCE = f"""{WITH_EXPORTS},
sessions AS (
    SELECT coalesce(nullif(lower(trim(source, ' ')), ''), 'unknown') AS source,
        coalesce(nullif(lower(trim(device, ' ')), ''), 'unknown') AS device,
        customer_id IS NOT NULL AND started_at IS NOT NULL AS identified,
        EXISTS (
            SELECT 1 FROM last_order o
            WHERE o.customer_id = s.customer_id AND order_date BETWEEN started_at AND started_at + INTERVAL 24 HOURS
        ) AS converted,
        (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
    FROM last_session s
)
SELECT source, device, count(*) AS session_count, count(*) FILTER (identified) AS identified_count,
    count(*) FILTER (converted) AS converted_count, avg(converted::INTEGER) FILTER (identified) AS conversion_rate,
    avg(seconds) FILTER (seconds >= 0) AS mean_seconds
FROM sessions GROUP BY source, device"""
