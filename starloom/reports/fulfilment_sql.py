"""DuckDB reference queries defining the expected output of the fulfilment reports."""

from starloom.sources.exports_sql import WITH_EXPORTS

ORDER_FULFILMENT_SNAPSHOT = f"""{WITH_EXPORTS},
paid AS (SELECT order_id, min(paid_at) AS first_paid_at FROM last_payment WHERE status = 'PAID' GROUP BY order_id),
milestones AS (
    SELECT order_id, order_date, first_paid_at, count(shipment_id) AS shipment_count,
        min(shipped_at) AS first_shipped_at,
        CASE WHEN bool_and(s.delivered_at IS NOT NULL) THEN max(s.delivered_at) END AS delivered_at
    FROM last_order LEFT JOIN paid USING (order_id) LEFT JOIN last_shipment s USING (order_id) GROUP BY ALL
)
SELECT *,
    CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN shipment_count > 0 THEN 'shipped'
        WHEN first_paid_at IS NOT NULL THEN 'paid' ELSE 'placed' END AS stage,
    (epoch_us(delivered_at) - epoch_us(order_date)) / 3.6e9 AS hours_to_deliver
FROM milestones"""

DAILY_SHIPMENT_BACKLOG = f"""{WITH_EXPORTS},
trips AS (
    SELECT shipped_at::DATE AS sent, delivered_at::DATE AS arrived FROM last_shipment
    WHERE shipped_at IS NOT NULL AND coalesce(delivered_at >= shipped_at, true)
), calendar AS (
    SELECT unnest(generate_series(min(sent), max(coalesce(arrived, sent)), INTERVAL 1 DAY))::DATE AS report_day
    FROM trips
)
SELECT report_day, count(*) FILTER (sent = report_day) AS shipped_count,
    count(*) FILTER (arrived = report_day) AS delivered_count,
    count(*) FILTER (arrived IS NULL OR arrived > report_day) AS in_transit
FROM calendar JOIN trips ON sent <= report_day GROUP BY report_day"""

DELIVERY_TIMES_BY_PROVINCE = f"""{WITH_EXPORTS},
trips AS (
    SELECT province_id,
        CASE WHEN delivered_at >= shipped_at THEN (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3.6e9 END AS hours
    FROM last_shipment LEFT JOIN last_order USING (order_id) LEFT JOIN first_address ON address_id = shipping_address_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY hours NULLS LAST) AS place,
        count(hours) OVER (PARTITION BY province_id) AS timed
    FROM trips
)
SELECT province_id, name AS province_name, count(*) AS shipment_count, count(hours) AS timed_count,
    avg(hours) AS mean_hours,
    min(hours) FILTER (place = (timed + 1) // 2) AS median_hours,
    min(hours) FILTER (place = (9 * timed + 9) // 10) AS p90_hours
FROM ranked LEFT JOIN first_province USING (province_id) GROUP BY ALL"""
