"""DuckDB reference query for payment allocation."""

from starloom.sources.exports_sql import WITH_EXPORTS


def _to_cents_sql(amount: str) -> str:
    return f"round({amount}::VARCHAR::DECIMAL(38, 18) * 100)::HUGEINT"


ALLOCATE_PAYMENTS_TO_ITEMS = f"""{WITH_EXPORTS},
paid AS (
    SELECT order_id, sum({_to_cents_sql("amount")}) AS takings FROM last_payment
    WHERE status = 'PAID' AND order_id IS NOT NULL GROUP BY order_id HAVING takings != 0
), lines AS (
    SELECT order_id, order_item_id, product_id, quantity * {_to_cents_sql("unit_price")} AS weight
    FROM last_item WHERE quantity > 0 AND weight > 0
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
        abs(takings) * weight // whole AS rounded, abs(takings) * weight % whole AS remainder
    FROM paid LEFT JOIN lines USING (order_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, order_item_id)
        <= abs(takings) - sum(rounded) OVER (PARTITION BY order_id) AS extra
    FROM shares
)
SELECT order_id, order_item_id, product_id,
    coalesce(sign(takings) * (rounded + extra::INT), takings)::BIGINT AS allocated_cents
FROM ranked"""
