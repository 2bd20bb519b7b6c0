"""DuckDB reference queries defining the expected output of the product reports."""

from starloom.plans.warehouse_sql import WITH_WAREHOUSE
from starloom.sources.exports_sql import WITH_EXPORTS

MONTHLY_TOP_PRODUCTS = f"""{WITH_EXPORTS},
sales AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, sum(quantity)::BIGINT AS units,
        sum(quantity * round(unit_price * 100)::BIGINT)::BIGINT AS revenue_cents
    FROM last_item JOIN last_order USING (order_id)
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_month,
    (row_number() OVER (PARTITION BY order_month ORDER BY revenue_cents DESC, product_id))::INTEGER AS sales_rank,
    product_id, name AS product_name, units, revenue_cents
FROM sales LEFT JOIN first_product USING (product_id) QUALIFY sales_rank <= 10"""

CATEGORY_REVENUE_ROLLUP = f"""{WITH_WAREHOUSE}
SELECT (grouping(parent_category_name) + grouping(category_name))::INTEGER AS total_level,
    parent_category_name, category_name, count(*) AS item_count,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * unit_price), 0) AS revenue
FROM last_item LEFT JOIN dim_product ON product_id = product_natural_key
GROUP BY ROLLUP (parent_category_name, category_name)"""

_WITH_PATHS = f"""{WITH_EXPORTS},
paths AS (
    SELECT category_id, category_id AS ancestor_id, 0 AS distance, name, parent_id, [category_id] AS visited
    FROM first_category
    UNION ALL
    SELECT p.category_id, up.category_id, distance + 1, up.name, up.parent_id, list_append(visited, up.category_id)
    FROM paths p JOIN first_category up ON up.category_id = p.parent_id
    WHERE NOT list_contains(visited, up.category_id)
)"""

CATEGORY_ANCESTORS = f"""{_WITH_PATHS}
SELECT category_id, ancestor_id, distance, name AS ancestor_name, parent_id IS NULL AS is_root FROM paths"""

CATEGORY_SUBTREE_SALES = f"""{_WITH_PATHS},
sold AS (SELECT category_id, quantity, unit_price FROM last_item JOIN first_product USING (product_id))
SELECT ancestor_id AS category_id, count(DISTINCT p.category_id) AS subtree_size,
    coalesce(sum(quantity) FILTER (distance = 0), 0)::BIGINT AS own_units,
    coalesce(sum(quantity), 0)::BIGINT AS subtree_units, coalesce(sum(quantity * unit_price), 0) AS subtree_revenue
FROM paths p LEFT JOIN sold s ON s.category_id = p.category_id GROUP BY ancestor_id"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM raw_sales_order_item)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3"""
