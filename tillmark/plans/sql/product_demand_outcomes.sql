WITH sold AS (
    SELECT product_id, order_date::DATE AS day, quantity
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed'
)
SELECT id AS product_id,
       coalesce(sum(quantity) FILTER (day BETWEEN '2024-12-01' AND '2025-02-28'), 0)::BIGINT AS units_sold_90,
       coalesce(sum(quantity) FILTER (day BETWEEN '2025-03-01' AND '2025-04-14'), 0)::BIGINT AS actual_units
FROM shop_products
LEFT JOIN sold ON product_id = id
GROUP BY id
