WITH sold AS (
    SELECT product_id, order_date::DATE - DATE '2025-01-01' AS day, sum(quantity) AS units
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND day BETWEEN 0 AND 89
    GROUP BY ALL
), days AS (
    SELECT product_id, unnest(range(90)) AS day FROM (SELECT DISTINCT product_id FROM sold)
), demand AS (
    SELECT product_id, sum(units) AS total, stddev_pop(coalesce(units, 0)) AS spread
    FROM days
    LEFT JOIN sold USING (product_id, day)
    GROUP BY product_id
)
SELECT product_id, coalesce(p.stock_quantity, 0)::BIGINT AS stock_quantity,
       total / 90 AS daily_sales_rate, spread AS daily_sales_spread,
       ceil(spread * 1.65 * sqrt(7))::BIGINT AS safety_stock,
       ceil(total * 7 / 90)::BIGINT + safety_stock AS reorder_point,
       coalesce(p.stock_quantity, 0) <= reorder_point AS reorder_now
FROM demand
JOIN shop_products p ON p.id = product_id
WHERE total > 0
