WITH demand AS (
    SELECT product_id, sum(quantity)::BIGINT AS units, max(order_date) AS last_order_date
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND order_date::DATE BETWEEN '2025-01-01' AND '2025-03-31'
    GROUP BY product_id
), cover AS (
    SELECT id, name, category, last_order_date,
           coalesce(stock_quantity, 0)::BIGINT AS stock, coalesce(units, 0) AS sold,
           CASE WHEN sold > 0 THEN stock * 90 / sold END AS days
    FROM shop_products
    LEFT JOIN demand ON product_id = id
)
SELECT id AS product_id, name AS product_name, category, stock AS stock_quantity, sold AS units_sold_90,
       sold / 90 AS daily_sales_rate, days AS days_until_stockout, last_order_date,
       CASE WHEN days > 90 THEN 'Overstocked' WHEN days >= 30 THEN 'Adequate' WHEN days >= 7 THEN 'Low'
            WHEN days < 7 THEN 'Critical' ELSE 'Dead Stock' END AS stock_status,
       CASE WHEN sold > 0 THEN greatest((sold + 1) // 2 - stock, 0) ELSE 0 END AS reorder_quantity
FROM cover
WHERE sold > 0 OR stock > 0
