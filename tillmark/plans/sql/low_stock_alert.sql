WITH demand AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND order_date::DATE BETWEEN '2025-01-01' AND '2025-03-31'
    GROUP BY product_id
), stocked AS (
    SELECT id AS product_id, name AS product_name, category, coalesce(stock_quantity, 0)::BIGINT AS stock_quantity
    FROM shop_products
)
SELECT stocked.*, units AS units_sold_90, stock_quantity * 90 / units AS days_until_stockout,
       CASE WHEN days_until_stockout < 7 THEN 'Critical' ELSE 'Low' END AS stock_status,
       (units + 1) // 2 - stock_quantity AS reorder_quantity
FROM stocked
JOIN demand USING (product_id)
WHERE units > 0 AND stock_quantity * 3 < units
