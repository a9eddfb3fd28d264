WITH demand AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND order_date::DATE BETWEEN '2025-01-21' AND '2025-04-20'
    GROUP BY product_id
), taken AS (
    SELECT product_id, sum(quantity)::BIGINT AS quantity
    FROM (SELECT DISTINCT * FROM order_item_feed ANTI JOIN shop_order_items USING (id))
    GROUP BY product_id
)
SELECT product_id, coalesce(quantity, 0) AS units_taken, coalesce(stock_quantity, 0) - units_taken AS stock_left,
       units AS units_sold_90, stock_left * 90 / units AS days_until_stockout,
       CASE WHEN days_until_stockout < 7 THEN 'Critical' ELSE 'Low' END AS stock_status
FROM demand
JOIN shop_products ON id = product_id
LEFT JOIN taken USING (product_id)
WHERE units > 0 AND stock_left * 3 < units
