WITH daily AS (
    SELECT product_id, order_date::DATE AS sales_date, sum(quantity)::BIGINT AS units_sold
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(units_sold) OVER recent)::BIGINT AS units_sold_90, units_sold_90 / 90 AS daily_sales_rate,
       greatest(ceil(units_sold_90 / 2), 0)::BIGINT AS target_stock
FROM daily
WINDOW recent AS (PARTITION BY product_id ORDER BY sales_date RANGE INTERVAL 89 DAY PRECEDING)
