WITH purchases AS (
    SELECT DISTINCT product_id, customer_id, order_date::DATE AS day
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND quantity > 0
      AND product_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY product_id, customer_id ORDER BY day) AS gap FROM purchases
)
SELECT product_id, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       avg(gap) AS avg_days_between_purchases
FROM gaps
GROUP BY product_id
