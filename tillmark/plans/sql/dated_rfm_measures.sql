WITH sales AS (
    SELECT customer_id, order_date::DATE AS day, total_amount
    FROM shop_orders o
    JOIN shop_customers c ON c.id = o.customer_id
    WHERE status = 'completed' AND order_date IS NOT NULL
)
SELECT customer_id, DATE '2025-03-31' - max(day) AS recency_days, count(*) AS frequency_count,
       coalesce(sum(total_amount), 0) AS monetary_value
FROM sales
WHERE day <= '2025-03-31'
GROUP BY customer_id
