WITH sales AS (
    SELECT customer_id, order_date::DATE AS day, total_amount
    FROM shop_orders o
    JOIN shop_customers c ON c.id = o.customer_id
    WHERE status = 'completed' AND order_date IS NOT NULL
)
SELECT customer_id, DATE '2024-12-31' - max(day) FILTER (year(day) < 2025) AS recency_days,
       NOT bool_or(day BETWEEN '2025-01-01' AND '2025-03-31') AS churned
FROM sales
GROUP BY customer_id
HAVING year(min(day)) < 2025
