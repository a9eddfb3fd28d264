WITH sales AS (
    SELECT customer_id, order_date::DATE AS day, total_amount
    FROM shop_orders o
    JOIN shop_customers c ON c.id = o.customer_id
    WHERE status = 'completed' AND order_date IS NOT NULL
)
SELECT customer_id,
       coalesce(sum(total_amount) FILTER (day BETWEEN '2024-10-03' AND '2024-12-31'), 0) AS previous_revenue,
       coalesce(sum(total_amount) FILTER (day BETWEEN '2025-01-01' AND '2025-03-31'), 0) AS actual_revenue
FROM sales
GROUP BY customer_id
HAVING year(min(day)) < 2025
