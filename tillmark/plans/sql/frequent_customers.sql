SELECT customer_id, name, email, order_count, total_revenue
FROM (
    SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_revenue
    FROM shop_orders
    WHERE year(order_date) >= 2024
    GROUP BY customer_id
)
JOIN shop_customers ON id = customer_id
WHERE order_count > 5
