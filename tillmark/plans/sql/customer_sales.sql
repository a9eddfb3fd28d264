SELECT c.id AS customer_id, name, email, country, created_at,
       count(o.id) AS order_count, coalesce(sum(total_amount), 0) AS total_revenue
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.id AND o.status = 'completed'
GROUP BY ALL
