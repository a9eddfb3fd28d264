SELECT customer_id, sum(total_amount) AS monetary_value
FROM shop_orders o
JOIN shop_customers c ON c.id = o.customer_id
WHERE status = 'completed' AND (order_date::DATE > '2025-03-31') IS NOT TRUE
GROUP BY customer_id
ORDER BY customer_id
