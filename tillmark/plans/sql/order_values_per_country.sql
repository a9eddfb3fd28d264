SELECT country, list(total_amount ORDER BY total_amount) AS amounts
FROM shop_orders o
LEFT JOIN shop_customers c ON c.id = o.customer_id
WHERE status = 'completed' AND total_amount IS NOT NULL
GROUP BY country
