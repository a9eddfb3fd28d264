SELECT status, count(*) AS order_count, sum(total_amount) AS total_amount
FROM shop_orders
WHERE year(order_date) = 2024
GROUP BY status
