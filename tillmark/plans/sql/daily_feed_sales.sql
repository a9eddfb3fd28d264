SELECT order_date::DATE AS sales_date, coalesce(sum(total_amount), 0) AS total_revenue, count(*) AS total_orders,
       avg(coalesce(total_amount, 0)) AS average_order_value,
       count(*) FILTER (sent_at >= order_date::DATE + INTERVAL 32 HOUR) AS late_orders
FROM (SELECT DISTINCT * FROM order_feed)
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
