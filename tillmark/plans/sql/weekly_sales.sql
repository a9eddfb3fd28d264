SELECT date_trunc('week', order_date)::DATE AS week_start,
       coalesce(sum(total_amount), 0) AS total_revenue,
       count(*) AS total_orders,
       avg(coalesce(total_amount, 0)) AS average_order_value
FROM shop_orders
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
