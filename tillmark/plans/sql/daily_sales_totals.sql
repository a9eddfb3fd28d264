SELECT day::DATE AS sales_date,
       coalesce(sum(total_amount), 0) AS total_revenue,
       count(o.id) AS total_orders,
       coalesce(sum(total_amount)::DOUBLE / count(o.id), 0) AS average_order_value
FROM generate_series(DATE '2023-01-01', DATE '2025-04-30', INTERVAL 1 DAY) days(day)
LEFT JOIN shop_orders o ON o.order_date::DATE = day AND o.status = 'completed'
GROUP BY day
