SELECT day::DATE AS sales_date,
       count(DISTINCT customer_id) FILTER (order_date::DATE > day::DATE - 7) AS customers_7,
       count(DISTINCT customer_id) AS customers_90
FROM generate_series(DATE '2023-01-01', DATE '2025-04-30', INTERVAL 1 DAY) days(day)
LEFT JOIN (FROM shop_orders WHERE status = 'completed') ON order_date::DATE BETWEEN day::DATE - 89 AND day::DATE
GROUP BY sales_date
ORDER BY sales_date
