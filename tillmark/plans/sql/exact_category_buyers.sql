SELECT category, date_trunc('month', order_date)::DATE AS sales_month,
       count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY GROUPING SETS ((category, sales_month), (category))
