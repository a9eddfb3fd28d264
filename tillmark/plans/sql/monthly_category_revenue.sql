SELECT date_trunc('month', order_date)::DATE AS sales_month, category,
       sum(quantity * unit_price) AS total_revenue, sum(quantity)::BIGINT AS total_units
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
