SELECT DISTINCT customer_id, product_id, year(order_date) < 2025 AS before_cut_off
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE status = 'completed' AND quantity > 0 AND customer_id IS NOT NULL AND order_date IS NOT NULL
