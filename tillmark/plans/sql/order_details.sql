SELECT i.id AS item_id, order_id, customer_id, order_date, product_id, p.name AS product_name, category,
       quantity, unit_price, (quantity * unit_price)::DECIMAL(38, 2) AS line_revenue,
       (sum(quantity) OVER (PARTITION BY order_id))::BIGINT AS order_units
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE status = 'completed'
