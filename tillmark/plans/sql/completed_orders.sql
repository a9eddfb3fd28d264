SELECT id AS order_id, customer_id, order_date::DATE AS sales_date, total_amount
FROM shop_orders
WHERE status = 'completed'
