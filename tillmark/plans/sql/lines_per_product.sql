SELECT product_id, count(*) AS lines
FROM shop_order_items
WHERE product_id IS NOT NULL
GROUP BY product_id
