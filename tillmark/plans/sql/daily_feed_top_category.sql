SELECT order_date::DATE AS sales_date, coalesce(category, 'N/A') AS top_category,
       sum(quantity * unit_price) AS category_revenue
FROM (SELECT DISTINCT * FROM order_item_feed) i
JOIN (SELECT DISTINCT * FROM order_feed) o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE status = 'completed' AND order_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY sales_date, category
QUALIFY row_number() OVER (PARTITION BY sales_date ORDER BY category_revenue DESC, category NULLS LAST) = 1
