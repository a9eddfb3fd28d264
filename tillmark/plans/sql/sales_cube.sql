WITH lines AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, country, category, order_id, quantity, unit_price
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    LEFT JOIN shop_products p ON p.id = i.product_id
    LEFT JOIN shop_customers c ON c.id = o.customer_id
    WHERE status = 'completed'
)
SELECT grouping(sales_month) = 0 AS by_month, grouping(country) = 0 AS by_country,
       grouping(category) = 0 AS by_category, sales_month, country, category,
       sum(quantity * unit_price) AS total_revenue, sum(quantity)::BIGINT AS total_units,
       count(DISTINCT order_id) AS order_count
FROM lines
GROUP BY CUBE (sales_month, country, category)
HAVING count(*) > 0
