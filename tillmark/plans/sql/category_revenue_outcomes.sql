WITH sold AS (
    SELECT category, order_date::DATE AS day, sum(quantity * unit_price) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE status = 'completed'
    GROUP BY ALL
)
SELECT category, sales_date, coalesce(sum(revenue) FILTER (day = sales_date), 0) AS actual_revenue,
       coalesce(sum(revenue) FILTER (day BETWEEN '2025-03-17' AND '2025-03-23'), 0) / 7 AS baseline_revenue
FROM (SELECT *, DATE '2025-03-24' + unnest(range(28))::INT AS sales_date FROM sold)
GROUP BY category, sales_date
HAVING min(day) <= '2025-03-23'
