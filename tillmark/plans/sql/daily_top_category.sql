WITH winners AS (
    SELECT order_date::DATE AS sales_date, category, sum(quantity * unit_price) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE status = 'completed'
    GROUP BY sales_date, category
    QUALIFY row_number() OVER (PARTITION BY sales_date ORDER BY revenue DESC, category NULLS LAST) = 1
)
SELECT day::DATE AS sales_date, coalesce(category, 'N/A') AS top_category, coalesce(revenue, 0) AS category_revenue
FROM generate_series(DATE '2023-01-01', DATE '2025-04-30', INTERVAL 1 DAY) days(day)
LEFT JOIN winners ON winners.sales_date = day
