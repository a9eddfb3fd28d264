WITH sales AS (
    SELECT *, date_trunc('month', order_date)::DATE AS sales_month
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL
), best_customers AS (
    SELECT sales_month, customer_id, coalesce(sum(total_amount), 0) AS customer_revenue,
           row_number() OVER (PARTITION BY sales_month ORDER BY customer_revenue DESC, customer_id) AS place
    FROM sales
    WHERE customer_id IS NOT NULL
    GROUP BY sales_month, customer_id
), best_products AS (
    SELECT sales_month, product_id, sum(quantity * unit_price) AS product_revenue,
           row_number() OVER (PARTITION BY sales_month ORDER BY product_revenue DESC, product_id) AS place
    FROM sales
    JOIN shop_order_items ON order_id = sales.id
    WHERE product_id IS NOT NULL
    GROUP BY sales_month, product_id
)
SELECT sales_month, place, customer_id, customer_revenue, product_id, product_revenue
FROM best_customers
FULL JOIN best_products USING (sales_month, place)
WHERE place <= 10
