SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS place, *
FROM (
    SELECT customer_id, name AS customer_name, email,
           count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_revenue
    FROM shop_orders o
    JOIN shop_customers c ON c.id = o.customer_id
    WHERE status = 'completed'
    GROUP BY ALL
)
QUALIFY place <= 10
