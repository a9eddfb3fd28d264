SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_revenue
FROM (
    SELECT * FROM shop_orders
    UNION
    SELECT * EXCLUDE (sent_at) FROM order_feed ANTI JOIN shop_orders USING (id)
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
