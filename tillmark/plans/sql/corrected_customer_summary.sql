WITH corrected AS (
    SELECT * FROM shop_orders WHERE id NOT IN (SELECT order_id FROM order_changes)
    UNION
    SELECT order_id, customer_id, order_date, status, total_amount
    FROM order_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id) AND op <> 'delete'
)
SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_revenue
FROM corrected
WHERE customer_id IS NOT NULL
GROUP BY customer_id
