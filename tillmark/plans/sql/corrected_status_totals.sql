WITH corrected AS (
    SELECT * FROM shop_orders WHERE id NOT IN (SELECT order_id FROM order_changes)
    UNION
    SELECT order_id, customer_id, order_date, status, total_amount
    FROM order_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id) AND op <> 'delete'
)
SELECT date_trunc('month', order_date)::DATE AS order_month, status,
       count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_amount
FROM corrected
GROUP BY ALL
