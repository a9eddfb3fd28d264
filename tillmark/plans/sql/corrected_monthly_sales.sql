WITH corrected AS (
    SELECT * FROM shop_orders WHERE id NOT IN (SELECT order_id FROM order_changes)
    UNION
    SELECT order_id, customer_id, order_date, status, total_amount
    FROM order_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY order_id) AND op <> 'delete'
)
SELECT date_trunc('month', order_date)::DATE AS sales_month, coalesce(sum(total_amount), 0) AS total_revenue,
       count(*) AS total_orders, avg(coalesce(total_amount, 0)) AS average_order_value
FROM corrected
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
