WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), carried AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month FROM active
), states AS (
    SELECT month, active.month IS NOT NULL AS is_active, carried.month IS NOT NULL AS was_active,
           month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM active
    FULL JOIN carried USING (customer_id, month)
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM active
)
SELECT month AS sales_month,
       count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (is_first) AS new_customers,
       count(*) FILTER (is_active AND was_active) AS retained_customers,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS returned_customers,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_customers
FROM months
LEFT JOIN states USING (month)
GROUP BY month
