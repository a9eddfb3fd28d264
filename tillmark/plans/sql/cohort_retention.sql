WITH sales AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, total_amount
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date >= '2024-01-01'
), placed AS (
    SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM sales
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS new_customers,
           sum(total_amount) FILTER (month = cohort_month) AS first_month_revenue,
           count(DISTINCT customer_id) FILTER (month = cohort_month + INTERVAL 1 MONTH) AS retained
    FROM placed
    GROUP BY cohort_month
)
SELECT cohort_month, new_customers, first_month_revenue,
       (sum(new_customers) OVER (ORDER BY cohort_month))::BIGINT AS running_total_customers,
       ((20000 * retained + new_customers) // (2 * new_customers)) / 100 AS retention_rate_percent
FROM cohorts
