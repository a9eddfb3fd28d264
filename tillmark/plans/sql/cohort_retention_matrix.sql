WITH sales AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
), cells AS (
    SELECT *, unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(month) FROM sales))))
                  AS months_since
    FROM cohorts
), activity AS (
    SELECT cohort_month, datediff('month', cohort_month, month) AS months_since,
           count(DISTINCT customer_id) AS active, sum(total_amount) AS amount
    FROM sales
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, coalesce(active, 0) AS active_customers,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size)) / 100 AS retention_percent,
       coalesce(amount, 0) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM cells
LEFT JOIN activity USING (cohort_month, months_since)
