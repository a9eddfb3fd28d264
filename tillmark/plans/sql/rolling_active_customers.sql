WITH purchases AS (
    SELECT DISTINCT customer_id, order_date::DATE AS bought_on
    FROM shop_orders
    WHERE status = 'completed' AND customer_id IS NOT NULL
), recency AS (
    SELECT day::DATE AS sales_date, customer_id, min(day::DATE - bought_on) AS days_ago
    FROM generate_series(DATE '2023-01-01', DATE '2025-04-30', INTERVAL 1 DAY) days(day)
    LEFT JOIN purchases ON bought_on BETWEEN day::DATE - 365 AND day::DATE
    GROUP BY ALL
)
SELECT sales_date,
       count(*) FILTER (days_ago <= 30) AS active_30,
       count(*) FILTER (days_ago <= 90) AS active_90,
       count(*) FILTER (days_ago <= 180) AS active_180,
       count(*) FILTER (days_ago <= 365) AS active_365
FROM recency
GROUP BY sales_date
