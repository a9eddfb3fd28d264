WITH accounts AS (
    SELECT c.id, date_trunc('month', created_at)::DATE AS signup_month, country,
           count(o.id) AS orders, min(order_date::DATE - created_at::DATE) AS wait
    FROM shop_customers c
    LEFT JOIN shop_orders o ON o.customer_id = c.id AND o.status = 'completed'
    GROUP BY ALL
)
SELECT signup_month, country, count(*) AS customer_count,
       count(*) FILTER (orders > 0) AS buyers, count(*) FILTER (orders = 0) AS never_bought,
       avg(greatest(wait, 0)) FILTER (wait IS NOT NULL) AS avg_days_to_first_order
FROM accounts
GROUP BY ALL
