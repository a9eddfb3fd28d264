SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count, sum(total_amount) AS total_amount
FROM (
    SELECT * FROM shop_orders WHERE strftime(order_date, '%Y-%m') IS DISTINCT FROM '2023-01'
    UNION
    SELECT * EXCLUDE (sent_at)
    FROM order_feed
    WHERE strftime(order_date, '%Y-%m') = '2025-04' AND id NOT IN (SELECT id FROM shop_orders)
)
GROUP BY ALL
