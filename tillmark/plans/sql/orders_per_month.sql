SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
       sum(total_amount) AS total_amount, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM shop_orders
GROUP BY ALL
