SELECT id AS order_id, customer_id,
       row_number() OVER history AS order_no,
       row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, id DESC) AS order_no_from_end,
       order_date::DATE - lag(order_date::DATE) OVER history AS days_since_previous,
       lead(order_date::DATE) OVER history - order_date::DATE AS days_until_next,
       sum(coalesce(total_amount, 0)) OVER history AS running_spend
FROM shop_orders
WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, id)
