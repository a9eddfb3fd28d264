WITH marked AS (
    SELECT *, (order_date <= lag(order_date) OVER purchase + INTERVAL 60 SECOND) IS NOT TRUE AS starts_run
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
    WINDOW purchase AS (PARTITION BY customer_id, total_amount ORDER BY order_date, id)
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY customer_id, total_amount ORDER BY order_date, id) AS run_no
    FROM marked
)
SELECT id AS order_id, customer_id, total_amount,
       first_value(id) OVER run AS first_order_id, row_number() OVER run - 1 AS repeat_no
FROM runs
WINDOW run AS (PARTITION BY customer_id, total_amount, run_no ORDER BY order_date, id)
QUALIFY repeat_no > 0
