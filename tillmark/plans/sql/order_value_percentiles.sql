WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month, count(*) AS order_count,
           avg(total_amount) AS avg_order_value, list(total_amount ORDER BY total_amount) AS amounts
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT sales_month, order_count, avg_order_value,
       amounts[(order_count * 50 + 99) // 100] AS p50,
       amounts[(order_count * 90 + 99) // 100] AS p90,
       amounts[(order_count * 99 + 99) // 100] AS p99
FROM months
