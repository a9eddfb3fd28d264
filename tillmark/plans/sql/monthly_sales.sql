WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS sales_month,
           coalesce(sum(total_amount), 0) AS total_revenue,
           count(*) AS total_orders,
           avg(coalesce(total_amount, 0)) AS average_order_value
    FROM shop_orders
    WHERE status = 'completed' AND order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT m.*, ((m.total_revenue - p.total_revenue) * 100)::HUGEINT AS growth,
           nullif((p.total_revenue * 100)::HUGEINT, 0) AS base
    FROM months m
    LEFT JOIN months p ON p.sales_month + INTERVAL 1 MONTH = m.sales_month
)
SELECT * EXCLUDE (growth, base),
       sign(growth) * sign(base) * ((20000 * abs(growth) + abs(base)) // (2 * abs(base))) / 100
           AS mom_revenue_change_pct
FROM compared
