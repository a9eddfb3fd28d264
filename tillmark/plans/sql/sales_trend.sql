WITH days AS (
    SELECT DATE '2025-01-01' + range::INT AS sales_date FROM range(90)
), daily AS (
    SELECT sales_date, count(o.id) AS total_orders, coalesce(sum(total_amount), 0) AS total_revenue
    FROM days
    LEFT JOIN shop_orders o ON o.order_date::DATE = sales_date AND o.status = 'completed'
    GROUP BY sales_date
), weeks AS (
    SELECT d.sales_date, d.total_orders, d.total_revenue,
           avg(w.total_revenue) AS avg_7_days_revenue,
           avg(w.total_orders) AS avg_7_days_orders,
           ((d.total_revenue * count(*) - sum(w.total_revenue)) * 100)::HUGEINT AS excess,
           nullif((sum(w.total_revenue) * 100)::HUGEINT, 0) AS base
    FROM daily d
    JOIN daily w ON w.sales_date BETWEEN d.sales_date - 6 AND d.sales_date
    GROUP BY d.sales_date, d.total_orders, d.total_revenue
)
SELECT * EXCLUDE (excess, base),
       sign(excess) * sign(base) * ((20000 * abs(excess) + abs(base)) // (2 * abs(base))) / 100
           AS current_date_revenue_vs_7_days_avg_pct,
       strftime(sales_date, '%a') AS day_of_week,
       CASE WHEN 10 * abs(excess) > 3 * abs(base) THEN 'Need to be Check' ELSE 'Normal' END AS flag
FROM weeks
