WITH sold AS (
    SELECT category, order_date::DATE AS sales_date, sum(quantity * unit_price) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE status = 'completed' AND order_date::DATE BETWEEN '2025-01-01' AND '2025-03-31'
    GROUP BY ALL
), days AS (
    SELECT category, DATE '2025-01-01' + unnest(range(90))::INT AS sales_date
    FROM (SELECT DISTINCT category FROM sold)
), daily AS (
    SELECT d.category, d.sales_date, coalesce(revenue, 0) AS total_revenue
    FROM days d
    LEFT JOIN sold s ON s.sales_date = d.sales_date AND s.category IS NOT DISTINCT FROM d.category
), weeks AS (
    SELECT *, avg(total_revenue) OVER week AS avg_7_days_revenue,
           ((total_revenue * count(*) OVER week - sum(total_revenue) OVER week) * 100)::HUGEINT AS excess,
           nullif((sum(total_revenue) OVER week * 100)::HUGEINT, 0) AS base
    FROM daily
    WINDOW week AS (PARTITION BY category ORDER BY sales_date ROWS 6 PRECEDING)
)
SELECT * EXCLUDE (excess, base),
       sign(excess) * sign(base) * ((20000 * abs(excess) + abs(base)) // (2 * abs(base))) / 100 AS deviation_pct,
       CASE WHEN 10 * abs(excess) > 3 * abs(base) THEN 'Need to be Check' ELSE 'Normal' END AS flag
FROM weeks
