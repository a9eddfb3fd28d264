WITH lines AS (
    SELECT product_id, quantity, quantity * unit_price AS revenue,
           datediff('month', order_date, max(order_date) OVER ()) AS months_back
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed'
), sold AS (
    SELECT product_id, name AS product_name, category,
           sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_units,
           coalesce(sum(revenue) FILTER (months_back = 0), 0) AS last_month_revenue,
           coalesce(sum(revenue) FILTER (months_back = 1), 0) AS prev_month_revenue
    FROM lines
    JOIN shop_products ON id = product_id
    GROUP BY ALL
), in_cents AS (
    SELECT *, (total_revenue * 100)::HUGEINT AS own,
           nullif(sum(own) OVER (PARTITION BY category), 0) AS whole,
           ((last_month_revenue - prev_month_revenue) * 100)::HUGEINT AS growth,
           nullif((prev_month_revenue * 100)::HUGEINT, 0) AS base
    FROM sold
)
SELECT product_id, product_name, category, total_revenue, total_units, rank() OVER peers AS revenue_rank,
       CASE WHEN category IS NOT NULL
            THEN sign(own) * sign(whole) * ((20000 * abs(own) + abs(whole)) // (2 * abs(whole))) / 100
       END AS pct_of_category_revenue,
       last_month_revenue, prev_month_revenue,
       sign(growth) * sign(base) * ((20000 * abs(growth) + abs(base)) // (2 * abs(base))) / 100
           AS mom_revenue_change_pct,
       CASE WHEN percent_rank() OVER peers <= 0.2 THEN 'Top 20%' ELSE 'Normal' END AS top_20_flag
FROM in_cents
WINDOW peers AS (PARTITION BY category ORDER BY total_revenue DESC)
