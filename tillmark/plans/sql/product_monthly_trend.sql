WITH sold AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS sales_month,
           sum(quantity * unit_price) AS revenue, sum(quantity)::BIGINT AS units
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND order_date IS NOT NULL AND product_id IN (SELECT id FROM shop_products)
    GROUP BY ALL
), spans AS (
    SELECT product_id, min(sales_month) AS first_month, max(max(sales_month)) OVER () AS last_month
    FROM sold
    GROUP BY product_id
), months AS (
    SELECT product_id, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS sales_month
    FROM spans
), history AS (
    SELECT product_id, sales_month, category, coalesce(revenue, 0) AS total_revenue, coalesce(units, 0) AS total_units,
           nullif((lag(total_revenue) OVER (PARTITION BY product_id ORDER BY sales_month) * 100)::HUGEINT, 0) AS base,
           (total_revenue * 100)::HUGEINT - base AS growth
    FROM months
    LEFT JOIN sold USING (product_id, sales_month)
    JOIN shop_products ON id = product_id
)
SELECT * EXCLUDE (base, growth),
       sign(growth) * sign(base) * ((20000 * abs(growth) + abs(base)) // (2 * abs(base))) / 100
           AS mom_revenue_change_pct,
       rank() OVER (PARTITION BY sales_month, category ORDER BY total_revenue DESC) AS revenue_rank
FROM history
