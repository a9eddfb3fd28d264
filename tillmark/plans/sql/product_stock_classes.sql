WITH sold AS (
    SELECT product_id, (DATE '2025-03-31' - order_date::DATE) // 7 AS weeks_back,
           sum(quantity) AS units, sum(quantity * unit_price) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND DATE '2025-03-31' - order_date::DATE BETWEEN 0 AND 363
    GROUP BY ALL
), sellers AS (
    SELECT product_id, sum(revenue) AS total_revenue,
           stddev_pop(coalesce(units, 0)) / avg(coalesce(units, 0)) AS weekly_variation
    FROM (SELECT id AS product_id, unnest(range(52)) AS weeks_back FROM shop_products)
    LEFT JOIN sold USING (product_id, weeks_back)
    GROUP BY product_id
    HAVING sum(units) > 0 AND sum(revenue) > 0
), ranked AS (
    SELECT *, (total_revenue * 100)::HUGEINT AS own, sum(own) OVER () AS overall,
           sum(own) OVER (ORDER BY total_revenue DESC, product_id) AS so_far
    FROM sellers
)
SELECT product_id, total_revenue, ((20000 * so_far + overall) // (2 * overall)) / 100 AS cumulative_revenue_pct,
       CASE WHEN 5 * (so_far - own) < 4 * overall THEN 'A' WHEN 20 * (so_far - own) < 19 * overall THEN 'B'
            ELSE 'C' END AS value_class,
       weekly_variation,
       CASE WHEN round(weekly_variation, 12) < 0.5 THEN 'X' WHEN round(weekly_variation, 12) < 1 THEN 'Y'
            ELSE 'Z' END AS demand_class
FROM ranked
