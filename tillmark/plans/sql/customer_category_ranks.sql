SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY total_units DESC) AS category_rank,
       total_units / nullif(sum(total_units) OVER (PARTITION BY customer_id), 0) AS unit_share
FROM (
    SELECT customer_id, category, sum(quantity)::BIGINT AS total_units, sum(quantity * unit_price) AS total_revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE status = 'completed' AND customer_id IS NOT NULL
    GROUP BY ALL
)
