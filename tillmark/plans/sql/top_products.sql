SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id) AS place, *
FROM (
    SELECT product_id, name AS product_name, category,
           sum(quantity * unit_price) AS total_revenue, sum(quantity)::BIGINT AS total_units
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE status = 'completed'
    GROUP BY ALL
)
QUALIFY place <= 10
