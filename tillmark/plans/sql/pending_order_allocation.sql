WITH queue AS (
    SELECT i.id AS item_id, order_id, product_id, quantity, unit_price, greatest(stock_quantity, 0) AS stock,
           sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date NULLS LAST, order_id, i.id) AS asked
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE status = 'pending' AND quantity > 0
)
SELECT item_id, order_id, product_id,
       (least(stock, asked) - least(stock, asked - quantity))::BIGINT AS allocated_units,
       quantity - allocated_units AS short_units,
       (short_units * unit_price)::DECIMAL(38, 2) AS revenue_at_risk
FROM queue
