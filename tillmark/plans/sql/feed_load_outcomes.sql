WITH checked_orders AS (
    SELECT id,
           CASE WHEN id IN (SELECT id FROM shop_orders) THEN 'already_stored'
                WHEN status NOT IN ('pending', 'completed', 'cancelled') THEN 'bad_status'
                WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customers)
                    THEN 'unknown_customer'
                ELSE 'loaded' END AS outcome
    FROM order_feed
), known_orders AS (
    SELECT id FROM shop_orders UNION SELECT id FROM checked_orders WHERE outcome = 'loaded'
), checked_lines AS (
    SELECT id,
           CASE WHEN id IN (SELECT id FROM shop_order_items) THEN 'already_stored'
                WHEN quantity IS NULL OR unit_price IS NULL THEN 'missing_value'
                WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM known_orders) THEN 'unknown_order'
                WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_products) THEN 'unknown_product'
                ELSE 'loaded' END AS outcome
    FROM order_item_feed
)
SELECT 'order_feed' AS table_name, id, count(*) AS deliveries, outcome FROM checked_orders GROUP BY id, outcome
UNION ALL
SELECT 'order_item_feed', id, count(*), outcome FROM checked_lines GROUP BY id, outcome
