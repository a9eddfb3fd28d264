WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND quantity > 0 AND product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holding FROM baskets
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
           a.holding AS baskets_a, b.holding AS baskets_b
    FROM counted a
    JOIN counted b USING (order_id)
    GROUP BY ALL
    HAVING count(*) >= 5
), reached(origin, id) AS (
    SELECT id, id FROM shop_products
    UNION
    SELECT origin, product_b
    FROM reached
    JOIN pairs ON product_a = reached.id AND pair_baskets * 20 >= greatest(baskets_a, baskets_b)
    JOIN shop_products p ON p.id = product_b
    WHERE origin < product_b
)
SELECT id AS product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY id
