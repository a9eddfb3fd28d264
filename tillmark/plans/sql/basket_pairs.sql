WITH baskets AS (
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
)
SELECT *, pair_baskets * (SELECT count(DISTINCT order_id) FROM baskets) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE product_a < product_b
