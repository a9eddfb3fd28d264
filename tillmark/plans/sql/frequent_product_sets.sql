WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    WHERE status = 'completed' AND quantity > 0 AND product_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS all_baskets FROM baskets
), held(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM baskets
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM held
    JOIN baskets USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
            >= (SELECT greatest(20, all_baskets / 10000) FROM total)
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS baskets,
       count(*) / (SELECT all_baskets FROM total) AS support
FROM held
WHERE len(product_ids) > 1
GROUP BY product_ids
